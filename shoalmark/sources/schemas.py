"""Explicit source table schemas for inputs without an embedded schema: text files and streams.

Species and area codes are strings. Schema inference would strip their leading zeros.
"""

MERGED_CATCH_SCHEMA = """
    trip_id bigint, event_id bigint, database_name string, vessel_id bigint,
    fishery_sector string, gear string, log_type string,
    best_date date, start_time timestamp_ntz, end_time timestamp_ntz,
    major_code string, minor_code string, locality_code int, mgmt_area int, mgmt_subarea int,
    longitude double, latitude double, depth_m double, species_code string,
    landed_kg double, landed_pcs int, discarded_kg double, discarded_pcs int, loaded_at timestamp_ntz
"""

FISHING_TRIPS_SCHEMA = """
    trip_id bigint, vessel_id bigint, trip_start timestamp_ntz, trip_end timestamp_ntz,
    hail_no string, trip_category string, fisheries array<struct<code: int, name: string>>,
    target_codes array<string>, hail_out_comment string, hail_in_comment string
"""

SPECIES_CODES_SCHEMA = """
    species_code string, common_name string, taxon string, is_fish boolean, mean_kg double, sampled_kg double
"""

LANDING_SLIPS_SCHEMA = """
    slip_id bigint, slip_year int, period_code int, area_code int, subarea_code int, gear_code int,
    species_code string, utilization_code int, weight double, weight_unit string, remark string
"""

CATCH_HISTORY_SCHEMA = """
    catch_year int, major int, nation string, source_name string, merge_rule string, fishery string,
    species_code string, catch_kg double
"""

SURVEY_STRATA_SCHEMA = """
    stratum_id bigint, survey_id bigint, series_code int, survey_desc string, grouping_code int,
    label string, min_depth_m double, max_depth_m double, area_km2 double
"""

SURVEY_SETS_SCHEMA = """
    set_id bigint, survey_id bigint, series_code int, survey_year int, bio_trip_id bigint, set_no int,
    gear_code int, vessel_id bigint, stratum_id bigint, usability int,
    start_time timestamp_ntz, end_time timestamp_ntz,
    start_depth_m double, end_depth_m double, sensor_depth_m double,
    lat_deg int, lat_min double, lon_deg int, lon_min double,
    door_m double, speed_kmh double, distance_km double, station string, effective_skates double, bait_code int,
    catches array<struct<species_code: string, weight_kg: double, pieces: int>>,
    hooks array<struct<
        skate_no: int, hook_no: int, yield_code: int, condition_code: int, species_code: string, bait_code: int
    >>
"""

SENSOR_READINGS_SCHEMA = "datafile string, set_id bigint, read_at timestamp_ntz, attribute_code int, reading double"

BIO_SAMPLES_SCHEMA = """
    sample_id bigint, bio_trip_id bigint, set_id bigint, species_code string,
    trip_type int, sample_type int, gear_code int, category_code int, source_code int,
    vessel_id bigint, hail_in_no string, trip_start date, sample_date date,
    major int, minor int, locality int, longitude double, latitude double, catch_kg double, stratum_id bigint
"""

SPECIMENS_SCHEMA = """
    specimen_id bigint, sample_id bigint, sex int, maturity int, length_mm double, weight_g double,
    age int, ageing_method int, has_otolith boolean, resolution_code int, tray string, serial_no int,
    readings array<struct<reading_type: int, method: int, age: int, min_age: int, max_age: int>>,
    measures array<struct<attribute: string, amount: double, unit: string>>,
    prey_codes array<string>,
    assay struct<amount: double, amount_unit: string, per_amount: double, per_unit: string, moisture: double>
"""

AREA_POLYGONS_SCHEMA = """
    vertex_id bigint, layer string, polygon_id bigint, ring_no int, is_hole boolean, label string,
    major int, minor int, locality int, pos int, x double, y double
"""

POSTERIOR_DRAWS_SCHEMA = "run_id bigint, stock string, draw_no int, quantity string, model_year int, estimate double"

SPECIES_HISTORY_SCHEMA = """
    entry_id bigint, catch_year int, major int, fid int, nation string, source_name string, merge_rule string,
    species_code string, catch_kg double
"""

TARGET_HISTORY_SCHEMA = "report_id bigint, catch_year int, fid int, tonnes double"

SOUNDINGS_SCHEMA = (
    "sounding_id bigint, longitude double, latitude double, depth_m double"
)

ACCOUNT_ENTRIES_SCHEMA = (
    "account_id bigint, entry_date date, contribution double, value double"
)

TABLE_SCHEMAS = {
    "account_entries": ACCOUNT_ENTRIES_SCHEMA,
    "area_polygons": AREA_POLYGONS_SCHEMA,
    "bio_samples": BIO_SAMPLES_SCHEMA,
    "catch_history": CATCH_HISTORY_SCHEMA,
    "fishing_trips": FISHING_TRIPS_SCHEMA,
    "landing_slips": LANDING_SLIPS_SCHEMA,
    "merged_catch": MERGED_CATCH_SCHEMA,
    "posterior_draws": POSTERIOR_DRAWS_SCHEMA,
    "sensor_readings": SENSOR_READINGS_SCHEMA,
    "soundings": SOUNDINGS_SCHEMA,
    "species_codes": SPECIES_CODES_SCHEMA,
    "species_history": SPECIES_HISTORY_SCHEMA,
    "specimens": SPECIMENS_SCHEMA,
    "survey_sets": SURVEY_SETS_SCHEMA,
    "survey_strata": SURVEY_STRATA_SCHEMA,
    "target_history": TARGET_HISTORY_SCHEMA,
}
