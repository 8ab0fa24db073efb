"""Factories for synthetic source rows, with defaults so tests override only the relevant fields."""

from __future__ import annotations

from datetime import date, datetime
from itertools import count

_ids = count(1)


def catch_row(**changes) -> dict:
    """Build a catch row for a one-hour bottom tow that landed 100 kg of species 396."""
    return {
        "database_name": "TRAWLLOG",
        "trip_id": 1,
        "event_id": next(_ids),
        "vessel_id": 1,
        "fishery_sector": "GROUNDFISH TRAWL",
        "gear": "BOTTOM TRAWL",
        "log_type": "OBSERVER LOG",
        "best_date": date(2000, 6, 1),
        "start_time": datetime(2000, 6, 1, 8),
        "end_time": datetime(2000, 6, 1, 9),
        "major_code": "05",
        "minor_code": "11",
        "locality_code": 1,
        "longitude": -129.5,
        "latitude": 51.25,
        "depth_m": 250.0,
        "species_code": "396",
        "landed_kg": 100.0,
        "loaded_at": datetime(2000, 6, 5),
        **changes,
    }


def history_row(**changes) -> dict:
    """Build a historical catch row for one tonne of other rockfish trawled by the domestic fleet."""
    return {
        "catch_year": 1960,
        "major": 5,
        "nation": "CA",
        "source_name": "ledger",
        "merge_rule": "max",
        "fishery": "trawl",
        "species_code": "418",
        "catch_kg": 1000.0,
        **changes,
    }


def stratum_row(stratum_id: int, **changes) -> dict:
    """Build a stratum row with an area of 1000 km^2, so biomass in tonnes equals density in kg/km^2."""
    return {
        "stratum_id": stratum_id,
        "survey_id": 1,
        "series_code": 1,
        "grouping_code": stratum_id,
        "label": "North:100-300m",
        "min_depth_m": 100.0,
        "max_depth_m": 300.0,
        "area_km2": 1000.0,
        **changes,
    }


def tow_row(catch_kg: float = 10.0, **changes) -> dict:
    """Build a row for a usable survey tow with a swept area of 0.1 km^2."""
    set_id = next(_ids)
    return {
        "set_id": set_id,
        "survey_id": 1,
        "series_code": 1,
        "survey_year": 2005,
        "bio_trip_id": 1,
        "set_no": set_id,
        "gear_code": 1,
        "vessel_id": 1,
        "stratum_id": 1,
        "usability": 1,
        "start_time": datetime(2005, 7, 1, 8),
        "end_time": datetime(2005, 7, 1, 8, 20),
        "start_depth_m": 150.0,
        "lat_deg": 51,
        "lat_min": 0.0,
        "lon_deg": 129,
        "lon_min": 0.0,
        "door_m": 50.0,
        "speed_kmh": 6.0,
        "distance_km": 2.0,
        "catches": (
            [{"species_code": "396", "weight_kg": float(catch_kg)}]
            if catch_kg
            else None
        ),
        **changes,
    }


def sample_row(sample_id: int, **changes) -> dict:
    """Build a row for a random, unsorted sample of species 396 from an offshore commercial bottom tow."""
    return {
        "sample_id": sample_id,
        "bio_trip_id": sample_id,
        "set_id": -sample_id,
        "species_code": "396",
        "trip_type": 1,
        "sample_type": 2,
        "gear_code": 1,
        "category_code": 1,
        "sample_date": date(2000, 6, 1),
        "major": 5,
        "catch_kg": 100.0,
        **changes,
    }


def fish_row(sample_id: int = 1, **changes) -> dict:
    """Build a row for a female specimen with an otolith and an accepted ageing method."""
    defaults = {
        "specimen_id": next(_ids),
        "sample_id": sample_id,
        "sex": 2,
        "ageing_method": 3,
        "has_otolith": True,
    }
    return {**defaults, **changes}


SPECIES = [
    {"species_code": "396", "taxon": "rockfish", "is_fish": True, "mean_kg": 1.0},
    {"species_code": "418", "taxon": "rockfish", "is_fish": True, "mean_kg": 2.0},
    {"species_code": "614", "taxon": "flatfish", "is_fish": True},
]
