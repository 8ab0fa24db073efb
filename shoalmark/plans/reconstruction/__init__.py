"""Catch reconstruction: estimate a rockfish species' total removals since 1918.

Early records report only aggregate "rockfish" landings. Ratios estimated from well-recorded reference
years are applied to earlier years to disaggregate those totals. The standard notation is used throughout:

==========  ===========================================================================
``trf``     total rockfish landings: ``pop`` (the species) + ``orf`` (other rockfish)
``alpha``   a major area's share of a fishery's landings of the species
``beta``    a line fishery's share of all line landings in an area
``gamma``   the species' share of total rockfish
``delta``   discards per unit of landings, or of the fishery's target species
``lambda``  a gear's share of the earliest landings, which have no recorded gear type
==========  ===========================================================================
"""
