"""Spatial analysis of areas and stocks, polygons, species ranges, habitat and fish communities."""
