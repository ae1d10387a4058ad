"""Spatial analysis of pollution: grid cells, neighbourhoods, sites and interpolation."""
