"""Datasets for the map, the trend chart and the depth chart."""
