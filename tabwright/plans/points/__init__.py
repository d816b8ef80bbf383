"""Jobs for a CSV export of two-dimensional points."""
