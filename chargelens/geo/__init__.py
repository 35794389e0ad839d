"""Geospatial coverage analysis and coordinate validation."""
