"""Geospatial jobs for locations and delivery areas."""
