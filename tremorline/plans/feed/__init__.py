"""Jobs that process archived polls of the GeoJSON feed."""
