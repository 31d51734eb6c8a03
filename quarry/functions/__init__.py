"""Column expressions used across jobs (JSON bodies, GeoJSON, tolerant numbers)."""
