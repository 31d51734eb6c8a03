"""DataFrame operators: shaping, dedup, tiling, aggregates, checks, catalog and versioned tables."""
