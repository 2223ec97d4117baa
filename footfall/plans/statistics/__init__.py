"""Event counts per type, user and period, and their rollup tables."""
