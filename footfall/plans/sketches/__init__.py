"""Approximate statistics from sketches whose size does not grow with the number of events."""
