"""Collector request validation, outcomes and event delivery."""
