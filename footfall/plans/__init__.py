"""Batch jobs, with one package per subject area."""
