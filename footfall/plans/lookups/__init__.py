"""Batch lookups for query service requests, with each job handling all requests of one kind."""
