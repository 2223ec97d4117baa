"""Event queries: filtering, latest events and pagination."""
