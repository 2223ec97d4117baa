"""Reports on hot event types, active users and trends."""
