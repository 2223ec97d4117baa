"""Jobs that rewrite the event table."""
