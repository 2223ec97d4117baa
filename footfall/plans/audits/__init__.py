"""Data quality audits for the message log and the event table."""
