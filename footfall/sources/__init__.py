"""Table schemas, and readers and writers for tables, topics and serving stores."""
