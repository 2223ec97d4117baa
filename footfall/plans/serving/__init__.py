"""Jobs that load the serving database and cache used for point lookups."""
