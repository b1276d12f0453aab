"""Jobs that load, maintain and process the persisted work queue."""
