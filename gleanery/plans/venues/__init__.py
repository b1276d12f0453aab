"""Jobs that validate, store, export and compare venue records."""
