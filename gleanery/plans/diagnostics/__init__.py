"""Jobs that profile landed markup and JSON to detect site changes."""
