"""Jobs that extract venues from raw listings, city pages and venue pages."""
