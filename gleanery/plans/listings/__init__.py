"""Jobs that process the city listings file."""
