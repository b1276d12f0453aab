"""Output sinks: JSON documents, city-partitioned outputs and the city run archive."""
