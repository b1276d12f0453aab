"""Jobs that manage the city tracker, a CSV work queue, and process its pending cities."""
