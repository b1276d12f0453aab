"""Table definitions, file readers and parsers for raw documents."""
