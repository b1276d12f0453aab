"""Column expressions. All of them run in the JVM; none starts a Python worker."""
