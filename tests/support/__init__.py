"""Test helpers: table builders, comparison utilities and brute-force reference implementations of the jobs."""
