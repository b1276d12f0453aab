"""Scraper calls, their results and the run logs."""
