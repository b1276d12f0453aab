"""Dashboards and statistics over the queue, the venues and the run log."""
