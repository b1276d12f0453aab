"""Tests for the Gleanery jobs and operators."""
