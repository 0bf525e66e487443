"""Readers: stored tables, raw log files, catalog lines and search pages."""
