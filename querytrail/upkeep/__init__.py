"""Maintenance jobs for a history table and the data derived from it."""
