"""Batch jobs that load the history table, and utilities for planning them."""
