"""Structured Streaming jobs that keep the history table and live monitors up to date."""
