"""Read-only data quality audits of raw inputs, record arrival patterns and the loaded history table."""
