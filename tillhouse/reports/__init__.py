"""Read-only reports: dashboard charts, data quality checks and sales analyses."""
