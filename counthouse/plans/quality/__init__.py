"""Data quality checks for raw records, source deliveries and marts. A check passes if it returns no rows."""
