"""General-purpose DataFrame operators with no banking-specific logic."""
