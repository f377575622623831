"""The core warehouse: staging, SCD Type 2 snapshots, dimensions and the transaction fact table."""
