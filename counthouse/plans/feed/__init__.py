"""Change data capture (CDC) feed: decoding, landing, raw tables, monitoring and replay."""
