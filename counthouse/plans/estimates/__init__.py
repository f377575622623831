"""Approximate aggregates from sketches: fixed-size summaries that are built in parallel and merged."""
