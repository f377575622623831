"""Retail banking: statements, customer overviews and duplicate customer detection."""
