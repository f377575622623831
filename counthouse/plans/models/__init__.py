"""Predictive models and scores. Each is trained only on data available before its scoring time."""
