"""Reusable DataFrame operators: prefix scan, windows, ranking, emission policies."""
