"""Reusable DataFrame operators: ranking, graph traversal, series and statistics."""
