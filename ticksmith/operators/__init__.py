"""Reusable DataFrame operators: typed ticks and ordered streams."""
