"""Operators that prepare text for training: near and exact duplicates, scans, scoring, formatting, encoding."""
