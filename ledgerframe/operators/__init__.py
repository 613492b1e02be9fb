"""Reusable DataFrame operators: snapshots, reshaping, windows, allocation, checks."""
