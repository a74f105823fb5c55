"""Reusable DataFrame operators: quality rules, latest row per key, profiling, tables."""
