"""Readers and writers for tables, raw CSV files, reports and incrementally merged tables."""
