"""Readers and writers for input tables, raw exports, the processed dataset and the live store."""
