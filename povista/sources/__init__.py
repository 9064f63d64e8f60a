"""Readers and writers: landed tables, raw CSV feeds and versioned outputs."""
