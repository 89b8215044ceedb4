"""Readers and writers: landed objects, feeds, CSV exports, weather replies, tables."""
