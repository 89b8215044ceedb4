"""Structured Streaming jobs over the append-only staging table and weather replies.

Nothing here uses a watermark: a correction of any age must still be
applied, so the only state is the source offsets, the per-key winners and
the target tables.
"""
