"""Operators for large text corpora: filtering, deduplication, scoring, extraction and packing."""
