"""Operators for preparing text corpora: filtering, deduplication, mixing, tokenising and sharding."""
