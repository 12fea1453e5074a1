"""Incremental sync of whole ERP extracts arriving on a stream (foreachBatch, replay-safe)."""
