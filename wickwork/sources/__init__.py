"""Batch and streaming readers for tables, captured frames and topics."""
