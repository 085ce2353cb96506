"""Idempotent writers: reruns and replays do not create duplicates."""
