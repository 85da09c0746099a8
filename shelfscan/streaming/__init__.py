"""Structured Streaming jobs: latest state per key and extraction of arriving page snapshots."""
