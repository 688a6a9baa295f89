"""Replay-safe sinks: keyed upsert tables, per-batch folders, key-value hashes,
fan-out to several targets and user-written row writers."""
