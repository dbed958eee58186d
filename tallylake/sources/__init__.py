"""Readers and decoders for raw exports, snapshots, change logs and API responses."""
