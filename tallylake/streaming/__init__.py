"""Restartable Structured Streaming jobs that process all available files and then stop."""
