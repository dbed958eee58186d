"""Batch jobs and reports, implemented as functions that take DataFrames or a lake."""
