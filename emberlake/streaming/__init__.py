"""Structured Streaming jobs that update tables incrementally.

Results are independent of arrival order, micro-batch boundaries and restarts.
"""
