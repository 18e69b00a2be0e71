"""Batch jobs: each reads a layer of the lake, or a feed, and publishes tables."""
