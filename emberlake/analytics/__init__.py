"""Reports on the lake and its data. Each function takes DataFrames and returns a DataFrame without publishing it.

By convention, a ``snapshot`` argument is a single Silver snapshot. A ``silver`` argument holds any number of
snapshots, identified by ``snapshot_date``.
"""
