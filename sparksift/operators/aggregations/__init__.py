"""Bucket, metric, time series and rollup aggregations. Results are flat tables with one column per key."""
