"""Aggregation jobs for requests, products and hosts."""
