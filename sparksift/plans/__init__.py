"""Skew-resistant DataFrame transformations that keep tasks balanced when one key dominates the data."""
