"""Corpus-level text analysis."""
