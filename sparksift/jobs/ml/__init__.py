"""Anomaly detection and model training jobs."""
