"""Anomaly detection, forecasting and supervised models."""
