"""Fraud detection views that combine multiple logs."""
