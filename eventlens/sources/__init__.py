"""Schemas and readers for the e-commerce logs, stored as typed tables or comma-separated text."""
