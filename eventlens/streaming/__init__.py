"""Base classes and execution utilities for Structured Streaming jobs."""
