"""Page view and unique visitor analytics."""
