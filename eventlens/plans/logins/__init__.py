"""Attack detection on the login log."""
