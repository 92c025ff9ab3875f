"""Performance analytics for the app's marketing channels."""
