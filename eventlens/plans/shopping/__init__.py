"""Shopping behavior analysis across the view-to-purchase funnel."""
