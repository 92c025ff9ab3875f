"""Item view counts and rankings."""
