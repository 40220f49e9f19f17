"""Output storage: versioned table folders, delimited exports and shared scratch storage."""
