"""Placeholder strings for missing values in cleaned tables and on the dashboard."""

UNKNOWN_ID = "UNKNOWN"
UNKNOWN = "Unknown"
UNKNOWN_INVENTOR = "Unknown Inventor"
UNKNOWN_ASSIGNEE = "Unknown Assignee"
NO_ABSTRACT = "No abstract available"
