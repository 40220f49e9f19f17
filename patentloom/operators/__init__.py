"""Generic, skew-tolerant DataFrame operators with no patent-specific logic."""
