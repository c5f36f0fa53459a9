"""Market basket analysis queries."""
