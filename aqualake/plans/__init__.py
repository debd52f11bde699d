"""Layer builders and analytical queries."""
