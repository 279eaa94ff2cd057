"""Machine learning models trained on quote data."""
