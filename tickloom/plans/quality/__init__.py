"""Data quality checks for the raw tables and downstream models."""
