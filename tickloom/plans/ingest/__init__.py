"""Ingestion of landed API responses into raw tables."""
