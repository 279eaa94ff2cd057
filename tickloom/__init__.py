"""Spark pipelines that turn raw bitcoin, gold and exchange-rate API responses into data marts and reports."""
