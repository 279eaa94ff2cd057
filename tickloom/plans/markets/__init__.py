"""Market analytics across series and exchanges."""
