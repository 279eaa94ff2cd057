"""Historical lookups, charts and statistics for individual price series."""
