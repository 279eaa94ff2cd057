"""Reusable DataFrame transformations that work for any number of series.

Keys may be heavily skewed. An operator therefore sorts a series in a single task only after aggregating it
to one row per hour or per slice, so the number of sorted rows does not grow with tick volume.
"""
