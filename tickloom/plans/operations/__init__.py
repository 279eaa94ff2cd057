"""Feed operations: polling, API quotas and the twice-daily timetable."""
