"""Readers and writers for input tables, warehouse tables, spreadsheets, databases and legacy archives."""
