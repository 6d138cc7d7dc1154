"""Readers and writers for source files, the data lake, warehouse tables and databases."""
