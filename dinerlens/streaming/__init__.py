"""Incremental loading of newly arriving review files."""
