"""Continuous and incremental loading of monthly delivery files."""
