"""Utilities that keep task sizes bounded when data is skewed by key."""
