"""Readers for input tables and landed feeds, plus the output tables and files that jobs write."""
