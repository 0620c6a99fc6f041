"""Playtide: track player count trends for online games with Apache Spark."""

__version__ = "0.1.0"
