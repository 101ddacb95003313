"""Engagement reports and anomaly checks for a social service's users and posts, on Spark."""

__version__ = "0.2.0"
