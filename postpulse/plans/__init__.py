"""Engagement business logic, implemented as DataFrame transformations."""
