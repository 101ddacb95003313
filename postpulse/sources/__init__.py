"""Data sources for users and posts: typed tables, landed page responses and paginated APIs."""
