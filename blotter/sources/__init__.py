"""Data sources: stored tables, landed JSON pages and the paginated feed API."""
