"""Reusable DataFrame transforms for building jobs."""
