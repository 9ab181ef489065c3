"""Shared storage utilities: scratch directories and atomically updated tables."""
