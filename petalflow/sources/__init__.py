"""Readers for the project's tables and uploaded files."""
