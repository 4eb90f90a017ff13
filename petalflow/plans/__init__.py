"""Whole jobs: operators wired to inputs, outputs and side effects."""
