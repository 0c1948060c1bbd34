"""Shared Column expressions used across the depot jobs."""
