"""Operators that derive per-fund trades and downstream feeds from snapshots of the live order list."""
