"""Consolidate broker position reports into one holdings table with financing spreads."""
