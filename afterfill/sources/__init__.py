"""Readers for the book's input tables, the broker report archive and stored email."""
