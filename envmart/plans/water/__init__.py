"""Hourly tap water quality: facility records -> insert-only history -> marts."""
