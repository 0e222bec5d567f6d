"""Hourly air quality: station records -> insert-only history -> metro marts."""
