"""Daily regional solar generation: provider answers -> raw history -> ISO-tagged mart."""
