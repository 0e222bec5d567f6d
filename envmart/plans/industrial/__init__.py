"""Industrial water quality per purification plant, from paged provider answers."""
