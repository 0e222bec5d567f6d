"""Monthly household electricity and apartment energy bills per region."""
