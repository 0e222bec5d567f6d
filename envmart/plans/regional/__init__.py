"""Reports that combine several feeds per ISO region."""
