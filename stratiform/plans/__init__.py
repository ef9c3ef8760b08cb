"""Jobs of the depression-stratification study, composed from the generic operators."""
