"""Column expressions: rates, half-up rounding, weighting and labels."""
