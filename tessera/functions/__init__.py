"""Scalar Column functions and the small numeric helpers used on aggregated rows."""
