"""Column expressions and driver-side statistics used by the operators."""
