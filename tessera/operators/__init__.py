"""Reusable DataFrame operators: skew-safe sequencing, running sums, metrics, linear models, vectors."""
