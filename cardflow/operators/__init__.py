"""Reusable DataFrame operators.  They take column names and parameters, know
nothing about cards, and are written so that no key, however hot, has to fit in
one task."""
