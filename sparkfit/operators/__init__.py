"""Reusable DataFrame operators that take column names and assume no particular schema."""
