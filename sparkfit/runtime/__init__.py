"""Sessions, shared storage and the few execution patterns that the operators have in common."""
