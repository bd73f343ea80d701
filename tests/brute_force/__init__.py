"""Brute-force reference implementations that share no code with the library."""
