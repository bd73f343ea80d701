"""Readers, parsers and generators that turn stored or raw input into typed DataFrames."""
