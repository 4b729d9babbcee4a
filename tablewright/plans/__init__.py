"""Whole jobs composed from functions, sources and operators."""
