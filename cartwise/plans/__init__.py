"""Whole jobs: read the input tables from a data folder, run operators, write tables."""
