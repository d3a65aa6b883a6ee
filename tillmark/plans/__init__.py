"""Batch jobs that read input data, chain operators and write output tables."""
