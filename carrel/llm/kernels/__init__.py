"""Vectorized kernels that run inside Spark tasks, on one bounded chunk of a partition at a time."""
