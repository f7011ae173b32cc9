"""Batch jobs. Each takes a SparkSession and an input directory, writes any outputs, and returns its result.

Jobs that write take ``output_dir``, the root of a ``TableStore``; if it is omitted, they use a new
scratch store. The input directory is never modified. Jobs are idempotent: rerunning one on the same
output directory, after either an interrupted or a successful run, never applies a change twice.
"""
