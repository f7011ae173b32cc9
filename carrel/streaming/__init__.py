"""Structured Streaming jobs. Each processes all available files, then stops and returns its output table.

Checkpoints are stored in the output directory, so each run resumes where the previous one ended. No
watermark is used, so late rows are never dropped, and results do not depend on micro-batch
boundaries. ``files_per_batch`` limits the size of a micro-batch.
"""
