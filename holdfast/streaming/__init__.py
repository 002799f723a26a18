"""Structured Streaming jobs.

Each job processes all available files, stops, and returns its output table. When rerun with the same
``out_dir``, it resumes from its checkpoint, so no row is lost or counted twice.
"""
