"""Streaming jobs.

Every job takes a SparkSession, the input data directory and an optional ``output_dir``. It processes all
available files in its feed, stops, and returns the table it maintains. Rerunning it with the same
``output_dir`` resumes from the checkpoint, whether the previous run succeeded or failed.
"""
