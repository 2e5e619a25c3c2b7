"""Structured Streaming jobs.

Each job reads Parquet files arriving at its input path and stores its tables and checkpoint in its output
directory. By default, it processes all available data and stops; rerunning with the same ``output_dir`` resumes
from the checkpoint. If ``poll_seconds`` is set, it keeps running with that trigger interval.
"""
