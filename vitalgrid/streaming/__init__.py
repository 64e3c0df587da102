"""Streaming jobs that incrementally update stored results as source files arrive.

Each job resumes from the checkpoint in its ``output_dir`` and produces the same result regardless of arrival order
or batch boundaries. Late-arriving rows are never dropped.
"""
