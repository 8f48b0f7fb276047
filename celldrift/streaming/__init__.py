"""Structured Streaming jobs that incrementally update Parquet tables as files arrive.

By default a job processes all available files, stops and returns its table. When restarted with the
same ``output_dir``, it processes only new files. Use ``StreamOptions`` to run it continuously.
Results never depend on batch sizes, arrival order or restarts.
"""
