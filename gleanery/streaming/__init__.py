"""Streaming jobs that incrementally update a table as input files arrive.

Each takes ``(spark, data_dir)`` like a batch job, processes all available input and returns the table. With
``poll_minutes`` it keeps running instead. When restarted with the same ``out_dir``, it resumes from
its checkpoint.
"""
