"""Batch jobs, grouped by domain.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. It also accepts an
``out_dir`` (see :class:`gleanery.workspace.Workspace`) and keyword options. A ``.sql`` file next to
a job contains the equivalent DuckDB query; the tests compare their results.
"""
