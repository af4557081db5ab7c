"""Predefined queries: each takes a SparkSession and an input directory, and returns a DataFrame.

Reports are read-only and include any data that jobs have loaded into ``tables_dir``. The functions in ``job_trials``
and ``stream_trials`` run a job end to end against new tables in the shared scratch directory and return its output.
"""
