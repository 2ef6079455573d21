"""The batch jobs.

Every job takes a session and a data folder and returns a DataFrame. Jobs that write, or that use
what other jobs wrote, also take ``output_dir``; see ``epitherm.sources.workspace.Workspace`` for
what happens without one. Each module lists its jobs in ``__all__``. Where plain SQL can state a
job's result, that statement stands beside it in ``<module>_sql.py``, in DuckDB's dialect.
"""
