"""lakeshore: everyday data-lake work as Spark DataFrame and Structured Streaming jobs.

Subpackages:
    sources    readers for Parquet tables, versioned tables, CSV drops, job-run pages, commit logs
    functions  scalar helpers (text, time, JSON) built from Spark expressions
    operators  row changes, anti joins, windows, sessions, chain resolution
    plans      the named batch jobs over each kind of input
    streaming  Structured Streaming jobs with checkpoints
"""

__version__ = "0.1.0"
