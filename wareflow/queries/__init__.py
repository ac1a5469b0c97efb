"""Ready-made jobs over a folder of input tables, one function per job.

Each function takes a ``SparkSession`` and the folder holding the input Parquet
tables and returns a DataFrame; jobs that write files do so under a fresh folder in
the session's shared checkpoint folder and return what they read back.
"""
