"""Built-in queries: functions that take a SparkSession and a folder and return a DataFrame.

The folder is either a directory of raw Parquet tables or a lake, in which case its stored tables are used.
Queries that wrap a stateful or streaming job require raw tables; they run the job in fresh scratch space
and read back its output. The `sql` folder has single-node reference SQL for the exact queries.
"""
