"""Named queries. Each is a function that takes `(spark, data_dir)` and returns a flat DataFrame.

`data_dir` contains the raw tables and landed feeds as `<name>.parquet` and is treated as read-only. If it is a
warehouse, its up-to-date derived tables are used. Queries that run a job write to a new folder under
`spark.checkpoint.dir` and return the job's output. Arrays are returned as `|`-delimited strings.

The `sql` folder contains independent DuckDB SQL implementations of the same queries; see `crosscheck`.
"""
