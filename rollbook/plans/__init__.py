"""Batch jobs.

Each job is a function that takes DataFrames and output paths. A companion entry point takes
`(spark, data_dir)`, runs the job on the tables in that directory and returns the result. Entry points
never modify the data directory: all output goes to a new directory under `spark.checkpoint.dir`.
Where a result can be expressed in SQL, a `.sql` file of the same name holds the equivalent DuckDB query.
"""
