"""Job entry points. Each takes `(spark, data_dir)` and returns its result as a DataFrame.

`data_dir` contains the input tables as `<name>.parquet` and is treated as read-only. Jobs that
write output use a new folder under `spark.checkpoint.dir` and return the data read back from it.
To keep the output, call the underlying function in `gleanery.plans` or `gleanery.streaming` with
an output folder.
"""
