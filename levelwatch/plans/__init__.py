"""End-to-end jobs and named queries over a folder of tables.

Each query function takes ``(spark, folder)``: it reads the tables it needs from the
folder (``<folder>/<table>.parquet``), runs the job as Spark transformations and returns
a DataFrame. Jobs that write outputs write them under the session's shared work folder
(``spark.checkpoint.dir``).
"""
