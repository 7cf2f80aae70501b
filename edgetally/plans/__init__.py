"""Batch jobs. Each takes ``(spark, tables_dir)``, reads the named parquet
tables it needs from that folder and returns the result DataFrame; jobs with
a sink also write it, under the shared folder named by
``spark.checkpoint.dir`` unless a path is passed."""
