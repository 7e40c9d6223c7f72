"""Ready-to-run queries over a folder of Parquet input tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Intermediate data is written to a
new folder under ``spark.checkpoint.dir``; to choose the folders, call the jobs in ``plans`` and
``streaming`` or use the command line. ``sql/`` contains DuckDB SQL equivalents of many queries.
"""
