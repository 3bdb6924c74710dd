"""Whole jobs over a folder of tables: one function per job, taking (spark, tables_root).

``tables_root`` holds the recommender's tables as ``<name>.parquet``. Jobs
that store results write them as new versions below the session's shared
folder (``spark.checkpoint.dir``) and return the DataFrame of their result.
"""
