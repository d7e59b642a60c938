"""Built-in jobs that run on a directory of Parquet tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write data read it back and
return it. They write to ``output``, which defaults to a new directory under ``spark.checkpoint.dir``.
A streaming job resumes when rerun with the same ``output``; any other job needs a new one.
"""
