"""Predefined jobs over a directory of standard tables. Each takes ``(spark, data_dir)``.

Jobs that write output use a new directory under ``spark.checkpoint.dir``. To set the output path
or use other tables, call the function that the job delegates to.
"""
