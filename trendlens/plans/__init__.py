"""Built-in jobs. Each is a function that takes ``(spark, sf_dir)`` and returns a DataFrame.

``sf_dir`` is the directory of input tables. Jobs that write output use a new directory under
``spark.checkpoint.dir``. If a job can be expressed in plain SQL, a constant named after the job
holds the DuckDB reference query, and the tests compare the two results.
"""
