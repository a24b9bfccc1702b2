"""Batch jobs. Each takes a SparkSession and an input directory, and returns its result as a DataFrame.

Jobs that persist tables or models also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Where a job can be expressed in SQL, ``sql/<job>.sql`` holds a DuckDB reference
query, and the tests compare the two results.
"""
