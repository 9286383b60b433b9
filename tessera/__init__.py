"""tessera: analytics jobs on Spark SQL, Spark ML and Structured Streaming.

The package is organised by layer:

* ``sources``   - table loaders with declared schemas, file readers and writers.
* ``functions`` - Column-expression helpers (key hashing, parsing, tokenising).
* ``operators`` - reusable DataFrame -> DataFrame operators (statistics,
  cleaning, features, evaluation, models, baskets, graphs).
* ``plans``     - the jobs themselves: each takes ``(spark, data_dir)`` and
  returns a DataFrame, reading the input tables from ``data_dir``.
* ``streaming`` - Structured Streaming jobs over the message stream.
"""

__version__ = "0.1.0"
