"""Named jobs over the project tables.

Each job is a function of ``(spark, data_dir, ...)`` that reads the tables it
needs from ``data_dir`` and returns a DataFrame. Jobs that must leave a table
behind write it under the session's shared folder (``spark.checkpoint.dir``)
or an explicit ``output`` path, and return the written table. The ``*_SQL``
constants beside a job state its expected result as DuckDB SQL over views
named after the tables; the tests compare the two.
"""
