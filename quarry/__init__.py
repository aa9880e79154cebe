"""quarry: analytics jobs on Spark.

Text and key/value counts, table exploration, column profiling and cleaning,
tabular machine learning with MLlib, and windowed counts over log streams,
all written as DataFrame plans so Catalyst and Tungsten choose the physical
strategy.

Layout:

- ``sources``: reading tables, text and JSON lines; writing tables and text.
- ``functions``: column expressions (tokenizing, lenient parsing, flags).
- ``operators``: DataFrame-to-DataFrame building blocks (counts, joins,
  profiles, fills, ordered folds).
- ``ml``: feature preparation, model tuning and evaluation metrics.
- ``streaming``: Structured Streaming jobs with checkpointed sinks.
- ``plans``: the named jobs over the project tables, each a function of
  ``(spark, data_dir)`` returning a DataFrame.
"""

__version__ = "0.1.0"
