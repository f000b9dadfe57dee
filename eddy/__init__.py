"""eddy: batch and streaming analytics jobs written as Spark DataFrame plans.

The package is organised by role:

* ``eddy.functions``  - Column expressions (tokenizers, strict number parsing, time arithmetic).
* ``eddy.sources``    - readers and writers: parquet tables, text files, topics, JDBC, keyed tables.
* ``eddy.operators``  - DataFrame -> DataFrame building blocks (windows, ranking, joins, sketches,
                        lateness, prefix scans, layout, user functions).
* ``eddy.streaming``  - Structured Streaming runners: replay a table as a stream, upsert sinks,
                        per-batch ranking, changelog joins.
* ``eddy.plans``      - the end-to-end jobs, each a function ``(spark, data_dir) -> DataFrame``.
"""

__version__ = "0.1.0"
