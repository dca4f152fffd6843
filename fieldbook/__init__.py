"""fieldbook: table jobs for five analysis workflows, written as Spark DataFrame plans.

Sub-packages:

* ``sources``   - declared schemas, readers and writers (Parquet, CSV, zip archives, workbooks).
* ``functions`` - column expressions: parsing, hashing, distances, distribution functions.
* ``operators`` - reusable DataFrame -> DataFrame operators (summaries, rolling form, as-of join,
  nearest site, connected components, encoders, least squares, ...).
* ``plans``     - the workflows themselves, one module per domain.
* ``streaming`` - incremental versions of batch jobs on Structured Streaming.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
