"""kpiflow: time-series KPI and message analytics as composable Spark DataFrame jobs.

The package is organised by role:

* ``kpiflow.functions`` - column expressions (time normalisation, calendar
  periods, text tokens, rounding) that stay inside Spark's code generation.
* ``kpiflow.sources`` - readers with explicit schemas, range scans, the status
  archive, stored tables and file sinks.
* ``kpiflow.operators`` - DataFrame -> DataFrame operators: filters, period
  aggregates, gap-filled resampling, ordered-series windows, search and
  sentiment scoring.
* ``kpiflow.plans`` - end-to-end jobs that read a folder of tables and return
  a result DataFrame.
* ``kpiflow.streaming`` - incremental Structured Streaming jobs.
"""

__version__ = "0.1.0"
