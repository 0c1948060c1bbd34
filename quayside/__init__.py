"""Depot analytics on Spark.

Container repair depots price damage against customer tariffs, turn approved
estimates into work orders and invoices, move parts through depot stock and keep
an audit trail of every change. This package expresses that data work as Spark
DataFrame jobs:

* ``sources``   - typed readers for the depot tables and the call-log stream,
* ``functions`` - shared Column expressions (match codes, money, parsing, time),
* ``operators`` - pure DataFrame -> DataFrame jobs, grouped by business area,
* ``plans``     - runnable jobs of ``(spark, base_path)`` that read the tables,
                  run the operators and, where asked, publish their results,
* ``streaming`` - Structured Streaming forms of the audit and status jobs.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
