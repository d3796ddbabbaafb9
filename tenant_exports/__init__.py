"""Multi-tenant payroll exports, notifications and alarms on Apache Spark.

The package turns a multi-tenant recruitment store into per-tenant payroll
import files, and turns the invocation log of the export, notification and
alarm functions into clean tables, outbox messages and alarm windows.

Layout:

* ``sources``    - readers: Parquet tables, the invocation log, JDBC, stored scripts
* ``functions``  - column expressions: codes, text rules, JSON payloads, time buckets
* ``operators``  - reusable DataFrame operators: tenant joins, ordered string
  lists, attribute widening, fixed layouts, CSV rendering and publishing
* ``plans``      - the jobs and reports built from those operators
* ``streaming``  - Structured Streaming versions of the log jobs
* ``queries``    - every job as a function of ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
