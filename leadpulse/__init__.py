"""Social engagement and lead analytics on Spark.

The package turns landed exports of likes, comments, inbox messages, CRM leads
and the hosted lead table into per-person summaries, CRM matches, quality
audits and upserts.  Every job is a DataFrame-to-DataFrame function so that
Catalyst plans the whole job, and no data passes through the Spark driver.

Layout:

* ``functions``  column expressions (identity keys, list splitting, URNs,
  timestamps, JSON-safe cleaning, ordered first/last aggregates)
* ``sources``    declared schemas, table scans, landed-page parsing, sinks
* ``operators``  reusable DataFrame operators (engagement rollup, message
  statistics, CRM matching, upsert planning, top-k, graph components)
* ``plans``      the named jobs, each taking ``(spark, base_dir)``
* ``streaming``  Structured Streaming versions of the incremental jobs

``python -m leadpulse --list`` shows the jobs; ``python -m leadpulse JOB
BASE_DIR OUT_DIR`` runs one and writes its result as Parquet.
"""

__version__ = "0.1.0"
