"""Named jobs.  Each public function takes ``(spark, base_dir, ...)``, reads
``<base_dir>/<table>.parquet`` with declared schemas and returns a lazy
DataFrame (jobs that must write, such as the sync, write under the shared
checkpoint folder and return what they wrote).

* ``engagement``  per-person engagement summary
* ``messages``    inbox statistics per profile and per conversation
* ``people``      CRM matching, contact dates, lead report, rankings
* ``sync``        upsert plan, payloads, merged hosted table, audits
* ``landing``     raw API pages to rows, and summaries built from them
* ``feeds``       feed, post, run and cohort analytics
* ``identity``    profiles and CRM leads resolved into persons
* ``approx``      sketch-based dashboard statistics
* ``triage``      the triage list per run, what followed decisions, suggestions from a Spark ML model
* ``outreach``    funnel from engagement to CRM, and likeness to people in the CRM
* ``decisions``   what triage decisions lead to: CRM records, follow-up, tag history, merged hosted rows
* ``origins``     where leads come from: new connections, contacts in companies, posts, the way into the CRM

Constants named ``*_SQL`` state a job's result for DuckDB over views named
after the tables; the tests compare each job with its statement.
"""
