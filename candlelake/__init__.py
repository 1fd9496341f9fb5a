"""candlelake: market candle data (stocks, futures, options) as Spark jobs.

The package turns landed broker responses into typed candle tables, plans
resumable backfills for every symbol at once, publishes staged day files
idempotently with lineage, keeps sync state, and answers the futures and
options questions analysts ask of the lake.

Layout:

* ``functions``  column expressions (JSON truthiness, date and number rules, paths)
* ``sources``    readers with declared schemas, typed control tables, SQL access
* ``operators``  DataFrame-to-DataFrame jobs (normalize, analytics, state, loads)
* ``sinks``      table writers (staging, append, replace, relayout, logs, rejects)
* ``plans``      runnable jobs that read a data folder and return a DataFrame
* ``streaming``  the exactly-once ingest stream
"""

__version__ = "0.1.0"
