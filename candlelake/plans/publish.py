"""Publishing jobs: inventory, committed lineage, classification, batches, appends, relayout."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.functions.paths import path_symbol
from candlelake.operators import uploads as U
from candlelake.plans.control import TYPED_CONTROL_CTES, classified, committed_cash, reconcile_input
from candlelake.plans.inputs import Inputs, fresh_lake
from candlelake.schemas import CASH_COLUMNS
from candlelake.session import materialize, work_dir
from candlelake.sinks import changes
from candlelake.sinks import logs as L
from candlelake.sinks import staging as G
from candlelake.sinks import tables as T
from candlelake.sources import files as S

DEFAULT_LOADED_AT = dt.datetime(2025, 7, 1, 6, 0, 0)


def staged_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed staged file with trade date, symbol, row count and size."""
    inputs = Inputs(spark, data_dir)
    return S.staged_inventory(inputs.staged_files, inputs.candles)


def scan_staged(spark: SparkSession, data_dir: str, paths: list[str] | None = None) -> DataFrame:
    """Candles of the chosen staged files; by default every file any manifest lists."""
    inputs = Inputs(spark, data_dir)
    if paths is None:
        chosen = inputs.manifests.select(F.explode("fetched_files").alias("path"))
    else:
        chosen = spark.createDataFrame([(p,) for p in paths], "path STRING")
    return S.scan_staged(inputs.candles, chosen)


def committed_sources(spark: SparkSession, data_dir: str, table_name: str = U.CASH_TABLE) -> DataFrame:
    """Every staged path already committed to a candle table, from its commit lineage."""
    return U.committed_sources(Inputs(spark, data_dir).snapshots, table_name)


def expire_snapshots(spark: SparkSession, data_dir: str, lake: str | None = None,
                     as_of: dt.datetime = DEFAULT_LOADED_AT) -> DataFrame:
    """Drop old commits from the candle tables' history, and return them with the source paths only they recorded.

    Those paths go to the lake's load log first, where later loads look for committed files. Only then is the history
    without the expired commits written, as ``tables/snapshot_summaries`` of the lake. A run cut short between both
    steps can be repeated: paths in the log twice count once.
    """
    lake = lake or fresh_lake(spark, data_dir)
    commits = materialize(U.with_expiry(Inputs(spark, data_dir).snapshots, as_of), f"{work_dir(spark, lake)}/commits")
    expired = materialize(U.expired_commits(commits), f"{work_dir(spark, lake)}/expired")
    L.append_expired_sources(expired, lake, as_of)
    materialize(commits.where("NOT expired").drop("expired"), f"{lake}/tables/snapshot_summaries")
    return expired


def classify_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetched file: missing, uploaded, empty, committed or pending."""
    return classified(Inputs(spark, data_dir))


def upload_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, how many fetched files are in each upload status."""
    inputs = Inputs(spark, data_dir)
    return U.upload_status_counts(inputs.manifests, classified(inputs))


def load_batches(spark: SparkSession, data_dir: str, batch_size: int = U.BATCH_SIZE) -> DataFrame:
    """Pending files per symbol, in path order, in commit batches."""
    return U.load_batches(classified(Inputs(spark, data_dir)), batch_size).drop("row_count")


def load_lineage(spark: SparkSession, data_dir: str, lake: str | None = None, batch_size: int = U.BATCH_SIZE,
                 loaded_at: dt.datetime = DEFAULT_LOADED_AT) -> DataFrame:
    """Publish every batch and append its lineage to the load log; returns the lineage."""
    lake = lake or fresh_lake(spark, data_dir)
    inputs = Inputs(spark, data_dir)
    batches = U.load_batches(classified(inputs), batch_size)
    G.publish_files(inputs.candles, _not_published(spark, batches, lake), lake, loaded_at)
    return U.load_lineage(batches)


def _not_published(spark: SparkSession, files: DataFrame, lake: str) -> DataFrame:
    """``files`` without those that this lake published: earlier, or just now by finishing an interrupted run."""
    changes.finish(spark, lake, T.CASH)
    done = U.lineage_sources(L.read_load_log(spark, lake)).withColumnRenamed("source_path", "path")
    return files.join(done, "path", "left_anti")


def synced_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows behind each manifest's fetched files."""
    inputs = Inputs(spark, data_dir)
    return U.synced_row_counts(inputs.manifests, S.file_row_counts(inputs.candles))


def record_progress(spark: SparkSession, data_dir: str, lake: str | None = None) -> DataFrame:
    """Manifests with empty and committed files marked uploaded; saved."""
    inputs = Inputs(spark, data_dir)
    updated = U.record_progress(inputs.manifests, classified(inputs))
    L.save_manifests(updated, lake or fresh_lake(spark, data_dir))
    return updated


def reconcile_manifests(spark: SparkSession, data_dir: str, lake: str | None = None, local_only: bool = False,
                        **range_args) -> DataFrame:
    """Each needed range against the stored manifest; conflicts are reported per symbol."""
    needed, manifests = reconcile_input(spark, data_dir, **range_args)
    out = U.reconcile_manifests(needed, manifests, local_only)
    L.write_rejects(U.manifest_conflicts(out), lake or fresh_lake(spark, data_dir), "reconcile_manifests")
    return out


def publish_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose upload record and commit lineage disagree."""
    inputs = Inputs(spark, data_dir)
    return U.publish_gaps(inputs.manifests, inputs.candles, committed_cash(inputs))


def orphan_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged files no manifest lists."""
    inputs = Inputs(spark, data_dir)
    return U.orphan_staged_files(inputs.staged_files, inputs.manifests, inputs.candles)


def append_candles(spark: SparkSession, data_dir: str, paths: list[str] | None = None, market_type: str = "cash",
                   lake: str | None = None, loaded_at: dt.datetime = DEFAULT_LOADED_AT) -> DataFrame:
    """Append the rows of the listed staged files to a candle table in one commit, with lineage.

    By default the list is every pending file of the publish batches. For futures and options, ``paths`` are Parquet files
    with the table's declared columns. The same list again after an interrupted run only finishes that run.
    """
    spec = T.spec_for(market_type)
    lake = lake or fresh_lake(spark, data_dir)
    if paths is not None and not paths:
        raise ValueError("append_candles needs at least one path")
    cut_short = changes.finish(spark, lake, spec)
    if spec is not T.CASH:
        return _append_files(spark, paths, spec, lake, loaded_at, cut_short)
    inputs = Inputs(spark, data_dir)
    if paths is None:
        chosen = _not_published(spark, U.load_batches(classified(inputs)).select("path"), lake)
    else:
        chosen = spark.createDataFrame([(p,) for p in paths], "path STRING").distinct()
    listed = chosen.join(S.file_row_counts(inputs.candles).withColumnRenamed("source_path", "path"), "path", "left").select(
        path_symbol(F.col("path")).alias("nse_symbol"), "path", F.lit(0).alias("batch_no"),
        F.coalesce("row_count", F.lit(0)).alias("row_count"))
    rows = S.scan_staged(inputs.candles, chosen).select(*CASH_COLUMNS)
    if cut_short is not None:
        listed = listed.join(U.lineage_sources(cut_short).withColumnRenamed("source_path", "path"), "path", "left_anti")
    G.publish_files(inputs.candles, listed, lake, loaded_at)
    return rows


def _append_files(spark: SparkSession, paths: list[str] | None, spec: T.TableSpec, lake: str, loaded_at: dt.datetime,
                  cut_short: DataFrame | None) -> DataFrame:
    """Append Parquet files of futures or options candles."""
    if paths is None:
        raise ValueError(f"name the files to append to {spec.name}")
    rows = spark.read.schema(spec.ddl).parquet(*paths).select(*spec.columns)
    listed = json.dumps(sorted(set(paths)), separators=(",", ":"))
    if cut_short is None or cut_short.where(F.col("source_paths") == listed).isEmpty():
        changes.change(spark, lake, spec, rows, U.rows_lineage(rows, listed, len(set(paths)), "append"), loaded_at)
    return rows


def relayout_table(spark: SparkSession, data_dir: str, lake: str | None = None) -> DataFrame:
    """Rewrite a lake's cash table in the declared layout at a new location, then switch the table.

    Without a ``lake``, the candles of the data folder are laid out as a new table.
    """
    if lake is None:
        lake, rows = fresh_lake(spark, data_dir), Inputs(spark, data_dir).candles.select(*CASH_COLUMNS)
    else:
        changes.finish(spark, lake, T.CASH)
        rows = changes.read_table(spark, lake, T.CASH)
    G.relayout(spark, rows, T.CASH, lake)
    return changes.read_table(spark, lake, T.CASH)


# Reference SQL (DuckDB dialect) stating what the publishing queries return, over
# the given tables registered as views under their own names. The tests compare
# the Spark jobs with these on the sample data.

STAGED_INVENTORY_SQL = """
WITH listed AS (SELECT path, max(length) AS length FROM staged_files GROUP BY path),
counts AS (SELECT source_path, count(*) AS n FROM cash_candles GROUP BY source_path)
SELECT l.path,
       try_cast(regexp_extract(l.path, '(\\d{4})/(\\d{2})/(\\d{2})/[^/]*$', 1) || '-' ||
                regexp_extract(l.path, '(\\d{4})/(\\d{2})/(\\d{2})/[^/]*$', 2) || '-' ||
                regexp_extract(l.path, '(\\d{4})/(\\d{2})/(\\d{2})/[^/]*$', 3) AS DATE) AS trade_date,
       regexp_replace(regexp_extract(l.path, '([^/]*)$', 1), '\\.parquet$', '') AS nse_symbol,
       coalesce(c.n, 0) AS row_count, l.length
FROM listed l LEFT JOIN counts c ON c.source_path = l.path
"""

ORPHAN_STAGED_FILES_SQL = """
WITH listed AS (SELECT path, max(length) AS length FROM staged_files GROUP BY path),
fetched AS (SELECT DISTINCT unnest(fetched_files) AS path FROM sync_manifests),
counts AS (SELECT source_path, count(*) AS n FROM cash_candles GROUP BY source_path)
SELECT l.path, coalesce(c.n, 0) AS row_count, l.length
FROM listed l LEFT JOIN counts c ON c.source_path = l.path
WHERE l.path NOT IN (SELECT path FROM fetched WHERE path IS NOT NULL)
"""

COMMITTED_SOURCES_SQL = """
WITH cash AS (SELECT summary FROM snapshot_summaries WHERE table_name = 'cash.ohlcv'),
single AS (SELECT summary['source_path'] AS p FROM cash),
lists AS (SELECT summary['source_paths'] AS v FROM cash),
parsed AS (
    SELECT unnest(from_json(v, '["VARCHAR"]')) AS p FROM lists
    WHERE v IS NOT NULL AND v <> '' AND json_valid(v) AND json_type(v) = 'ARRAY'
)
SELECT DISTINCT p AS source_path FROM (SELECT p FROM single UNION ALL SELECT p FROM parsed)
WHERE p IS NOT NULL AND p <> ''
"""

EXPIRE_SNAPSHOTS_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY committed_at DESC, snapshot_id DESC) AS n
    FROM (SELECT DISTINCT snapshot_id, table_name, committed_at FROM snapshot_summaries)
),
expired AS (
    SELECT snapshot_id, table_name, committed_at FROM ranked
    WHERE n > 10 AND committed_at < TIMESTAMP '2025-07-01 06:00:00' - INTERVAL 30 DAY
),
lists AS (
    SELECT snapshot_id, table_name, summary['source_paths'] AS v FROM snapshot_summaries
    WHERE json_valid(summary['source_paths']) AND json_type(summary['source_paths']) = 'ARRAY'
),
recorded AS (
    SELECT snapshot_id, table_name, summary['source_path'] AS path FROM snapshot_summaries
    UNION ALL SELECT snapshot_id, table_name, unnest(from_json(v, '["VARCHAR"]')) FROM lists
),
lost AS (
    SELECT r.snapshot_id, list_sort(list(DISTINCT r.path)) AS lost_paths FROM recorded r
    WHERE r.path <> '' AND r.snapshot_id IN (SELECT snapshot_id FROM expired)
      AND NOT EXISTS (SELECT 1 FROM recorded k WHERE k.table_name = r.table_name AND k.path = r.path
                      AND k.snapshot_id NOT IN (SELECT snapshot_id FROM expired))
    GROUP BY r.snapshot_id
)
SELECT snapshot_id, table_name, committed_at, coalesce(lost_paths, []) AS lost_paths
FROM expired LEFT JOIN lost USING (snapshot_id)
"""

SYNCED_ROW_COUNTS_SQL = """
WITH files AS (SELECT DISTINCT nse_symbol, unnest(fetched_files) AS path FROM sync_manifests),
counts AS (SELECT source_path, count(*) AS n FROM cash_candles GROUP BY source_path),
per_symbol AS (
    SELECT f.nse_symbol, sum(coalesce(c.n, 0)) AS n
    FROM files f LEFT JOIN counts c ON c.source_path = f.path GROUP BY f.nse_symbol
)
SELECT m.nse_symbol, CAST(coalesce(p.n, 0) AS BIGINT) AS row_count
FROM sync_manifests m LEFT JOIN per_symbol p ON p.nse_symbol = m.nse_symbol
"""

SCAN_STAGED_SQL = """
SELECT datetime, trade_date, nse_symbol, exchange_code, product_type, open, high, low, close, volume, "count",
       ingested_at, source_path
FROM cash_candles
WHERE source_path IN (SELECT unnest(fetched_files) FROM sync_manifests)
"""

CLASSIFY_UPLOADS_SQL = f"""
WITH committed AS ({COMMITTED_SOURCES_SQL}),
fetched AS (SELECT DISTINCT nse_symbol, unnest(fetched_files) AS path FROM sync_manifests),
counts AS (SELECT source_path, count(*) AS n FROM cash_candles GROUP BY source_path),
staged AS (SELECT DISTINCT path FROM staged_files)
SELECT f.nse_symbol, f.path, coalesce(c.n, 0) AS row_count,
       CASE WHEN s.path IS NULL THEN 'missing'
            WHEN coalesce(list_contains(m.uploaded_files, f.path), false) THEN 'uploaded'
            WHEN coalesce(c.n, 0) = 0 THEN 'empty'
            WHEN k.source_path IS NOT NULL THEN 'committed'
            ELSE 'pending' END AS status
FROM fetched f
JOIN sync_manifests m ON m.nse_symbol = f.nse_symbol
LEFT JOIN counts c ON c.source_path = f.path
LEFT JOIN staged s ON s.path = f.path
LEFT JOIN committed k ON k.source_path = f.path
WHERE f.path IS NOT NULL
"""

UPLOAD_STATUS_COUNTS_SQL = f"""
WITH classified AS ({CLASSIFY_UPLOADS_SQL})
SELECT m.nse_symbol,
       count(c.status) FILTER (WHERE c.status = 'missing') AS missing,
       count(c.status) FILTER (WHERE c.status = 'uploaded') AS uploaded,
       count(c.status) FILTER (WHERE c.status = 'empty') AS empty,
       count(c.status) FILTER (WHERE c.status = 'committed') AS committed,
       count(c.status) FILTER (WHERE c.status = 'pending') AS pending,
       count(c.status) AS total
FROM sync_manifests m LEFT JOIN classified c ON c.nse_symbol = m.nse_symbol
GROUP BY m.nse_symbol
"""

LOAD_BATCHES_SQL = f"""
WITH classified AS ({CLASSIFY_UPLOADS_SQL})
SELECT nse_symbol, path,
       CAST((row_number() OVER (PARTITION BY nse_symbol ORDER BY path COLLATE "C") - 1) // 25 AS INTEGER) AS batch_no
FROM classified WHERE status = 'pending'
"""

PUBLISH_GAPS_SQL = f"""
WITH committed AS ({COMMITTED_SOURCES_SQL}),
counts AS (SELECT source_path, count(*) AS n FROM cash_candles GROUP BY source_path),
m AS (
    SELECT nse_symbol, coalesce(fetched_files, CAST([] AS VARCHAR[])) AS f,
           coalesce(uploaded_files, CAST([] AS VARCHAR[])) AS u
    FROM sync_manifests
),
paths AS (SELECT DISTINCT nse_symbol, unnest(list_concat(f, u)) AS path FROM m),
judged AS (
    SELECT p.nse_symbol, p.path,
           CASE WHEN list_contains(m.u, p.path) AND coalesce(c.n, 0) > 0 AND k.source_path IS NULL
                    THEN 'uploaded_not_committed'
                WHEN list_contains(m.f, p.path) AND k.source_path IS NOT NULL AND NOT list_contains(m.u, p.path)
                    THEN 'committed_not_uploaded' END AS issue
    FROM paths p JOIN m ON m.nse_symbol = p.nse_symbol
    LEFT JOIN counts c ON c.source_path = p.path
    LEFT JOIN committed k ON k.source_path = p.path
)
SELECT nse_symbol, path, issue FROM judged WHERE issue IS NOT NULL
"""

RECORD_PROGRESS_SQL = f"""
WITH classified AS ({CLASSIFY_UPLOADS_SQL}),
found AS (SELECT nse_symbol, list(path) AS p FROM classified WHERE status IN ('empty', 'committed') GROUP BY nse_symbol)
SELECT m.nse_symbol, m.breeze_code, m.from_date, m.to_date,
       list_sort(list_distinct(coalesce(m.fetched_files, CAST([] AS VARCHAR[])))) AS fetched_files,
       list_sort(list_distinct(list_concat(coalesce(m.uploaded_files, CAST([] AS VARCHAR[])),
                                           coalesce(f.p, CAST([] AS VARCHAR[]))))) AS uploaded_files
FROM sync_manifests m LEFT JOIN found f ON f.nse_symbol = m.nse_symbol
"""

LOAD_LINEAGE_SQL = f"""
WITH classified AS ({CLASSIFY_UPLOADS_SQL}),
batches AS (
    SELECT nse_symbol, path, row_count,
           CAST((row_number() OVER (PARTITION BY nse_symbol ORDER BY path COLLATE "C") - 1) // 25 AS INTEGER) AS batch_no,
           try_cast(regexp_extract(path, '(\\d{{4}})/(\\d{{2}})/(\\d{{2}})/[^/]*$', 1) || '-' ||
                    regexp_extract(path, '(\\d{{4}})/(\\d{{2}})/(\\d{{2}})/[^/]*$', 2) || '-' ||
                    regexp_extract(path, '(\\d{{4}})/(\\d{{2}})/(\\d{{2}})/[^/]*$', 3) AS DATE) AS path_date
    FROM classified WHERE status = 'pending'
)
SELECT nse_symbol, batch_no, min(path_date) AS trade_date_from, max(path_date) AS trade_date_to,
       CAST(to_json(list(path ORDER BY path COLLATE "C")) AS VARCHAR) AS source_paths, 'append' AS write_mode,
       count(*) AS file_count, CAST(sum(row_count) AS BIGINT) AS row_count
FROM batches GROUP BY nse_symbol, batch_no
"""

MARK_COMPLETED_SQL = f"""
WITH {TYPED_CONTROL_CTES},
classified AS ({CLASSIFY_UPLOADS_SQL}),
synced AS ({SYNCED_ROW_COUNTS_SQL}),
done AS (
    SELECT 'cash' AS market_type, m.nse_symbol,
           CASE WHEN c.status = 'completed' AND c.from_date IS NOT NULL THEN least(c.from_date, m.from_date)
                ELSE m.from_date END AS from_date,
           m.to_date, y.row_count
    FROM sync_manifests m
    LEFT JOIN cash c ON c.nse_symbol = m.nse_symbol
    JOIN synced y ON y.nse_symbol = m.nse_symbol
    WHERE len(coalesce(m.fetched_files, CAST([] AS VARCHAR[]))) > 0
      AND NOT EXISTS (SELECT 1 FROM classified x WHERE x.nse_symbol = m.nse_symbol
                      AND x.status NOT IN ('uploaded', 'empty', 'committed'))
)
SELECT coalesce(s.market_type, k.market_type) AS market_type, coalesce(s.nse_symbol, k.nse_symbol) AS nse_symbol,
       CASE WHEN k.nse_symbol IS NOT NULL THEN 'completed' ELSE s.status END AS status,
       CASE WHEN k.nse_symbol IS NOT NULL THEN k.from_date ELSE s.from_date END AS from_date,
       CASE WHEN k.nse_symbol IS NOT NULL THEN k.to_date ELSE s.to_date END AS to_date,
       CASE WHEN k.nse_symbol IS NOT NULL THEN k.row_count ELSE s.row_count END AS row_count,
       CASE WHEN k.nse_symbol IS NOT NULL THEN 'data/cash/' || k.nse_symbol ELSE s.local_path END AS local_path,
       CASE WHEN k.nse_symbol IS NOT NULL THEN NULL ELSE s.r2_prefix END AS r2_prefix,
       CASE WHEN k.nse_symbol IS NOT NULL THEN NULL ELSE s.error END AS error,
       s.started_at,
       CASE WHEN k.nse_symbol IS NOT NULL THEN TIMESTAMP '2025-07-01 06:00:00' ELSE s.completed_at END AS completed_at,
       CASE WHEN k.nse_symbol IS NOT NULL THEN TIMESTAMP '2025-07-01 06:00:00' ELSE s.updated_at END AS updated_at
FROM states s FULL JOIN done k ON s.market_type = k.market_type AND s.nse_symbol = k.nse_symbol
"""
