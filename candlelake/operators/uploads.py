"""Publishing staged files: what is committed, what is pending, batches, lineage.

File lists are exploded into (symbol, path) rows and joined on the path;
no row carries another list, so work grows with the number of files, not its
square. Row counts are aggregated per file before any join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlelake.functions.paths import cash_path, path_date, path_symbol
from candlelake.sources.control import manifest_paths
from candlelake.sources.files import file_row_counts

CASH_TABLE = "cash.ohlcv"
STATUSES = ("missing", "uploaded", "empty", "committed", "pending")
BATCH_SIZE = 25
KEPT_DAYS, KEPT_COMMITS = 30, 10  # declared retention of the candle tables' history


def committed_sources(snapshots: DataFrame, table_name: str = CASH_TABLE) -> DataFrame:
    """Distinct staged paths in a table's commit lineage.

    From ``source_path`` when non-empty, and from each element of the JSON
    list ``source_paths``; empty values and lists that do not parse add nothing.
    """
    return recorded_sources(snapshots.where(F.col("table_name") == table_name)).select("source_path").distinct()


def recorded_sources(snapshots: DataFrame) -> DataFrame:
    """``snapshot_id, table_name, source_path`` for every staged path that a commit records."""
    commit = ["snapshot_id", "table_name"]
    single = snapshots.select(*commit, F.try_element_at("summary", F.lit("source_path")).alias("source_path"))
    listed = snapshots.select(*commit, F.explode(
        F.from_json(F.try_element_at("summary", F.lit("source_paths")), "array<string>")).alias("source_path"))
    return single.unionByName(listed).where(F.col("source_path").isNotNull() & (F.col("source_path") != ""))


def with_expiry(snapshots: DataFrame, as_of: dt.datetime, days: int = KEPT_DAYS, latest: int = KEPT_COMMITS) -> DataFrame:
    """Commits with ``expired``: whether they are over ``days`` old and not among the ``latest`` of their table."""
    by_time = Window.partitionBy("table_name").orderBy(F.desc("committed_at"), F.desc("snapshot_id"))
    # Only ids and times are ranked; a table's long history is cut to its latest commits before the shuffle.
    recent = snapshots.select("snapshot_id", "table_name", "committed_at").distinct().withColumn(
        "n", F.row_number().over(by_time)).where(F.col("n") <= latest).select("snapshot_id", F.lit(True).alias("recent"))
    is_old = F.col("committed_at") < F.lit(as_of - dt.timedelta(days=days)).cast("timestamp_ntz")
    return snapshots.join(recent, "snapshot_id", "left").withColumn(
        "expired", F.coalesce(is_old, F.lit(False)) & F.col("recent").isNull()).select(*snapshots.columns, "expired")


def expired_commits(snapshots: DataFrame) -> DataFrame:
    """Each expired commit with the paths that no kept commit of its table records, from ``with_expiry`` rows."""
    expired, kept = snapshots.where("expired"), snapshots.where("NOT expired")
    lost = recorded_sources(expired).join(recorded_sources(kept), ["table_name", "source_path"], "left_anti").groupBy(
        "snapshot_id").agg(F.array_sort(F.collect_set("source_path")).alias("lost_paths"))
    return expired.select("snapshot_id", "table_name", "committed_at").distinct().join(lost, "snapshot_id", "left").select(
        "snapshot_id", "table_name", "committed_at",
        F.coalesce("lost_paths", F.array().cast("array<string>")).alias("lost_paths"))


def lineage_sources(load_log: DataFrame, market_type: str = "cash") -> DataFrame:
    """Distinct paths recorded in a load log's ``source_paths`` lists."""
    return (
        load_log.where(F.col("market_type") == market_type)
        .select(F.explode(F.from_json("source_paths", "array<string>")).alias("source_path"))
        .where(F.col("source_path").isNotNull() & (F.col("source_path") != ""))
        .distinct()
    )


def classify_uploads(manifests: DataFrame, staged_files: DataFrame, row_counts: DataFrame,
                     committed: DataFrame) -> DataFrame:
    """Status per distinct (nse_symbol, fetched path), first that applies:
    missing, uploaded, empty, committed, pending. ``row_counts`` has the rows of each ``source_path``."""
    fetched = manifest_paths(manifests, "fetched_files")
    uploaded = manifest_paths(manifests, "uploaded_files").withColumn("_uploaded", F.lit(True))
    staged = staged_files.select("path").distinct().withColumn("_staged", F.lit(True))
    counts = row_counts.withColumnRenamed("source_path", "path")
    done = committed.select(F.col("source_path").alias("path")).distinct().withColumn("_committed", F.lit(True))
    rows = (
        fetched.join(uploaded, ["nse_symbol", "path"], "left")
        .join(staged, "path", "left")
        .join(counts, "path", "left")
        .join(done, "path", "left")
    )
    row_count = F.coalesce("row_count", F.lit(0).cast("bigint"))
    status = (
        F.when(F.col("_staged").isNull(), F.lit("missing"))
        .when(F.col("_uploaded").isNotNull(), F.lit("uploaded"))
        .when(row_count == 0, F.lit("empty"))
        .when(F.col("_committed").isNotNull(), F.lit("committed"))
        .otherwise(F.lit("pending"))
    )
    return rows.select("nse_symbol", "path", row_count.alias("row_count"), status.alias("status"))


def upload_status_counts(manifests: DataFrame, classified: DataFrame) -> DataFrame:
    """Per manifest, the number of fetched files in each status, and their total."""
    counts = classified.groupBy("nse_symbol").agg(
        *[F.sum(F.when(F.col("status") == s, 1).otherwise(0)).cast("bigint").alias(s) for s in STATUSES]
    )
    zero = F.lit(0).cast("bigint")
    out = manifests.select("nse_symbol").join(counts, "nse_symbol", "left").select(
        "nse_symbol", *[F.coalesce(s, zero).alias(s) for s in STATUSES]
    )
    total = F.col(STATUSES[0])
    for s in STATUSES[1:]:
        total = total + F.col(s)
    return out.withColumn("total", total)


def load_batches(classified: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Pending files per symbol in binary path order, cut into batches of ``batch_size``."""
    from pyspark.sql import Window

    if batch_size < 1:
        raise ValueError("batch_size must be >= 1")
    w = Window.partitionBy("nse_symbol").orderBy("path")
    return classified.where(F.col("status") == "pending").select(
        "nse_symbol", "path", F.floor((F.row_number().over(w) - 1) / batch_size).cast("int").alias("batch_no"),
        "row_count",
    )


def load_lineage(batches: DataFrame, write_mode: str = "append") -> DataFrame:
    """One lineage row per (nse_symbol, batch_no): date span, compact JSON paths, counts."""
    return batches.groupBy("nse_symbol", "batch_no").agg(
        F.min(path_date(F.col("path"))).alias("trade_date_from"),
        F.max(path_date(F.col("path"))).alias("trade_date_to"),
        F.to_json(F.array_sort(F.collect_list("path"))).alias("source_paths"),
        F.lit(write_mode).alias("write_mode"),
        F.count(F.lit(1)).alias("file_count"),
        F.sum("row_count").cast("bigint").alias("row_count"),
    )


def rows_lineage(rows: DataFrame, source_paths: str = "[]", file_count: int = 0, write_mode: str = "overwrite") -> DataFrame:
    """One lineage row per underlying of futures or options candles: date span and rows."""
    return rows.groupBy("underlying").agg(
        F.min("trade_date").alias("trade_date_from"), F.max("trade_date").alias("trade_date_to"),
        F.count(F.lit(1)).alias("row_count"),
    ).select(
        F.col("underlying").alias("nse_symbol"), F.lit(0).alias("batch_no"), "trade_date_from", "trade_date_to",
        F.lit(source_paths).alias("source_paths"), F.lit(write_mode).alias("write_mode"),
        F.lit(file_count).cast("bigint").alias("file_count"), "row_count",
    )


def synced_row_counts(manifests: DataFrame, row_counts: DataFrame) -> DataFrame:
    """Rows behind each manifest's distinct fetched files, by the rows of each ``source_path``; 0 when none."""
    counts = row_counts.withColumnRenamed("source_path", "path")
    per_symbol = manifest_paths(manifests).join(counts, "path").groupBy("nse_symbol").agg(
        F.sum("row_count").alias("_rows")
    )
    return manifests.select("nse_symbol").join(per_symbol, "nse_symbol", "left").select(
        "nse_symbol", F.coalesce("_rows", F.lit(0)).cast("bigint").alias("row_count")
    )


def record_progress(manifests: DataFrame, classified: DataFrame) -> DataFrame:
    """Manifests with files found empty or committed added to ``uploaded_files``, as sorted sets."""
    found = classified.where(F.col("status").isin("empty", "committed")).groupBy("nse_symbol").agg(
        F.collect_set("path").alias("_found")
    )
    empty = F.array().cast("array<string>")
    return manifests.join(found, "nse_symbol", "left").select(
        "nse_symbol", "breeze_code", "from_date", "to_date",
        F.array_sort(F.array_distinct("fetched_files")).alias("fetched_files"),
        F.array_sort(F.array_union("uploaded_files", F.coalesce("_found", empty))).alias("uploaded_files"),
    )


def reconcile_manifests(needed: DataFrame, manifests: DataFrame, local_only: bool = False) -> DataFrame:
    """Compare each needed range with the stored one: create, reuse, reset, extend or conflict."""
    stored = manifests.select(
        "nse_symbol", F.lit(True).alias("_has"), F.col("from_date").alias("old_from"),
        F.col("to_date").alias("old_to"), "fetched_files", "uploaded_files",
    )
    rows = needed.select("nse_symbol", F.col("from_date").alias("new_from"), F.col("to_date").alias("new_to")).join(
        stored, "nse_symbol", "left"
    )
    all_uploaded = (F.size("fetched_files") > 0) & (F.size(F.array_except("fetched_files", "uploaded_files")) == 0)
    touches = (F.col("old_from") <= F.date_add("new_to", 1)) & (F.col("new_from") <= F.date_add("old_to", 1))
    action = (
        F.when(F.col("_has").isNull(), F.lit("create"))
        .when((F.col("old_from") == F.col("new_from")) & (F.col("old_to") == F.col("new_to")), F.lit("reuse"))
        .when(all_uploaded | F.lit(local_only), F.lit("reset"))
        .when(touches, F.lit("extend"))
        .otherwise(F.lit("conflict"))
    )
    a = F.col("action")
    return rows.withColumn("action", action).select(
        "nse_symbol", "action",
        F.when(a.isin("create", "reset"), F.col("new_from")).when(a == "extend", F.least("old_from", "new_from"))
        .otherwise(F.col("old_from")).alias("from_date"),
        F.when(a.isin("create", "reset"), F.col("new_to")).when(a == "extend", F.greatest("old_to", "new_to"))
        .otherwise(F.col("old_to")).alias("to_date"),
        F.when(a.isin("create", "reset"), F.lit(0)).otherwise(F.size("fetched_files")).cast("int").alias("fetched_count"),
    )


def manifest_conflicts(reconciled: DataFrame) -> DataFrame:
    """The symbols whose needed range can't be joined to their unfinished one, as rejects."""
    return reconciled.where(F.col("action") == "conflict").select(
        F.lit(None).cast("bigint").alias("response_id"), "nse_symbol", F.lit(None).cast("int").alias("record_pos"),
        F.lit("manifest_conflict").alias("reject_reason"),
        F.to_json(F.struct("nse_symbol", "from_date", "to_date")).alias("raw"),
    )


def planned_manifests(reconciled: DataFrame, manifests: DataFrame, symbols: DataFrame,
                      staged_files: DataFrame) -> DataFrame:
    """All manifests, those of ``reconciled`` symbols with the range and files decided there.

    A new or reset range starts without files, a conflict changes nothing. Days
    of a range that are staged already count as fetched, so they are not asked for again.
    """
    plan = reconciled.where(F.col("action") != "conflict").select(
        "nse_symbol", F.col("action").isin("create", "reset").alias("_fresh"), F.col("from_date").alias("_from"),
        F.col("to_date").alias("_to"))
    path = F.col("path")
    staged = (
        staged_files.select("path", path_symbol(path).alias("nse_symbol"), path_date(path).alias("_day"))
        .where(path == cash_path(F.col("_day"), F.col("nse_symbol")))
        .join(plan, "nse_symbol").where(F.col("_day").between(F.col("_from"), F.col("_to")))
        .groupBy("nse_symbol").agg(F.collect_set("path").alias("_staged"))
    )
    codes = symbols.select("nse_symbol", F.col("breeze_code").alias("_code"))
    empty = F.array().cast("array<string>")

    def kept(files: str) -> Column:
        return F.when(F.col("_fresh"), empty).otherwise(F.coalesce(files, empty))

    return manifests.join(plan, "nse_symbol", "full").join(staged, "nse_symbol", "left").join(
        codes, "nse_symbol", "left"
    ).select(
        "nse_symbol", F.coalesce("breeze_code", "_code").alias("breeze_code"),
        F.coalesce("_from", "from_date").alias("from_date"), F.coalesce("_to", "to_date").alias("to_date"),
        F.array_sort(F.array_union(kept("fetched_files"), F.coalesce("_staged", empty))).alias("fetched_files"),
        kept("uploaded_files").alias("uploaded_files"),
    )


def publish_gaps(manifests: DataFrame, candles: DataFrame, committed: DataFrame) -> DataFrame:
    """Files whose upload record and commit lineage disagree."""
    paths = (
        manifest_paths(manifests, "fetched_files").withColumn("_f", F.lit(1)).withColumn("_u", F.lit(0))
        .unionByName(manifest_paths(manifests, "uploaded_files").withColumn("_f", F.lit(0)).withColumn("_u", F.lit(1)))
        .groupBy("nse_symbol", "path").agg(F.max("_f").alias("in_fetched"), F.max("_u").alias("in_uploaded"))
    )
    counts = file_row_counts(candles).withColumnRenamed("source_path", "path")
    done = committed.select(F.col("source_path").alias("path")).distinct().withColumn("_committed", F.lit(True))
    rows = paths.join(counts, "path", "left").join(done, "path", "left")
    is_committed = F.col("_committed").isNotNull()
    issue = (
        F.when((F.col("in_uploaded") == 1) & (F.coalesce("row_count", F.lit(0)) >= 1) & ~is_committed,
               F.lit("uploaded_not_committed"))
        .when((F.col("in_fetched") == 1) & is_committed & (F.col("in_uploaded") == 0), F.lit("committed_not_uploaded"))
    )
    return rows.select("nse_symbol", "path", issue.alias("issue")).where(F.col("issue").isNotNull())


def orphan_staged_files(staged_files: DataFrame, manifests: DataFrame, candles: DataFrame) -> DataFrame:
    """Staged files no manifest lists, with their row count and listed size."""
    listed = manifests.select(F.explode("fetched_files").alias("path")).distinct()
    counts = file_row_counts(candles).withColumnRenamed("source_path", "path")
    return (
        staged_files.groupBy("path").agg(F.max("length").alias("length"))
        .join(listed, "path", "left_anti")
        .join(counts, "path", "left")
        .select("path", F.coalesce("row_count", F.lit(0).cast("bigint")).alias("row_count"), "length")
    )
