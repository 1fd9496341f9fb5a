"""Control-table jobs: typed symbols and state, lookups, due symbols, state changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.functions.dates import is_blank, parse_date, parse_timestamp
from candlelake.operators import responses as R
from candlelake.operators import state as S
from candlelake.operators import uploads as U
from candlelake.plans.inputs import Inputs, fresh_lake
from candlelake.session import materialize, work_dir
from candlelake.sinks import logs as L
from candlelake.sources.files import file_row_counts
from candlelake.sources import control as C


def load_symbols(spark: SparkSession, data_dir: str, lake: str | None = None) -> DataFrame:
    """Typed, valid symbol master rows; invalid rows go to the rejects table."""
    inputs = Inputs(spark, data_dir)
    L.write_rejects(inputs.symbol_rejects, lake or fresh_lake(spark, data_dir), "load_symbols")
    return inputs.symbols


def load_sync_state(spark: SparkSession, data_dir: str, lake: str | None = None) -> DataFrame:
    """Typed, valid sync state rows; invalid rows go to the rejects table."""
    inputs = Inputs(spark, data_dir)
    L.write_rejects(inputs.state_rejects, lake or fresh_lake(spark, data_dir), "load_sync_state")
    return C.load_sync_state(inputs.raw("sync_states"))[0]


def load_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """All resume manifests, absent file lists as empty lists."""
    return Inputs(spark, data_dir).manifests


def _distinct_texts(frame: DataFrame, columns: list[str]) -> DataFrame:
    out = None
    for c in columns:
        part = frame.select(F.col(c).alias("raw"))
        out = part if out is None else out.unionByName(part)
    return out.where(F.col("raw").isNotNull()).distinct()


def clean_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw date text of the control tables, typed by the date rules."""
    inputs = Inputs(spark, data_dir)
    texts = _distinct_texts(inputs.raw("symbol_master"), ["listing_date"]).unionByName(
        _distinct_texts(inputs.raw("sync_states"), ["from_date", "to_date"])
    ).distinct()
    parsed = parse_date(F.col("raw"))
    return texts.select("raw", parsed.alias("parsed"), (is_blank(F.col("raw")) | parsed.isNotNull()).alias("ok"))


def clean_timestamp_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw time text of the sync state, typed as wall-clock timestamps."""
    texts = _distinct_texts(Inputs(spark, data_dir).raw("sync_states"), ["started_at", "completed_at", "updated_at"])
    parsed = parse_timestamp(F.col("raw"))
    return texts.select("raw", parsed.alias("parsed"), (is_blank(F.col("raw")) | parsed.isNotNull()).alias("ok"))


def symbol_case_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master symbols that collide when case is ignored."""
    return S.symbol_case_conflicts(Inputs(spark, data_dir).raw("symbol_master"))


def lookup_symbols(spark: SparkSession, data_dir: str, lake: str | None = None) -> DataFrame:
    """Sync-state symbols resolved to the stored symbol and broker code, ignoring case."""
    inputs = Inputs(spark, data_dir)
    requests = inputs.raw("sync_states").where(F.col("nse_symbol").isNotNull()).select(
        F.col("nse_symbol").alias("requested")
    ).distinct()
    matches, unknown = S.lookup_symbols(inputs.symbols, requests)
    L.write_rejects(unknown, lake or fresh_lake(spark, data_dir), "lookup_symbols")
    return matches


def lookup_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each master symbol's cash state, matched ignoring case."""
    inputs = Inputs(spark, data_dir)
    return S.lookup_state(inputs.symbols, inputs.states)


def due_symbols(spark: SparkSession, data_dir: str, target_to_date: dt.date = S.DEFAULT_TARGET) -> DataFrame:
    """Symbols whose cash history is not synced through the target date."""
    inputs = Inputs(spark, data_dir)
    return S.due_symbols(inputs.symbols, inputs.states, target_to_date)


def next_due_symbols(spark: SparkSession, data_dir: str, target_to_date: dt.date = S.DEFAULT_TARGET,
                     k: int = 1) -> DataFrame:
    """The first ``k`` due symbols in symbol order."""
    return S.next_due_symbols(due_symbols(spark, data_dir, target_to_date), k)


def sync_ranges(spark: SparkSession, data_dir: str, target_to_date: dt.date = S.DEFAULT_TARGET,
                start_date: dt.date | None = None) -> DataFrame:
    """The inclusive range each due symbol needs, by the resume precedence."""
    inputs = Inputs(spark, data_dir)
    due = S.due_symbols(inputs.symbols, inputs.states, target_to_date)
    state = S.lookup_state(inputs.symbols, inputs.states)
    return S.sync_ranges(due, state, inputs.symbols, target_to_date, start_date)


def check_ranges(spark: SparkSession, data_dir: str, max_days: int = 30, allow_large: bool = False,
                 target_to_date: dt.date = S.DEFAULT_TARGET, start_date: dt.date | None = None) -> DataFrame:
    """Each needed range classified up_to_date, too_large or ok."""
    return S.check_ranges(sync_ranges(spark, data_dir, target_to_date, start_date), max_days, allow_large)


def merge_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start date to record when each manifest's range completes."""
    inputs = Inputs(spark, data_dir)
    return S.merge_coverage(inputs.manifests, inputs.states)


def starts(spark: SparkSession, data_dir: str, **range_args) -> DataFrame:
    """Ranges ready to sync (check outcome ok)."""
    return check_ranges(spark, data_dir, **range_args).where(F.col("outcome") == "ok")


def committed_cash(inputs: Inputs) -> DataFrame:
    return U.committed_sources(inputs.snapshots, U.CASH_TABLE)


def classified(inputs: Inputs) -> DataFrame:
    return U.classify_uploads(inputs.manifests, inputs.staged_files, file_row_counts(inputs.candles), committed_cash(inputs))


def completions(inputs: Inputs) -> DataFrame:
    """Manifests whose every fetched file is uploaded, empty or committed, as completion rows."""
    blocked = classified(inputs).where(~F.col("status").isin("uploaded", "empty", "committed")).select(
        "nse_symbol").distinct()
    ready = inputs.manifests.where(F.size("fetched_files") > 0).join(blocked, "nse_symbol", "left_anti")
    coverage = S.merge_coverage(inputs.manifests, inputs.states)
    rows = U.synced_row_counts(inputs.manifests, file_row_counts(inputs.candles))
    return ready.join(coverage, "nse_symbol").join(rows, "nse_symbol").select(
        "nse_symbol", F.col("coverage_from").alias("from_date"), "to_date", "row_count",
        F.concat(F.lit("data/cash/"), F.col("nse_symbol")).alias("local_path"),
        F.lit(None).cast("string").alias("r2_prefix"),
    )


def failures(inputs: Inputs) -> DataFrame:
    """Per symbol with rejected responses: 'rejected responses: N'."""
    return R.rejection_errors(R.spread(inputs.responses))


def _apply(inputs: Inputs, lake: str | None, transitions: DataFrame, name: str) -> DataFrame:
    """Append this run's transitions and return the state they lead to.

    The transitions (one row per changed key) are written once to the job's
    work folder, so the inputs behind them are read and parsed once.
    """
    lake = lake or fresh_lake(inputs.spark, inputs.data_dir)
    written = materialize(transitions, f"{work_dir(inputs.spark, lake)}/{name}")
    L.append_transitions(written, lake)
    return S.current_state(S.snapshot_transitions(inputs.states).unionByName(written))


def state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged change of sync state, with the state it led to."""
    return S.state_history(Inputs(spark, data_dir).raw("sync_transitions"))


def rebuild_state(spark: SparkSession, data_dir: str, lake: str | None = None) -> DataFrame:
    """Write the stored state table anew from the log of changes; returns every key whose stored state had drifted.

    Keys without a logged state keep their stored one.
    """
    lake = lake or fresh_lake(spark, data_dir)
    inputs = Inputs(spark, data_dir, lake)
    logged = materialize(S.logged_states(inputs.raw("sync_transitions")), f"{work_dir(spark, lake)}/logged_states")
    L.write_states(logged.unionByName(inputs.states.join(logged, list(S.KEY), "left_anti")), lake)
    return S.state_drift(inputs.states, logged)


def mark_started(spark: SparkSession, data_dir: str, lake: str | None = None,
                 as_of: dt.datetime = S.DEFAULT_AS_OF) -> DataFrame:
    """State after upserting in_progress for every range ready to sync; transitions appended."""
    lake = lake or fresh_lake(spark, data_dir)
    inputs = Inputs(spark, data_dir, lake)
    ready = S.check_ranges(
        S.sync_ranges(S.due_symbols(inputs.symbols, inputs.states), S.lookup_state(inputs.symbols, inputs.states),
                      inputs.symbols)
    ).where(F.col("outcome") == "ok")
    return _apply(inputs, lake, S.start_transitions(ready, as_of), "start_transitions")


def mark_completed(spark: SparkSession, data_dir: str, lake: str | None = None,
                   as_of: dt.datetime = S.DEFAULT_AS_OF) -> DataFrame:
    """State after upserting completed for fully accounted manifests; transitions appended."""
    lake = lake or fresh_lake(spark, data_dir)
    inputs = Inputs(spark, data_dir, lake)
    return _apply(inputs, lake, S.complete_transitions(completions(inputs), as_of), "complete_transitions")


def mark_failed(spark: SparkSession, data_dir: str, lake: str | None = None,
                as_of: dt.datetime = S.DEFAULT_AS_OF) -> DataFrame:
    """State after marking existing rows of symbols with rejected responses failed."""
    lake = lake or fresh_lake(spark, data_dir)
    inputs = Inputs(spark, data_dir, lake)
    return _apply(inputs, lake, S.fail_transitions(failures(inputs), as_of), "fail_transitions")


def state_transitions(inputs: Inputs, as_of: dt.datetime = S.DEFAULT_AS_OF) -> DataFrame:
    """The stored state, then this run's starts, completions and failures, in that order."""
    ready = S.check_ranges(
        S.sync_ranges(S.due_symbols(inputs.symbols, inputs.states), S.lookup_state(inputs.symbols, inputs.states),
                      inputs.symbols)
    ).where(F.col("outcome") == "ok")
    return (
        S.snapshot_transitions(inputs.states, 0)
        .unionByName(S.start_transitions(ready, as_of, 1))
        .unionByName(S.complete_transitions(completions(inputs), as_of, 2))
        .unionByName(S.fail_transitions(failures(inputs), as_of, 3))
    )


def current_state(spark: SparkSession, data_dir: str, as_of: dt.datetime = S.DEFAULT_AS_OF) -> DataFrame:
    """The fold of the stored state and this run's start, complete and fail transitions."""
    return S.current_state(state_transitions(Inputs(spark, data_dir), as_of))


def reconcile_input(spark: SparkSession, data_dir: str, **range_args) -> tuple[DataFrame, DataFrame]:
    """(ok ranges, manifests) for reconciling needed ranges with stored manifests."""
    return starts(spark, data_dir, **range_args), Inputs(spark, data_dir).manifests


# Reference SQL (DuckDB dialect) for the control-table queries that need no
# date-text parsing, over the given tables registered under their own names.

SYMBOL_CASE_CONFLICTS_SQL = """
SELECT translate(nse_symbol, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS folded,
       count(*) AS variants, list_sort(list(nse_symbol COLLATE "C")) AS symbols
FROM symbol_master WHERE nse_symbol IS NOT NULL
GROUP BY folded HAVING count(*) > 1
"""

LOAD_MANIFESTS_SQL = """
SELECT nse_symbol, breeze_code, from_date, to_date,
       coalesce(fetched_files, CAST([] AS VARCHAR[])) AS fetched_files,
       coalesce(uploaded_files, CAST([] AS VARCHAR[])) AS uploaded_files
FROM sync_manifests
"""


# Reference SQL (DuckDB dialect) for the typed control tables and the planning
# queries built on them, over the given tables registered under their own names.
# The date rules are restated once as an expression over a stripped text column.

_MONTHS_SQL = "['JAN', 'FEB', 'MAR', 'APR', 'MAY', 'JUN', 'JUL', 'AUG', 'SEP', 'OCT', 'NOV', 'DEC']"
_YMD_RE = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"
_DMY4_RE = r"^(\d{1,2})-([A-Za-z]{3})-(\d{4})$"
_DMY2_RE = r"^(\d{1,2})-([A-Za-z]{3})-(\d{2})$"
_YMD_HMS_RE = r"^(\d{4})-(\d{1,2})-(\d{1,2})\s+(\d{1,2}):(\d{1,2}):(\d{1,2})$"
_ISO_RE = (
    r"^(\d{4})-?(\d{2})-?(\d{2})(?:[Tt ](\d{2})(?::?(\d{2})(?::?(\d{2})(?:[.,](\d+))?)?)?)?"
    r"(?:[Zz]|[+-]\d{2}(?::?\d{2}(?::?\d{2}(?:[.,]\d+)?)?)?)?$"
)


def _g(t: str, pattern: str, i: int) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({t}, '{pattern}', {i}), '') AS INTEGER)"


def _stripped_sql(c: str) -> str:
    return rf"regexp_replace({c}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"


def _timestamp_sql(t: str) -> str:
    """Wall-clock timestamp of stripped text ``t`` by the timestamp rules."""
    p, q = _YMD_HMS_RE, _ISO_RE
    frac = f"CAST(rpad(substr(regexp_extract({t}, '{q}', 7), 1, 6), 6, '0') AS INTEGER)"
    return (
        f"coalesce("
        f"CASE WHEN regexp_matches({t}, '{p}') THEN try(make_timestamp({_g(t, p, 1)}, {_g(t, p, 2)}, {_g(t, p, 3)}, "
        f"{_g(t, p, 4)}, {_g(t, p, 5)}, CAST({_g(t, p, 6)} AS DOUBLE))) END, "
        f"CASE WHEN regexp_matches({t}, '{q}') THEN try(make_timestamp({_g(t, q, 1)}, {_g(t, q, 2)}, {_g(t, q, 3)}, "
        f"coalesce({_g(t, q, 4)}, 0), coalesce({_g(t, q, 5)}, 0), "
        f"coalesce({_g(t, q, 6)}, 0) + coalesce({frac}, 0) / 1000000.0)) END)"
    )


def _date_sql(t: str) -> str:
    """Date of stripped text ``t`` by the date rules."""
    a, b, c = _YMD_RE, _DMY4_RE, _DMY2_RE
    yy = _g(t, c, 3)
    return (
        f"coalesce("
        f"CASE WHEN regexp_matches({t}, '{a}') THEN try(make_date({_g(t, a, 1)}, {_g(t, a, 2)}, {_g(t, a, 3)})) END, "
        f"CASE WHEN regexp_matches({t}, '{b}') THEN try(make_date({_g(t, b, 3)}, "
        f"NULLIF(list_position({_MONTHS_SQL}, upper(regexp_extract({t}, '{b}', 2))), 0), {_g(t, b, 1)})) END, "
        f"CASE WHEN regexp_matches({t}, '{c}') THEN try(make_date(CASE WHEN {yy} >= 69 THEN 1900 + {yy} "
        f"ELSE 2000 + {yy} END, NULLIF(list_position({_MONTHS_SQL}, upper(regexp_extract({t}, '{c}', 2))), 0), "
        f"{_g(t, c, 1)})) END, "
        f"CAST({_timestamp_sql(t)} AS DATE))"
    )


def _blank_sql(c: str) -> str:
    return f"({c} IS NULL OR {_stripped_sql(c)} = '')"


def _typed_date_sql(c: str) -> str:
    return f"CASE WHEN NOT {_blank_sql(c)} THEN {_date_sql(_stripped_sql(c))} END"


def _typed_time_sql(c: str) -> str:
    return f"CASE WHEN NOT {_blank_sql(c)} THEN {_timestamp_sql(_stripped_sql(c))} END"


LOAD_SYMBOLS_SQL = f"""
SELECT nse_symbol, breeze_code, nse_company_name, {_typed_date_sql("listing_date")} AS listing_date, isin
FROM symbol_master
WHERE nse_symbol IS NOT NULL AND nse_symbol <> '' AND breeze_code IS NOT NULL AND breeze_code <> ''
  AND ({_blank_sql("listing_date")} OR {_date_sql(_stripped_sql("listing_date"))} IS NOT NULL)
"""

LOAD_SYNC_STATE_SQL = f"""
SELECT DISTINCT market_type, nse_symbol, status,
       {_typed_date_sql("from_date")} AS from_date, {_typed_date_sql("to_date")} AS to_date,
       row_count, local_path, r2_prefix, error,
       {_typed_time_sql("started_at")} AS started_at, {_typed_time_sql("completed_at")} AS completed_at,
       {_typed_time_sql("updated_at")} AS updated_at
FROM sync_states
WHERE nse_symbol IS NOT NULL AND market_type IN ('cash', 'futures', 'options')
  AND status IN ('in_progress', 'completed', 'failed')
  AND ({_blank_sql("from_date")} OR {_date_sql(_stripped_sql("from_date"))} IS NOT NULL)
  AND ({_blank_sql("to_date")} OR {_date_sql(_stripped_sql("to_date"))} IS NOT NULL)
  AND ({_blank_sql("started_at")} OR {_timestamp_sql(_stripped_sql("started_at"))} IS NOT NULL)
  AND ({_blank_sql("completed_at")} OR {_timestamp_sql(_stripped_sql("completed_at"))} IS NOT NULL)
  AND ({_blank_sql("updated_at")} OR {_timestamp_sql(_stripped_sql("updated_at"))} IS NOT NULL)
"""

_UPPER_SQL = "translate({}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
TYPED_CONTROL_CTES = f"""
symbols AS ({LOAD_SYMBOLS_SQL}),
states AS ({LOAD_SYNC_STATE_SQL}),
cash AS (SELECT * FROM states WHERE market_type = 'cash'),
due AS (
    SELECT s.nse_symbol, s.breeze_code, c.status, c.to_date
    FROM symbols s LEFT JOIN cash c ON c.nse_symbol = s.nse_symbol
    WHERE c.nse_symbol IS NULL OR c.status <> 'completed' OR c.to_date IS NULL OR c.to_date < DATE '2025-06-30'
),
folded_state AS (
    SELECT {_UPPER_SQL.format("nse_symbol")} AS folded,
           arg_min(struct_pack(state_symbol := nse_symbol, status := status, from_date := from_date,
                               to_date := to_date), nse_symbol) AS s
    FROM cash GROUP BY folded
),
looked AS (
    SELECT m.nse_symbol, f.s.state_symbol AS state_symbol, f.s.status AS status, f.s.from_date AS from_date,
           f.s.to_date AS to_date
    FROM symbols m LEFT JOIN folded_state f ON f.folded = {_UPPER_SQL.format("m.nse_symbol")}
),
ranges AS (
    SELECT d.nse_symbol,
           CASE WHEN l.status = 'completed' AND l.to_date IS NOT NULL THEN CAST(l.to_date + 1 AS DATE)
                WHEN l.status IN ('in_progress', 'failed') AND l.from_date IS NOT NULL THEN l.from_date
                WHEN s.listing_date IS NOT NULL THEN greatest(s.listing_date, DATE '2016-01-01') END AS from_date,
           DATE '2025-06-30' AS to_date
    FROM due d LEFT JOIN looked l ON l.nse_symbol = d.nse_symbol LEFT JOIN symbols s ON s.nse_symbol = d.nse_symbol
),
checked AS (
    SELECT nse_symbol, from_date, to_date, CAST(to_date - from_date + 1 AS INTEGER) AS day_count,
           CASE WHEN from_date > to_date THEN 'up_to_date'
                WHEN to_date - from_date + 1 > 30 THEN 'too_large' ELSE 'ok' END AS outcome
    FROM ranges WHERE from_date IS NOT NULL
),
chunks AS (
    SELECT nse_symbol, CAST(d AS DATE) AS chunk_start, CAST(d AS DATE) AS chunk_end
    FROM checked, unnest(generate_series(CAST(from_date AS TIMESTAMP), CAST(to_date AS TIMESTAMP), INTERVAL 1 DAY)) AS t(d)
    WHERE outcome = 'ok'
),
listed AS (SELECT DISTINCT nse_symbol, unnest(fetched_files) AS path FROM sync_manifests),
staged AS (SELECT DISTINCT path FROM staged_files)
"""


def _cash_path_sql(day: str, symbol: str) -> str:
    return f"'data/cash/' || strftime({day}, '%Y/%m/%d') || '/' || {symbol} || '.parquet'"


def _unfetched_sql(day: str, symbol: str) -> str:
    path = _cash_path_sql(day, symbol)
    return (
        f"NOT EXISTS (SELECT 1 FROM listed l WHERE l.nse_symbol = {symbol} AND l.path = {path}) "
        f"AND NOT EXISTS (SELECT 1 FROM staged s WHERE s.path = {path})"
    )


DUE_SYMBOLS_SQL = f"WITH {TYPED_CONTROL_CTES} SELECT nse_symbol, breeze_code, status, to_date FROM due"
NEXT_DUE_SYMBOLS_SQL = (
    f"WITH {TYPED_CONTROL_CTES} SELECT nse_symbol, breeze_code, CAST(1 AS INTEGER) AS rank "
    f"FROM due ORDER BY nse_symbol LIMIT 1"
)
LOOKUP_STATE_SQL = f"WITH {TYPED_CONTROL_CTES} SELECT nse_symbol, state_symbol, status, from_date, to_date FROM looked"
SYNC_RANGES_SQL = (
    f"WITH {TYPED_CONTROL_CTES} SELECT nse_symbol, from_date, to_date, "
    f"CASE WHEN from_date IS NULL THEN 'no_start_date' ELSE 'ok' END AS flag FROM ranges"
)
CHECK_RANGES_SQL = f"WITH {TYPED_CONTROL_CTES} SELECT nse_symbol, from_date, to_date, day_count, outcome FROM checked"
DATE_CHUNKS_SQL = f"WITH {TYPED_CONTROL_CTES} SELECT nse_symbol, chunk_start, chunk_end FROM chunks"
MISSING_CHUNKS_SQL = (
    f"WITH {TYPED_CONTROL_CTES} SELECT c.nse_symbol, c.chunk_start, c.chunk_end FROM chunks c "
    f"WHERE {_unfetched_sql('c.chunk_start', 'c.nse_symbol')}"
)
MERGE_COVERAGE_SQL = f"""
WITH {TYPED_CONTROL_CTES}
SELECT m.nse_symbol,
       CASE WHEN c.status = 'completed' AND c.from_date IS NOT NULL THEN least(c.from_date, m.from_date)
            ELSE m.from_date END AS coverage_from
FROM sync_manifests m LEFT JOIN cash c ON c.nse_symbol = m.nse_symbol
"""
COVERAGE_GAPS_SQL = f"""
WITH {TYPED_CONTROL_CTES},
days AS (
    SELECT nse_symbol, CAST(d AS DATE) AS missing_date
    FROM cash, unnest(generate_series(CAST(from_date AS TIMESTAMP), CAST(to_date AS TIMESTAMP), INTERVAL 1 DAY)) AS t(d)
    WHERE status = 'completed' AND from_date IS NOT NULL AND to_date IS NOT NULL AND from_date <= to_date
)
SELECT d.nse_symbol, d.missing_date FROM days d WHERE {_unfetched_sql('d.missing_date', 'd.nse_symbol')}
"""

CLEAN_DATE_COLUMNS_SQL = f"""
WITH texts AS (
    SELECT listing_date AS raw FROM symbol_master
    UNION SELECT from_date FROM sync_states
    UNION SELECT to_date FROM sync_states
)
SELECT raw, {_typed_date_sql("raw")} AS parsed,
       {_blank_sql("raw")} OR {_date_sql(_stripped_sql("raw"))} IS NOT NULL AS ok
FROM texts WHERE raw IS NOT NULL
"""

CLEAN_TIMESTAMP_COLUMNS_SQL = f"""
WITH texts AS (
    SELECT started_at AS raw FROM sync_states
    UNION SELECT completed_at FROM sync_states
    UNION SELECT updated_at FROM sync_states
)
SELECT raw, {_typed_time_sql("raw")} AS parsed,
       {_blank_sql("raw")} OR {_timestamp_sql(_stripped_sql("raw"))} IS NOT NULL AS ok
FROM texts WHERE raw IS NOT NULL
"""

LOOKUP_SYMBOLS_SQL = f"""
WITH {TYPED_CONTROL_CTES},
requests AS (SELECT DISTINCT nse_symbol AS requested FROM sync_states WHERE nse_symbol IS NOT NULL),
best AS (
    SELECT {_UPPER_SQL.format("nse_symbol")} AS folded,
           arg_min(struct_pack(n := nse_symbol, b := breeze_code), nse_symbol) AS m
    FROM symbols GROUP BY folded
)
SELECT r.requested, b.m.n AS nse_symbol, b.m.b AS breeze_code
FROM requests r JOIN best b ON b.folded = {_UPPER_SQL.format("r.requested")}
"""

RECONCILE_MANIFESTS_SQL = f"""
WITH {TYPED_CONTROL_CTES},
stored AS (
    SELECT nse_symbol, from_date AS old_from, to_date AS old_to,
           coalesce(fetched_files, CAST([] AS VARCHAR[])) AS f, coalesce(uploaded_files, CAST([] AS VARCHAR[])) AS u
    FROM sync_manifests
),
joined AS (
    SELECT c.nse_symbol, c.from_date AS new_from, c.to_date AS new_to, s.*,
           CASE WHEN s.nse_symbol IS NULL THEN 'create'
                WHEN s.old_from = c.from_date AND s.old_to = c.to_date THEN 'reuse'
                WHEN len(s.f) > 0 AND len(list_filter(s.f, lambda x: NOT list_contains(s.u, x))) = 0 THEN 'reset'
                WHEN s.old_from <= c.to_date + 1 AND c.from_date <= s.old_to + 1 THEN 'extend'
                ELSE 'conflict' END AS action
    FROM checked c LEFT JOIN stored s ON s.nse_symbol = c.nse_symbol
    WHERE c.outcome = 'ok'
)
SELECT nse_symbol, action,
       CASE WHEN action IN ('create', 'reset') THEN new_from WHEN action = 'extend' THEN least(old_from, new_from)
            ELSE old_from END AS from_date,
       CASE WHEN action IN ('create', 'reset') THEN new_to WHEN action = 'extend' THEN greatest(old_to, new_to)
            ELSE old_to END AS to_date,
       CAST(CASE WHEN action IN ('create', 'reset') THEN 0 ELSE len(f) END AS INTEGER) AS fetched_count
FROM joined
"""

_MISSING_CTE = f"missing AS (SELECT c.* FROM chunks c WHERE {_unfetched_sql('c.chunk_start', 'c.nse_symbol')})"

REQUEST_TABLE_SQL = f"""
WITH {TYPED_CONTROL_CTES}, {_MISSING_CTE}
SELECT m.nse_symbol, m.chunk_start, s.breeze_code AS stock_code, '1minute' AS interval, 'NSE' AS exchange_code,
       'cash' AS product_type, strftime(m.chunk_start, '%Y-%m-%d') || 'T00:00:00.000Z' AS from_text,
       strftime(m.chunk_end, '%Y-%m-%d') || 'T23:59:59.000Z' AS to_text
FROM missing m LEFT JOIN symbols s ON s.nse_symbol = m.nse_symbol
"""

PLAN_BACKFILL_SQL = f"""
WITH {TYPED_CONTROL_CTES}, {_MISSING_CTE},
requests AS (SELECT nse_symbol, count(*) AS n FROM missing GROUP BY nse_symbol)
SELECT r.nse_symbol, r.from_date, r.to_date,
       CASE WHEN r.from_date IS NULL THEN 'no_start_date' ELSE c.outcome END AS outcome,
       CAST(CASE WHEN c.outcome = 'ok' THEN coalesce(q.n, 0) ELSE 0 END AS BIGINT) AS request_count
FROM ranges r LEFT JOIN checked c ON c.nse_symbol = r.nse_symbol LEFT JOIN requests q ON q.nse_symbol = r.nse_symbol
"""

MARK_STARTED_SQL = f"""
WITH {TYPED_CONTROL_CTES},
started AS (SELECT 'cash' AS market_type, nse_symbol, from_date, to_date FROM checked WHERE outcome = 'ok')
SELECT coalesce(s.market_type, k.market_type) AS market_type, coalesce(s.nse_symbol, k.nse_symbol) AS nse_symbol,
       CASE WHEN k.nse_symbol IS NOT NULL THEN 'in_progress' ELSE s.status END AS status,
       CASE WHEN k.nse_symbol IS NOT NULL THEN k.from_date ELSE s.from_date END AS from_date,
       CASE WHEN k.nse_symbol IS NOT NULL THEN k.to_date ELSE s.to_date END AS to_date,
       s.row_count, s.local_path, s.r2_prefix,
       CASE WHEN k.nse_symbol IS NOT NULL THEN NULL ELSE s.error END AS error,
       CASE WHEN k.nse_symbol IS NOT NULL THEN TIMESTAMP '2025-07-01 06:00:00' ELSE s.started_at END AS started_at,
       s.completed_at,
       CASE WHEN k.nse_symbol IS NOT NULL THEN TIMESTAMP '2025-07-01 06:00:00' ELSE s.updated_at END AS updated_at
FROM states s FULL JOIN started k ON s.market_type = k.market_type AND s.nse_symbol = k.nse_symbol
"""
