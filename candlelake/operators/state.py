"""Symbol lookups and sync state: due symbols, and state changes as transitions.

State changes are rows of a transitions table (``snapshot``, ``start``,
``complete``, ``fail``) ordered by ``seq`` per key; the current state is their
fold. A start or completion inserts the key when absent; a failure only
updates, so a failure before the key's first start or completion has no
effect. Each transition sets only its own columns; the others keep their
value. The fold is one grouped aggregate with map-side combining.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlelake.schemas import STATE_COLUMNS, TRANSITION_DDL

DEFAULT_TARGET = dt.date(2025, 6, 30)
DEFAULT_AS_OF = dt.datetime(2025, 7, 1, 6, 0, 0)
PROVIDER_FIRST_DATE = dt.date(2016, 1, 1)
ERROR_LIMIT = 2000
KEY = ("market_type", "nse_symbol")
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# Which transition kinds set each state column.
_ALL = ("snapshot", "start", "complete", "fail")
SETS = {
    "status": _ALL,
    "from_date": ("snapshot", "start", "complete"),
    "to_date": ("snapshot", "start", "complete"),
    "row_count": ("snapshot", "complete"),
    "local_path": ("snapshot", "complete"),
    "r2_prefix": ("snapshot", "complete"),
    "error": _ALL,
    "started_at": ("snapshot", "start"),
    "completed_at": ("snapshot", "complete"),
    "updated_at": _ALL,
}


def ascii_upper(c: Column) -> Column:
    """Upper-case ASCII letters only; other letters must match exactly."""
    return F.translate(c, _LOWER, _LOWER.upper())


def whole_seconds(value: dt.datetime) -> dt.datetime:
    return value.replace(microsecond=0)


def cash_states(states: DataFrame) -> DataFrame:
    return states.where(F.col("market_type") == "cash")


def lookup_symbols(symbols: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(matches, unknown): requested symbols resolved to the stored symbol and broker code.

    A request matches a symbol equal after ASCII upper-casing; among several,
    the smallest stored symbol in binary order wins.
    """
    best = symbols.groupBy(ascii_upper(F.col("nse_symbol")).alias("_folded")).agg(
        F.min(F.struct("nse_symbol", "breeze_code")).alias("m")
    )
    asked = requests.select(F.col("requested"), ascii_upper(F.col("requested")).alias("_folded"))
    matches = asked.join(best, "_folded").select(
        "requested", F.col("m.nse_symbol").alias("nse_symbol"), F.col("m.breeze_code").alias("breeze_code")
    )
    unknown = asked.join(best, "_folded", "left_anti").select(
        F.lit("lookup_symbols").alias("job"), F.lit(None).cast("bigint").alias("response_id"),
        F.col("requested").alias("nse_symbol"), F.lit(None).cast("int").alias("record_pos"),
        F.lit("unknown_symbol").alias("reject_reason"), F.col("requested").alias("raw"),
    )
    return matches, unknown


def lookup_state(symbols: DataFrame, states: DataFrame) -> DataFrame:
    """Each symbol's cash state, matched ignoring ASCII case; smallest stored symbol wins."""
    best = cash_states(states).groupBy(ascii_upper(F.col("nse_symbol")).alias("_folded")).agg(
        F.min(F.struct(F.col("nse_symbol").alias("state_symbol"), "status", "from_date", "to_date")).alias("s")
    )
    return (
        symbols.select("nse_symbol", ascii_upper(F.col("nse_symbol")).alias("_folded"))
        .join(best, "_folded", "left")
        .select("nse_symbol", "s.state_symbol", "s.status", "s.from_date", "s.to_date")
    )


def due_symbols(symbols: DataFrame, states: DataFrame, target_to_date: dt.date = DEFAULT_TARGET) -> DataFrame:
    """Symbols whose cash history is not synced through the target (exact symbol match)."""
    state = cash_states(states).select("nse_symbol", F.lit(True).alias("_has"), "status", "to_date")
    joined = symbols.select("nse_symbol", "breeze_code").join(state, "nse_symbol", "left")
    due = (
        F.col("_has").isNull()
        | (F.col("status") != "completed")
        | F.col("to_date").isNull()
        | (F.col("to_date") < F.lit(target_to_date))
    )
    return joined.where(due).select("nse_symbol", "breeze_code", "status", "to_date")


def next_due_symbols(due: DataFrame, k: int = 1) -> DataFrame:
    """The first ``k`` due symbols in binary order, ranked from 1."""
    top = due.orderBy("nse_symbol").limit(k)
    return top.select("nse_symbol", "breeze_code", F.row_number().over(Window.orderBy("nse_symbol")).alias("rank"))


def sync_ranges(
    due: DataFrame,
    state: DataFrame,
    symbols: DataFrame,
    target_to_date: dt.date = DEFAULT_TARGET,
    start_date: dt.date | None = None,
) -> DataFrame:
    """The inclusive range each due symbol needs.

    Start, first that applies: ``start_date``; a completed state's ``to_date``
    plus one day; an in-progress or failed state's ``from_date``; the later of
    the listing date and the provider's first date. With none of these the
    row is flagged ``no_start_date``.
    """
    listing = symbols.select("nse_symbol", "listing_date")
    st = state.select("nse_symbol", F.col("status").alias("_status"), F.col("from_date").alias("_from"),
                      F.col("to_date").alias("_to"))
    rows = due.select("nse_symbol").join(st, "nse_symbol", "left").join(listing, "nse_symbol", "left")
    from_date = (
        F.when(F.lit(start_date is not None), F.lit(start_date).cast("date"))
        .when((F.col("_status") == "completed") & F.col("_to").isNotNull(), F.date_add("_to", 1))
        .when(F.col("_status").isin("in_progress", "failed") & F.col("_from").isNotNull(), F.col("_from"))
        .when(F.col("listing_date").isNotNull(), F.greatest("listing_date", F.lit(PROVIDER_FIRST_DATE)))
    )
    return rows.select(
        "nse_symbol",
        from_date.alias("from_date"),
        F.lit(target_to_date).cast("date").alias("to_date"),
        F.when(from_date.isNull(), F.lit("no_start_date")).otherwise(F.lit("ok")).alias("flag"),
    )


def check_ranges(ranges: DataFrame, max_days: int = 30, allow_large: bool = False) -> DataFrame:
    """Classify each range (flag ok) as up_to_date, too_large or ok."""
    days = (F.datediff("to_date", "from_date") + 1).cast("int")
    outcome = (
        F.when(F.col("from_date") > F.col("to_date"), F.lit("up_to_date"))
        .when((days > max_days) & F.lit(not allow_large), F.lit("too_large"))
        .otherwise(F.lit("ok"))
    )
    return ranges.where(F.col("flag") == "ok").select(
        "nse_symbol", "from_date", "to_date", days.alias("day_count"), outcome.alias("outcome")
    )


def merge_coverage(manifests: DataFrame, states: DataFrame) -> DataFrame:
    """Start date to record on completion: the earlier start when the prior state is completed."""
    prior = cash_states(states).select("nse_symbol", F.col("status").alias("_status"),
                                       F.col("from_date").alias("_from"))
    merged = F.when(
        (F.col("_status") == "completed") & F.col("_from").isNotNull(), F.least("_from", "from_date")
    ).otherwise(F.col("from_date"))
    return manifests.select("nse_symbol", "from_date").join(prior, "nse_symbol", "left").select(
        "nse_symbol", merged.alias("coverage_from")
    )


# ---------------------------------------------------------------- transitions

def _transition(frame: DataFrame, kind: str, seq: int, values: dict[str, Column]) -> DataFrame:
    cols = [F.lit("cash").alias("market_type") if "market_type" not in frame.columns else F.col("market_type"),
            F.col("nse_symbol"), F.lit(seq).cast("bigint").alias("seq"), F.lit(kind).alias("kind")]
    types = dict(t.split(" ", 1) for t in TRANSITION_DDL.split(", "))
    for c in STATE_COLUMNS[2:]:
        cols.append(values.get(c, F.lit(None)).cast(types[c]).alias(c))
    return frame.select(*cols)


def snapshot_transitions(states: DataFrame, seq: int = 0) -> DataFrame:
    """Stored state rows as transitions that set every column."""
    return _transition(states, "snapshot", seq, {c: F.col(c) for c in STATE_COLUMNS[2:]})


def start_transitions(starts: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, seq: int = 1) -> DataFrame:
    """``starts``: nse_symbol, from_date, to_date of each range about to sync."""
    now = F.lit(whole_seconds(as_of)).cast("timestamp_ntz")
    return _transition(starts, "start", seq, {
        "status": F.lit("in_progress"), "from_date": F.col("from_date"), "to_date": F.col("to_date"),
        "error": F.lit(None), "started_at": now, "updated_at": now,
    })


def complete_transitions(completions: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, seq: int = 2) -> DataFrame:
    """``completions``: nse_symbol, from_date, to_date, row_count, local_path, r2_prefix."""
    now = F.lit(whole_seconds(as_of)).cast("timestamp_ntz")
    return _transition(completions, "complete", seq, {
        "status": F.lit("completed"), "from_date": F.col("from_date"), "to_date": F.col("to_date"),
        "row_count": F.col("row_count"), "local_path": F.col("local_path"), "r2_prefix": F.col("r2_prefix"),
        "error": F.lit(None), "completed_at": now, "updated_at": now,
    })


def fail_transitions(failures: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, seq: int = 3) -> DataFrame:
    """``failures``: nse_symbol, error. The error keeps its first 2,000 characters."""
    now = F.lit(whole_seconds(as_of)).cast("timestamp_ntz")
    return _transition(failures, "fail", seq, {
        "status": F.lit("failed"), "error": F.substring("error", 1, ERROR_LIMIT), "updated_at": now,
    })


def current_state(transitions: DataFrame) -> DataFrame:
    """Fold ordered transitions into one state row per key.

    Per column, the value of the last transition that sets it; a key exists
    once any transition other than a failure has been applied.
    """
    aggs = [F.max(F.when(F.col("kind") != "fail", F.lit(1))).alias("_exists")]
    for c, kinds in SETS.items():
        aggs.append(F.max_by(F.struct(F.col(c).alias("v")), F.when(F.col("kind").isin(*kinds), F.col("seq"))).alias(c))
    folded = transitions.groupBy(*KEY).agg(*aggs).where(F.col("_exists") == 1)
    return folded.select(*KEY, *[F.col(f"{c}.v").alias(c) for c in STATE_COLUMNS[2:]])


def state_history(log: DataFrame) -> DataFrame:
    """Every logged change with its key's state just after it.

    ``log`` names changes by the status they lead to. A failure before the key's first start or completion, and any
    unknown status, changes nothing but keeps its row.
    """
    w = Window.partitionBy(*KEY).orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    begins = F.col("status").isin("in_progress", "completed")
    kind = (F.when(F.col("status") == "in_progress", "start").when(F.col("status") == "completed", "complete")
            .when((F.col("status") == "failed") & F.col("_begun"), "fail"))
    values = {c: F.col(c) for c in ("status", "from_date", "to_date", "row_count", "local_path", "r2_prefix")}
    values |= {c: F.col("changed_at") for c in ("started_at", "completed_at", "updated_at")}
    values["error"] = F.when(F.col("_kind") == "fail", F.substring("error", 1, ERROR_LIMIT))
    known = log.withColumn("_begun", F.max(F.coalesce(begins, F.lit(False))).over(w)).withColumn("_kind", kind)

    def latest(c: str) -> Column:
        set_here = F.when(F.col("_kind").isin(*SETS[c]), F.struct(values[c].alias("v")))
        return F.last(set_here, ignorenulls=True).over(w)["v"].alias(c)

    return known.select(*KEY, "seq", F.col("status").alias("transition"), "changed_at",
                        *[latest(c) for c in STATE_COLUMNS[2:]])


def logged_states(log: DataFrame) -> DataFrame:
    """Each key's state after its last logged change; keys whose changes never led to a state are left out."""
    last = state_history(log).groupBy(*KEY).agg(F.max_by(F.struct(*STATE_COLUMNS[2:]), "seq").alias("last"))
    return last.select(*KEY, "last.*").where(F.col("status").isNotNull())


def state_drift(stored: DataFrame, logged: DataFrame) -> DataFrame:
    """Keys whose stored and logged states differ: ``issue`` and, where both exist, the columns that differ.

    Of a stored error only as much counts as a log keeps.
    """
    values = sorted(STATE_COLUMNS[2:])
    stored = stored.withColumn("error", F.substring("error", 1, ERROR_LIMIT))
    both = stored.select(*KEY, F.struct(*values).alias("stored")).join(
        logged.select(*KEY, F.struct(*values).alias("logged")), list(KEY), "full")
    different = F.array_compact(F.array(*[
        F.when(~F.col(f"stored.{c}").eqNullSafe(F.col(f"logged.{c}")), F.lit(c)) for c in values]))
    issue = (F.when(F.col("stored").isNull(), "not_stored").when(F.col("logged").isNull(), "not_logged")
             .when(F.size(different) > 0, "drifted"))
    return both.select(*KEY, issue.alias("issue"), F.when(issue == "drifted", different).alias("drifted_columns")).where(
        F.col("issue").isNotNull())


def symbol_case_conflicts(raw_symbols: DataFrame) -> DataFrame:
    """Master symbols that collide when ASCII case is ignored."""
    return (
        raw_symbols.where(F.col("nse_symbol").isNotNull())
        .groupBy(ascii_upper(F.col("nse_symbol")).alias("folded"))
        .agg(F.count(F.lit(1)).alias("variants"), F.array_sort(F.collect_list("nse_symbol")).alias("symbols"))
        .where(F.col("variants") >= 2)
    )
