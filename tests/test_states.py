"""Stored sync states against their log, and summaries of the log, on invented rows."""

from __future__ import annotations

import datetime as dt

from candlelake.operators import state as S
from candlelake.schemas import INPUT_DDL, STATE_DDL, TRANSITION_DDL
from candlelake.sinks import logs

DAY, AT = dt.date(2025, 3, 10), dt.datetime(2025, 3, 12, 8, 0)


def change(symbol, seq, status, error=None, rows=None):
    return ("cash", symbol, seq, status, DAY, DAY, rows, None, None, error, AT + dt.timedelta(minutes=seq))


def stored(symbol, status, rows=None, error=None, started=None, completed=None, updated=None):
    times = [AT + dt.timedelta(minutes=m) if m else None for m in (started, completed, updated)]
    return ("cash", symbol, status, DAY, DAY, rows, None, None, error, *times)


def test_drift_names_the_columns_that_differ(spark):
    log = spark.createDataFrame([
        change("SAME", 1, "in_progress"), change("SAME", 5, "failed", "x" * 3000), change("OFF", 2, "completed", rows=7),
        change("NEW", 1, "in_progress"), change("NONE", 1, "failed", "early"), change("GONE", 1, "failed"),
    ], INPUT_DDL["sync_transitions"])
    states = spark.createDataFrame([
        stored("SAME", "failed", error="x" * 2500, started=1, updated=5), stored("GONE", "completed"),
        stored("OFF", "completed", rows=8, error="y", completed=2, updated=2),
    ], STATE_DDL)
    logged = S.logged_states(log)
    found = {r["nse_symbol"]: (r["issue"], r["drifted_columns"]) for r in S.state_drift(states, logged).collect()}
    assert found == {"NEW": ("not_stored", None), "GONE": ("not_logged", None), "OFF": ("drifted", ["error", "row_count"])}


def test_a_summary_leaves_every_state_as_it_was(spark, lake):
    def save(kind, symbol, seq, day=None, rows=None):
        row = ("cash", symbol, seq, kind, kind, day, day, rows, None, None, None, None, None, AT)
        logs.append_transitions(spark.createDataFrame([row], TRANSITION_DDL), lake)

    def states():
        return sorted(map(tuple, S.current_state(logs.read_transitions(spark, lake)).collect()))

    save("complete", "KUMBH", 2, DAY, 5)
    save("start", "KUMBH", 1, DAY + dt.timedelta(days=1))
    save("start", "KUMBH", 1, DAY + dt.timedelta(days=2))
    save("fail", "OTHER", 3)
    before = states()
    logs.summarize_transitions(spark, lake, after_runs=5)
    assert logs.read_transitions(spark, lake).count() == 4
    logs.summarize_transitions(spark, lake, after_runs=4)
    assert logs.read_transitions(spark, lake).count() == 3 and states() == before
    save("complete", "KUMBH", 2, DAY, 9)
    assert logs.read_transitions(spark, lake).count() == 4 and states()[0][5] == 9
