"""Ranges, chunks, pages, batches, manifests and the state fold."""

from __future__ import annotations

import datetime as dt
import random

from candlelake.operators import analytics as A
from candlelake.operators import backfill as B
from candlelake.operators import state as S
from candlelake.operators import uploads as U
from candlelake.schemas import MANIFEST_DDL, STATE_DDL

D = dt.date


def _states(spark, rows):
    full = [(m, s, st, f, t, None, None, None, None, None, None, None) for m, s, st, f, t in rows]
    return spark.createDataFrame(full, STATE_DDL)


def _symbols(spark, rows):
    return spark.createDataFrame(rows, "nse_symbol STRING, breeze_code STRING, listing_date DATE")


def test_chunks_tile_their_range(spark):
    ranges = spark.createDataFrame(
        [("A", D(2026, 1, 1), D(2026, 1, 8)), ("B", D(2026, 1, 5), D(2026, 1, 1))],
        "nse_symbol STRING, from_date DATE, to_date DATE",
    )
    got = [(r.chunk_start.day, r.chunk_end.day) for r in B.date_chunks(ranges, 3).orderBy("chunk_start").collect()]
    assert got == [(1, 3), (4, 6), (7, 8)]


def test_due_rules(spark):
    symbols = _symbols(spark, [("F", "f", None), ("N", "n", None), ("C", "c", None)])
    states = _states(spark, [("futures", "F", "completed", D(2025, 1, 1), D(2025, 6, 30)),
                             ("cash", "N", "completed", D(2025, 1, 1), None),
                             ("cash", "C", "completed", D(2025, 1, 1), D(2025, 6, 30))])
    assert sorted(r.nse_symbol for r in S.due_symbols(symbols, states).collect()) == ["F", "N"]


def test_batches_of_25(spark):
    rows = [("A", f"data/cash/2026/01/01/A{i:03d}.parquet", 1, "pending") for i in range(51)]
    classified = spark.createDataFrame(rows, "nse_symbol STRING, path STRING, row_count BIGINT, status STRING")
    sizes = sorted(r["count"] for r in U.load_batches(classified).groupBy("batch_no").count().collect())
    assert sizes == [1, 25, 25]


def test_state_fold(spark):
    states = _states(spark, [("cash", "A", "completed", D(2020, 1, 1), D(2020, 1, 10))])
    now = dt.datetime(2026, 1, 5, 10, 0, 0)
    completion = spark.createDataFrame(
        [("A", D(2020, 1, 1), D(2020, 1, 20), 500, "data/cash/A", None)],
        "nse_symbol STRING, from_date DATE, to_date DATE, row_count BIGINT, local_path STRING, r2_prefix STRING",
    )
    start = spark.createDataFrame([("A", D(2020, 1, 21), D(2020, 1, 30))], "nse_symbol STRING, from_date DATE, to_date DATE")
    fail = spark.createDataFrame([("A", "x" * 2500), ("UNKNOWN", "boom")], "nse_symbol STRING, error STRING")
    transitions = (
        S.snapshot_transitions(states, 0)
        .unionByName(S.complete_transitions(completion, now, 1))
        .unionByName(S.start_transitions(start, now, 2))
        .unionByName(S.fail_transitions(fail, now, 3))
    )
    rows = S.current_state(transitions).collect()
    assert [r.nse_symbol for r in rows] == ["A"]
    row = rows[0]
    assert row.status == "failed"
    assert (row.from_date, row.to_date) == (D(2020, 1, 21), D(2020, 1, 30))
    assert row.row_count == 500 and row.completed_at == now
    assert len(row.error) == 2000


def test_lookup_ignores_ascii_case_only(spark):
    symbols = _symbols(spark, [("Lokav", "b1", None), ("LOKAV", "b2", None), ("ÉTAT", "b3", None)])
    requests = spark.createDataFrame([("lokav",), ("état",)], "requested STRING")
    matches, unknown = S.lookup_symbols(symbols, requests)
    assert [(r.requested, r.nse_symbol, r.breeze_code) for r in matches.collect()] == [("lokav", "LOKAV", "b2")]
    assert [r.nse_symbol for r in unknown.collect()] == ["état"]


def _day(rng, share_of_nulls=0.0):
    return None if rng.random() < share_of_nulls else D(2024, 12, 20) + dt.timedelta(days=rng.randrange(25))


def test_pages_cover_each_contract_without_gaps(spark):
    """Each minute between the first and last candle lies in one page, none longer than asked for."""
    rng = random.Random(2)
    noon = dt.datetime(2024, 12, 27, 12)
    minutes = {code: sorted(rng.sample(range(5000), n)) for code, n in (("ONE", 1), ("TWO", 2), ("MANY", 40))}
    minutes["EXACT"] = [0, 140]  # ends where a page ends
    rows = [(code, D(2025, 2, 27), noon + dt.timedelta(minutes=m)) for code, own in minutes.items() for m in own]
    lake = spark.createDataFrame(rows, "stock_code STRING, expiry_date DATE, datetime TIMESTAMP_NTZ")
    pages = {}
    for r in A.intraday_pages(lake, page_minutes=70).orderBy("page_no").collect():
        pages.setdefault(r.stock_code, []).append((r.page_no, r.page_start, r.page_end))
    assert set(pages) == {"TWO", "MANY", "EXACT"} and len(pages["EXACT"]) == 2
    for code, own in pages.items():
        edges = [noon + dt.timedelta(minutes=m) for m in (minutes[code][0], minutes[code][-1])]
        assert [own[0][1], own[-1][2]] == edges and [n for n, _, _ in own] == list(range(len(own)))
        assert all(a[2] == b[1] for a, b in zip(own, own[1:]))
        assert all(dt.timedelta(0) < end - start <= dt.timedelta(minutes=70) for _, start, end in own)


def test_needed_ranges_follow_state_then_listing(spark):
    rng = random.Random(6)
    target, names = D(2025, 1, 6), [f"S{k}" for k in range(60)]
    listed = {n: rng.choice([None, D(2009, 9, 9), _day(rng)]) for n in names}
    kept = {n: (rng.choice(["completed", "in_progress", "failed"]), _day(rng, 0.3), _day(rng, 0.3)) for n in names[:45]}
    symbols = _symbols(spark, [(n, n.lower(), listed[n]) for n in names])
    states = _states(spark, [("cash", n, *row) for n, row in kept.items()])
    due = S.due_symbols(symbols, states, target)
    ranges = S.sync_ranges(due, S.lookup_state(symbols, states), symbols, target)
    found = {r.nse_symbol: r.from_date for r in ranges.collect()}
    assert {r.flag for r in ranges.where("from_date is null").collect()} == {"no_start_date"}

    for name in names:
        status, first, last = kept.get(name, (None, None, None))
        if status == "completed" and last and last >= target:
            assert name not in found
        elif status == "completed" and last:
            assert found[name] == last + dt.timedelta(days=1)
        elif status in ("in_progress", "failed") and first:
            assert found[name] == first
        else:
            assert found[name] == (listed[name] and max(listed[name], S.PROVIDER_FIRST_DATE))
    for row in S.check_ranges(ranges, max_days=9).collect():
        days = len([d for d in range(40) if row.from_date + dt.timedelta(days=d) <= target])
        assert row.outcome == ("up_to_date" if not days else "ok" if days <= 9 else "too_large")
    assert S.check_ranges(ranges, max_days=9, allow_large=True).where("outcome = 'too_large'").count() == 0


def test_coverage_grows_backwards_only_over_completed_states(spark):
    mine = D(2024, 12, 31)
    earlier, later = D(2024, 11, 4), D(2025, 1, 2)
    rows = {"DONE": ("completed", earlier), "AFTER": ("completed", later), "OPEN": ("in_progress", earlier),
            "BROKE": ("failed", earlier), "UNKNOWN": ("completed", None)}
    manifests = spark.createDataFrame([(n, n, mine, mine, [], []) for n in [*rows, "NONE"]], MANIFEST_DDL)
    states = _states(spark, [("cash", n, status, first, later) for n, (status, first) in rows.items()]
                     + [("options", "NONE", "completed", earlier, later)])
    found = {r.nse_symbol: r.coverage_from for r in S.merge_coverage(manifests, states).collect()}
    assert found.pop("DONE") == earlier
    assert set(found) == {"AFTER", "OPEN", "BROKE", "UNKNOWN", "NONE"} and set(found.values()) == {mine}


def test_stored_manifests_meet_needed_ranges(spark):
    """Whatever the dates: finished manifests make room, touching ranges join, and others are conflicts."""
    rng = random.Random(9)
    stored, needed = {}, {}
    for k in range(120):
        name, span = f"S{k}", sorted([_day(rng), _day(rng)])
        needed[name] = sorted([_day(rng), _day(rng)]) if k % 10 else span
        files = [f"f{j}" for j in range(rng.randrange(3))]
        if k % 8:
            stored[name] = (*span, files, rng.choice([files, files[:1], []]))
    manifests = spark.createDataFrame([(n, n, *row) for n, row in stored.items()], MANIFEST_DDL)
    ranges = spark.createDataFrame([(n, *span) for n, span in needed.items()], "nse_symbol STRING, from_date DATE, to_date DATE")

    def days(first, last):
        return set(range(first.toordinal(), last.toordinal() + 1))

    actions = set()
    for local in (False, True):
        for r in U.reconcile_manifests(ranges, manifests, local_only=local).collect():
            first, last, files, sent = stored.get(r.nse_symbol, (None, None, [], []))
            new = needed[r.nse_symbol]
            wanted = (r.from_date, r.to_date, r.fetched_count)
            if first is None:
                assert r.action == "create" and wanted == (*new, 0)
            elif [first, last] == new:
                assert r.action == "reuse" and wanted == (*new, len(files))
            elif local or files and set(files) <= set(sent):
                assert r.action == "reset" and wanted == (*new, 0)
            elif days(first, last) & days(new[0] - dt.timedelta(days=1), new[1] + dt.timedelta(days=1)):
                assert r.action == "extend" and wanted == (min(first, new[0]), max(last, new[1]), len(files))
            else:
                assert r.action == "conflict" and wanted == (first, last, len(files))
            actions.add(r.action)
    assert actions == {"create", "reuse", "reset", "extend", "conflict"}
