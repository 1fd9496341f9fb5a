"""State after each logged change, and records kept for a replay, over small invented rows."""

from __future__ import annotations

import datetime as dt
import json

from candlelake.operators import responses as R
from candlelake.operators import state as S
from candlelake.schemas import INPUT_DDL

DAY = dt.date(2025, 3, 10)


def at(hour):
    return dt.datetime(2025, 3, 11, hour)


def test_state_after_each_change(spark):
    log = [
        ("cash", "KUMBH", 1, "failed", None, None, None, None, None, "before any start", at(1)),
        ("cash", "KUMBH", 2, "in_progress", DAY, DAY, None, None, None, None, at(5)),
        ("cash", "KUMBH", 4, "failed", None, None, 9, "x", None, "e" * 3000, at(3)),
        ("cash", "KUMBH", 5, "Completed", DAY, DAY, 7, "y", None, None, at(6)),
        ("cash", "KUMBH", 7, "completed", DAY, None, 8, "z", None, "left over", at(7)),
        ("cash", "kumbh", 1, "completed", None, None, None, None, None, None, at(2)),
    ]
    rows = S.state_history(spark.createDataFrame(log, INPUT_DDL["sync_transitions"])).collect()
    own = {(r["nse_symbol"], r["seq"]): r for r in rows}
    assert len(rows) == len(log)
    assert own["KUMBH", 1]["status"] is None and own["KUMBH", 1]["error"] is None
    started, failed, unknown, done = (own["KUMBH", n] for n in (2, 4, 5, 7))
    assert (started["status"], started["from_date"], started["started_at"]) == ("in_progress", DAY, at(5))
    assert (failed["status"], failed["to_date"], failed["row_count"], failed["error"]) == ("failed", DAY, None, "e" * 2000)
    assert failed["updated_at"] == at(3) and failed["started_at"] == at(5)
    assert unknown["transition"] == "Completed" and unknown["status"] == "failed" and unknown["updated_at"] == at(3)
    assert (done["status"], done["to_date"], done["row_count"], done["error"]) == ("completed", None, 8, None)
    assert done["started_at"] == at(5) and done["completed_at"] == at(7)
    assert own["kumbh", 1]["status"] == "completed"


def test_all_records_of_a_dropped_response_are_kept(spark):
    good = {"datetime": "2025-03-10 09:15:00", "open": 1, "high": 2, "low": 1, "close": 2, "volume": 5}
    bodies = [[good, {**good, "close": "many"}, {"open": 1}], [good], []]
    landed = [(i, "KUMBH", "NSE", "cash", DAY, DAY, json.dumps({"Success": b, "Status": 200}), at(1))
              for i, b in enumerate(bodies)]
    responses = spark.createDataFrame(landed, INPUT_DDL["provider_responses"])
    rows = R.quarantined_records(R.typed_responses(responses)).orderBy("record_pos").collect()
    assert [(r["response_id"], r["reject_reason"]) for r in rows] == [
        (0, "response_dropped"), (0, "bad_number"), (0, "missing_datetime")]
    assert [json.loads(r["raw"]) for r in rows] == bodies[0]
    assert R.normalize_cash(responses).count() == 1
