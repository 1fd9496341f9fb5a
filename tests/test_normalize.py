"""Provider envelopes, records and the candle number and time rules."""

from __future__ import annotations

import datetime as dt

from candlelake.operators import responses as R
from candlelake.schemas import CASH_COLUMNS
from helpers import DROP, record, responses


def _one_candle(spark, **fields):
    rows = R.normalize_cash(responses(spark, [{"Success": [record(**fields)], "Status": 200, "Error": None}])).collect()
    return rows[0] if rows else None


def test_text_and_bare_numbers_read_alike(spark):
    fields = {"open": 812, "high": "815.35", "low": 811.05, "close": "814.9", "volume": "640", "count": "7"}
    swapped = {k: float(v) if isinstance(v, str) else str(v) for k, v in fields.items()}
    assert _one_candle(spark, **fields)[5:11] == _one_candle(spark, **swapped)[5:11] == (812, 815.35, 811.05, 814.9, 640, 7)


def test_fields_a_record_lacks_come_from_the_request(spark):
    bare = record(stock_code=DROP, exchange_code=DROP, count=DROP)
    frame = R.normalize_cash(responses(spark, [{"data": [bare], "Status": 200}], symbol="OTHER"))
    assert tuple(frame.columns) == CASH_COLUMNS
    assert frame.select("nse_symbol", "exchange_code", "product_type", "count").collect() == [("OTHER", "NSE", "cash", None)]


def test_envelope_checks(spark):
    r = record()
    bodies = [
        {"Success": [r], "Status": 500},      # rows despite a failing status: accepted
        {"data": [r], "Status": 500},          # failing status, no Success rows: rejected
        {"Success": [r], "Status": 200, "Error": "x"},
        [r],                                   # a bare list is not an envelope
        "{\"Success\": [",                     # truncated JSON
        {"Success": [r], "Status": "200"},
    ]
    got = {x.response_id: x.reject_reason for x in R.validate_responses(responses(spark, bodies)).collect()}
    assert got == {1: None, 2: "bad_status", 3: "provider_error", 4: "not_object", 5: "unparseable", 6: None}


def test_record_shapes(spark):
    r = record()
    bodies = [{"Success": [], "data": [r]}, {"Success": r}, {"Success": [r, 1, None]}, {"Success": "x", "data": [r]}]
    counts = {x.response_id: x.n for x in
              R.unnest_records(responses(spark, bodies)).groupBy("response_id").count().withColumnRenamed("count", "n")
              .collect()}
    assert counts == {1: 1, 2: 1, 3: 1}


def test_time_fallbacks(spark):
    assert _one_candle(spark, datetime="", time="2026-01-02 09:16:00").datetime == dt.datetime(2026, 1, 2, 9, 16)
    assert _one_candle(spark, datetime=DROP) is None
    assert _one_candle(spark, datetime="2026-01-02T09:15:00+05:30").datetime == dt.datetime(2026, 1, 2, 9, 15)
    assert _one_candle(spark, datetime="2026-01-02T09:15:00.000Z").datetime == dt.datetime(2026, 1, 2, 9, 15)
    assert _one_candle(spark, datetime="2026-01-02").datetime == dt.datetime(2026, 1, 2)
    assert _one_candle(spark, datetime="2026") is None


def test_price_fallbacks(spark):
    assert _one_candle(spark, open=0, open_price=5).open == 5.0
    assert _one_candle(spark, open="0", open_price=5).open == 0.0
    assert _one_candle(spark, open=DROP).open == 0.0
    assert _one_candle(spark, open="abc") is None


def test_volume_and_count_rules(spark):
    volumes = {"12.9": 12, "-3": 0, "1e3": 1000, "": 0}
    for text, expected in volumes.items():
        assert _one_candle(spark, volume=text).volume == expected, text
    assert _one_candle(spark, volume="nan") is None
    assert _one_candle(spark, count="")["count"] is None
    assert _one_candle(spark, count=0)["count"] == 0
    assert _one_candle(spark, count="-3.9")["count"] == -3


def test_bad_record_rejects_whole_response(spark):
    # Made-up broker bodies: one good record beside one with an unreadable close.
    body = {"Success": [record(), record(datetime="2026-01-02 09:16:00", close="n/a")], "Status": 200}
    frame = responses(spark, [body])
    assert R.normalize_cash(frame).count() == 0
    reasons = [x.reject_reason for x in R.response_rejects(frame).collect()]
    assert reasons == ["bad_number"]


def test_latest_landing_marked_once(spark):
    r = record()
    frame = responses(spark, [{"Success": [r]}, {"Success": [r]}])
    marks = {x.response_id: x.is_latest for x in R.mark_latest(frame).collect()}
    assert marks == {1: False, 2: True}
