"""Option measures and suspect candles over invented rows."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from candlelake.operators import bars, options, suspects
from candlelake.schemas import CASH_DDL, INPUT_DDL, OPTION_DDL

DAY, EXPIRY = dt.date(2025, 4, 8), dt.date(2025, 4, 24)
NOON = dt.datetime(2025, 4, 8, 12)


def option(strike, kind, close, interest=10, at=NOON, expiry=EXPIRY, underlying="KUMBH"):
    return (at, at.date(), underlying, "NFO", expiry, strike, kind, close, close, close, close, 5, interest, at)


def cash(close, at=NOON, symbol="KUMBH", **fields):
    row = dict(datetime=at, trade_date=at.date(), nse_symbol=symbol, exchange_code="NSE", product_type="cash", open=close,
               high=close, low=close, close=close, volume=5, count=2, ingested_at=at)
    return tuple({**row, **fields}.values())


def black_scholes(spot, strike, years, volatility, rate, kind):
    """The plain formula, as a check of the solver."""
    d1 = (math.log(spot / strike) + (rate + volatility ** 2 / 2) * years) / (volatility * math.sqrt(years))
    d2 = d1 - volatility * math.sqrt(years)
    sign = 1 if kind == "CE" else -1
    normal = [0.5 * math.erfc(-sign * d / math.sqrt(2)) for d in (d1, d2)]
    return sign * (spot * normal[0] - strike * math.exp(-rate * years) * normal[1])


@pytest.mark.parametrize("rate", [0.0, 0.07])
def test_implied_volatility_gives_the_price_back(spark, rate):
    random.seed(3)
    years = (dt.datetime(2025, 4, 24, 15, 30) - NOON).total_seconds() / (365 * 86400)
    wanted = {}
    for k in range(300):
        strike, volatility, kind = 600 + 2.5 * k, math.exp(random.uniform(-3, 2.5)), random.choice(["CE", "PE"])
        wanted[strike] = (volatility, kind, black_scholes(1000, strike, years, volatility, rate, kind))
    rows = [option(strike, kind.lower(), close) for strike, (_, kind, close) in wanted.items()]
    prices = spark.createDataFrame([cash(900.0, NOON - dt.timedelta(minutes=9)), cash(1000.0, NOON - dt.timedelta(minutes=3)),
                                    cash(5.0, NOON + dt.timedelta(minutes=1))], CASH_DDL)
    found = options.implied_volatility(spark.createDataFrame(rows * 2, OPTION_DDL), prices, rate).collect()
    assert len(found) == len(wanted) and {r["spot"] for r in found} == {1000.0}
    solved = 0
    for row in found:
        volatility, kind, close = wanted[row["strike_price"]]
        strike = row["strike_price"] * math.exp(-rate * years)
        least, most = (max(1000 - strike, 0), 1000) if kind == "CE" else (max(strike - 1000, 0), strike)
        if least + 0.0101 < close < most - 0.0101:
            assert row["implied_vol"] == pytest.approx(volatility, rel=1e-4)
            solved += 1
        elif not least + 0.0099 < close < most - 0.0099:
            assert row["implied_vol"] is None
    assert solved > 200


def test_implied_volatility_is_null_without_a_usable_price(spark):
    nan = float("nan")
    rows = [option(100.0, "CE", 0.0), option(101.0, "CE", nan), option(102.0, "PE", None), option(nan, "CE", 9.0),
            option(None, "PE", 9.0), option(103.0, "CE", 9.0, expiry=dt.date(2025, 4, 7)), option(104.0, "CE", 9.0, expiry=None),
            option(105.0, "CE", 9.0, underlying="OTHER"), option(106.0, "CE", 9.0, underlying=None), option(107.0, "XX", 9.0)]
    found = options.implied_volatility(
        spark.createDataFrame(rows, OPTION_DDL), spark.createDataFrame([cash(100.0)], CASH_DDL)).collect()
    assert len(found) == 9 and all(row["implied_vol"] is None for row in found)


def test_max_pain_equals_trying_every_price(spark):
    rng = np.random.default_rng(5)
    rows = [option(float(100 + 5 * k), kind, 1.0, int(rng.integers(0, 50)), underlying=name)
            for name in "ABCDEF" for k in rng.permutation(12)[:7] for kind in ("CE", "pe")]
    rows += [option(100.0, "PE", 1.0, 4, underlying="PUTS"), option(float("nan"), "PE", 1.0, 4, underlying="NONE")]
    frame = spark.createDataFrame(rows * 2, OPTION_DDL)
    none = spark.createDataFrame([], CASH_DDL), spark.createDataFrame([], INPUT_DDL["futures_lake"])
    found = {r["underlying"]: r for r in options.max_pain(bars.daily_bars(bars.all_markets(*none, frame))).collect()}
    assert set(found) == {*"ABCDEF", "PUTS"}
    assert tuple(found["PUTS"])[3:] == (0, 4, None, 100.0)
    for name in "ABCDEF":
        held = [(r[5], r[6].upper(), r[12]) for r in rows if r[2] == name and r[12] > 0]

        def payout(price, held=held):
            return sum(n * max(price - s if kind == "CE" else s - price, 0) for s, kind, n in held)

        assert found[name]["max_pain"] == min({s for s, _, _ in held}, key=lambda price: (payout(price), price))
        assert found[name]["call_interest"] == sum(n for _, kind, n in held if kind == "CE")


def test_suspect_candles(spark):
    early, last, late = (dt.datetime(2025, 4, 8, *at) for at in ((9, 14, 59), (15, 30), (15, 30, 1)))
    rows = [cash(5.0), cash(5.0, last), cash(0.0), cash(5.0, low=None), cash(5.0, high=4.0), cash(5.0, low=5.5),
            cash(5.0, count=-1, volume=None), cash(5.0, early), cash(5.0, late), cash(5.0, trade_date=EXPIRY), cash(float("nan"))]
    lake = [(NOON, "KUM", "NFO", "futures", dt.date(2025, 4, 7), 5.0, 5.0, 5.0, 5.0, 1, -1)]
    found = suspects.suspect_candles(
        spark.createDataFrame(rows, CASH_DDL), spark.createDataFrame(lake, INPUT_DDL["futures_lake"]),
        spark.createDataFrame([option(100.0, "CE", 5.0), option(100.0, "CE", -5.0, None)], OPTION_DDL)).collect()
    assert {(r["market"], r["reason"]): r["candles"] for r in found} == {
        ("cash", "missing_price"): 3, ("cash", "broken_range"): 2, ("cash", "negative_amount"): 1, ("cash", "off_session"): 2,
        ("cash", "wrong_date"): 1, ("futures", "negative_amount"): 1, ("futures", "after_expiry"): 1,
        ("options", "missing_price"): 1}
    assert {r["trade_date"] for r in found} == {DAY}
