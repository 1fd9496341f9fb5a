"""Small builders for test inputs."""

from __future__ import annotations

import datetime as dt
import json

from candlelake.schemas import INPUT_DDL

RESPONSE_DDL = INPUT_DDL["provider_responses"]
LANDED = dt.datetime(2025, 3, 12, 4, 30, 0)


def responses(spark, bodies, symbol="KUMBH", day=dt.date(2025, 3, 11)):
    """One landed response per body; dict or list bodies become JSON text, strings stay as given."""
    rows = []
    for i, body in enumerate(bodies):
        text = body if isinstance(body, str) else json.dumps(body)
        rows.append((i + 1, symbol, "NSE", "cash", day, day, text, LANDED + dt.timedelta(minutes=i)))
    return spark.createDataFrame(rows, RESPONSE_DDL)


def record(**fields):
    """One candle as a provider sends it, numbers partly as text; invented, and overridden by ``fields``."""
    base = {"datetime": "2025-03-11T11:42:00", "stock_code": "KUMBHA", "exchange_code": "NSE", "open": 812,
            "high": "815.35", "low": 811.05, "close": "814.9", "volume": "640", "count": "7"}
    return {k: v for k, v in {**base, **fields}.items() if v is not DROP}


DROP = object()
