"""Landed broker responses: latest landing, envelope checks, records, candles.

Every step is a column expression over the response row, so parsing, checking
and normalizing one response happens in one task with no shuffle: a response
is never split from its records, and a bad record rejects its whole response
without regrouping. Records are worked on with ``transform`` in small stages,
each reading only fields of the one before, so expressions stay small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlelake.functions import numbers as N
from candlelake.functions import variants as V
from candlelake.functions.dates import parse_timestamp, strip
from candlelake.schemas import CASH_COLUMNS
from candlelake.session import small_side

# A request is this tuple, compared exactly.
REQUEST_KEY = ("nse_symbol", "exchange_code", "product_type", "from_date", "to_date")
DEFAULT_INGESTED_AT = dt.datetime(2025, 7, 1, 0, 0, 0)
# Envelope keys that may hold the records, in the order they are tried.
RECORD_KEYS = ("Success", "success", "data")
# Record keys that may hold the candle time, in the order they are tried.
TIME_KEYS = ("datetime", "time", "date")
PRICES = ("open", "high", "low", "close")
_RECORD_FIELDS = (*TIME_KEYS, "exchange_code", "product_type", *PRICES, *[f"{p}_price" for p in PRICES],
                  "volume", "count")


def spread(responses: DataFrame) -> DataFrame:
    """Landed responses in enough partitions for parsing, which costs far more a byte than reading.

    A landing that is read in as many splits as the session has cores stays where it is read: there are more splits the
    more bytes have landed. Only a smaller one, such as a single file with one row group, is dealt over the cores.
    """
    cores = responses.sparkSession.sparkContext.defaultParallelism
    return responses if responses.rdd.getNumPartitions() >= cores else responses.repartition(cores)


def _superseded(responses: DataFrame) -> DataFrame:
    """Ids of responses whose request landed again later. Only ids and times are sorted, never payloads."""
    latest_first = Window.partitionBy(*REQUEST_KEY).orderBy(F.col("landed_at").desc(), F.col("response_id").desc())
    ranked = responses.select("response_id", F.row_number().over(latest_first).alias("n"))
    return small_side(ranked.where("n > 1").select("response_id"))


def mark_latest(responses: DataFrame) -> DataFrame:
    """Add ``is_latest``: the greatest ``landed_at`` per request, ties to the greater id."""
    late = _superseded(responses).withColumn("_late", F.lit(True))
    return responses.join(late, "response_id", "left").select(*responses.columns, F.col("_late").isNull().alias("is_latest"))


def latest(responses: DataFrame) -> DataFrame:
    """The latest landing of each request."""
    return responses.join(_superseded(responses), "response_id", "left_anti").select(*responses.columns)


def with_checks(responses: DataFrame) -> DataFrame:
    """Add ``body`` (VARIANT), ``records`` and ``reject_reason`` (null when accepted).

    Checks, first failure wins: not valid JSON; top level not an object;
    ``Status`` other than null, 200 or "200" while ``Success`` is falsy; a
    truthy ``Error``. ``records`` holds the object records as
    ``struct<pos, rec>``: for an object body, the first truthy of Success,
    success, data (an object is one record at position 0, a list gives its
    object elements at their positions, anything else nothing); for a list
    body, its object elements.

    Each step is its own projection over plain columns, and a record list is
    cast to an array once, so no large value is re-read per test.
    """
    keys = [f"_key{i}" for i in range(len(RECORD_KEYS))]
    df = responses.withColumn("body", V.parse(F.col("payload")))
    df = df.select(
        "*",
        V.kind(F.col("body")).alias("_body_kind"),
        V.field(F.col("body"), "Status").alias("_status"),
        V.field(F.col("body"), "Error").alias("_error"),
        *[V.field(F.col("body"), k).alias(c) for k, c in zip(RECORD_KEYS, keys)],
    )
    df = df.select(
        "*",
        V.kind(F.col("_status")).alias("_status_k"),
        V.kind(F.col("_error")).alias("_error_k"),
        *[V.as_array(F.col(c)).alias(f"{c}_arr") for c in keys],
        *[V.kind(F.col(c)).alias(f"{c}_k") for c in keys],
    )

    def truthy(c: str) -> Column:
        return V.truthy(F.struct(F.col(c).alias("v"), F.col(f"{c}_k").alias("k")))

    df = df.select(
        "*",
        truthy("_error").alias("_error_t"),
        *[
            F.when(F.col(f"{c}_k") == "array", F.size(F.col(f"{c}_arr")) > 0).otherwise(truthy(c)).alias(f"{c}_t")
            for c in keys
        ],
    )
    status_ok = (
        F.col("_status_k").isin("absent", "null")
        | (F.col("_status_k").isin("integer", "number") & (V.as_double(F.col("_status")) == 200))
        | ((F.col("_status_k") == "string") & (V.as_string(F.col("_status")) == "200"))
    )
    reason = (
        F.when(F.col("body").isNull(), F.lit("unparseable"))
        .when(F.col("_body_kind") != "object", F.lit("not_object"))
        .when(~status_ok & ~F.col("_key0_t"), F.lit("bad_status"))
        .when(F.col("_error_t"), F.lit("provider_error"))
    )
    # The chosen value as (array of items) for a list, or (the one object).
    chosen_array = F.when(F.col("_body_kind") == "array", V.as_array(F.col("body")))
    chosen_object = F.lit(None).cast("variant")
    for c in reversed(keys):
        pick = (F.col("_body_kind") == "object") & F.col(f"{c}_t")
        chosen_array = F.when(pick, F.col(f"{c}_arr")).otherwise(chosen_array)
        chosen_object = F.when(pick, F.when(F.col(f"{c}_k") == "object", F.col(c))).otherwise(chosen_object)
    df = df.select("*", reason.alias("reject_reason"), chosen_array.alias("_items"), chosen_object.alias("_one"))
    items = F.coalesce(F.col("_items"), F.when(F.col("_one").isNotNull(), F.array(F.col("_one"))))
    indexed = F.transform(items, lambda x, i: F.struct(i.alias("pos"), x.alias("rec")))
    objects = F.filter(indexed, lambda e: V.as_object(e["rec"]).isNotNull())
    drop = [c for c in df.columns if c.startswith("_")]
    return df.withColumn("records", objects).drop(*drop)


def validate_responses(responses: DataFrame) -> DataFrame:
    """One row per response: accepted, or the first failing reason."""
    return with_checks(responses).select(
        "response_id", "nse_symbol", F.col("reject_reason").isNull().alias("accepted"), "reject_reason"
    )


def unnest_records(responses: DataFrame) -> DataFrame:
    """One row per record of every valid-JSON response, record as JSON text."""
    return (
        with_checks(responses)
        .select("response_id", F.explode_outer("records").alias("r"))
        .where(F.col("r").isNotNull())
        .select("response_id", F.col("r.pos").alias("record_pos"), F.to_json(F.col("r.rec")).alias("record"))
    )


def _read_fields(e: Column) -> Column:
    return F.struct(e["pos"].alias("pos"), e["rec"].alias("rec"),
                    *[V.typed(V.field(e["rec"], k)).alias(k) for k in _RECORD_FIELDS])


def _choose(e: Column) -> Column:
    return F.struct(
        e["pos"].alias("pos"), e["rec"].alias("rec"),
        V.first_of(V.present, *[e[k] for k in TIME_KEYS]).alias("time"),
        *[V.first_of(V.truthy, e[p], e[f"{p}_price"]).alias(p) for p in PRICES],
        e["volume"].alias("volume"), V.truthy(e["volume"]).alias("volume_set"),
        e["count"].alias("count"), N.is_blank(e["count"]).alias("count_blank"),
        *[F.when(V.truthy(e[c]), V.as_string(e[c]["v"])).alias(c) for c in ("exchange_code", "product_type")],
    )


def _read_numbers(e: Column) -> Column:
    t = e["time"]
    return F.struct(
        e["pos"].alias("pos"), e["rec"].alias("rec"),
        t.isNull().alias("time_missing"),
        strip(F.when(t["k"].isin("string", "integer"), V.as_string(t["v"]))).alias("time_text"),
        *[e[p].isNull().alias(f"{p}_missing") for p in PRICES],
        *[N.read_number(e[p]).alias(p) for p in PRICES],
        N.read_number(e["volume"]).alias("volume"), e["volume_set"].alias("volume_set"),
        N.read_number(e["count"]).alias("count"), e["count_blank"].alias("count_blank"),
        e["exchange_code"].alias("exchange_code"), e["product_type"].alias("product_type"),
    )


def _apply_rules(e: Column) -> Column:
    volume = N.whole(e["volume"])
    count = N.whole(e["count"])
    oks = [e[f"{p}_missing"] | e[p].isNotNull() for p in PRICES]
    oks += [~e["volume_set"] | volume.isNotNull(), e["count_blank"] | count.isNotNull()]
    numbers_ok = oks[0]
    for ok in oks[1:]:
        numbers_ok = numbers_ok & ok
    return F.struct(
        e["pos"].alias("pos"), e["rec"].alias("rec"),
        e["time_missing"].alias("time_missing"),
        parse_timestamp(e["time_text"], stripped=True).alias("datetime"),
        *[F.when(e[f"{p}_missing"], F.lit(0.0)).otherwise(e[p]).alias(p) for p in PRICES],
        F.when(~e["volume_set"], F.lit(0).cast("bigint")).otherwise(F.greatest(volume, F.lit(0).cast("bigint")))
        .alias("volume"),
        F.when(~e["count_blank"], count).alias("count"),
        numbers_ok.alias("numbers_ok"),
        e["exchange_code"].alias("exchange_code"), e["product_type"].alias("product_type"),
    )


def _finish(e: Column, ingested_at: dt.datetime) -> Column:
    reason = (
        F.when(e["time_missing"], F.lit("missing_datetime"))
        .when(e["datetime"].isNull(), F.lit("bad_datetime"))
        .when(~e["numbers_ok"], F.lit("bad_number"))
    )
    return F.struct(
        e["pos"].alias("record_pos"),
        e["datetime"].alias("datetime"),
        F.to_date(e["datetime"]).alias("trade_date"),
        F.col("nse_symbol").alias("nse_symbol"),
        F.coalesce(e["exchange_code"], F.col("exchange_code")).alias("exchange_code"),
        F.coalesce(e["product_type"], F.col("product_type")).alias("product_type"),
        *[e[p].alias(p) for p in PRICES],
        e["volume"].alias("volume"),
        e["count"].alias("count"),
        F.lit(ingested_at).cast("timestamp_ntz").alias("ingested_at"),
        e["numbers_ok"].alias("numbers_ok"),
        reason.alias("reason"),
        F.to_json(e["rec"]).alias("raw"),
    )


def record_candles(records: Column, ingested_at: dt.datetime = DEFAULT_INGESTED_AT) -> Column:
    """Normalize an array of ``struct<pos, rec>`` into candle structs with a ``reason``.

    The row's ``nse_symbol``, ``exchange_code`` and ``product_type`` supply the
    symbol and the fallbacks for a record's own exchange and product.
    """
    staged = records
    for stage in (_read_fields, _choose, _read_numbers, _apply_rules):
        staged = F.transform(staged, stage)
    return F.transform(staged, lambda e: _finish(e, ingested_at))


def with_candles(responses: DataFrame, ingested_at: dt.datetime = DEFAULT_INGESTED_AT) -> DataFrame:
    """Add ``candles`` and ``bad_record`` to responses.

    Only accepted responses get candles; ``bad_record`` is true when any of
    them cannot be read, which rejects the whole response.
    """
    if {"candles", "bad_record"} <= set(responses.columns):
        return responses
    checked = responses if "reject_reason" in responses.columns else with_checks(responses)
    return checked.withColumn(
        "candles",
        F.when(F.col("reject_reason").isNull(), record_candles(F.col("records"), ingested_at)),
    ).withColumn("bad_record", F.coalesce(F.exists("candles", lambda c: c["reason"].isNotNull()), F.lit(False)))


def typed_responses(responses: DataFrame, ingested_at: dt.datetime = DEFAULT_INGESTED_AT) -> DataFrame:
    """Responses with their checks and typed candles, parsed once; the payload kept only when rejected.

    The result holds no VARIANT column, so it can be written once and read
    back by every later step of a job instead of parsing the JSON again.
    """
    return with_candles(responses, ingested_at).select(
        *[c for c in responses.columns if c != "payload"],
        F.when(F.col("reject_reason").isNotNull(), F.col("payload")).alias("payload"),
        "reject_reason", "candles", "bad_record",
    )


def keep_where(frame: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``frame`` meeting ``condition``, tested after the columns it reads are computed.

    A plain filter on a checked column would be pushed below the projection
    that parses the payload, pasting the parse into the filter once per
    reference; testing inside a generator keeps one parse per row.
    """
    kept = frame.select("*", F.explode(F.when(condition, F.array(F.lit(True)))).alias("_kept"))
    return kept.drop("_kept")


def _explode_if(condition: Column) -> Column:
    """Explode ``candles`` of the rows meeting ``condition``.

    The test sits inside the generator rather than in a filter, so the
    optimizer cannot push it below the projection and evaluate the record
    chain twice; the outer form keeps Spark from inferring a size filter
    that it would push down the same way. Callers drop the null rows.
    """
    return F.explode_outer(F.when(condition, F.col("candles"))).alias("c")


def normalized_rows(responses: DataFrame, ingested_at: dt.datetime = DEFAULT_INGESTED_AT) -> DataFrame:
    """Candles of accepted, fully readable responses, beside their response columns."""
    extra = [c for c in responses.columns if c not in ("payload", *CASH_COLUMNS)]
    return (
        with_candles(responses, ingested_at)
        .select(*extra, _explode_if(~F.col("bad_record")))
        .where(F.col("c").isNotNull())
        .select(*extra, *[F.col(f"c.{c}").alias(c) for c in CASH_COLUMNS], F.col("c.record_pos").alias("record_pos"))
    )


def normalize_cash(responses: DataFrame, ingested_at: dt.datetime = DEFAULT_INGESTED_AT) -> DataFrame:
    """Typed one-minute cash candles in the twelve declared columns; nothing deduplicated."""
    return normalized_rows(responses, ingested_at).select(*CASH_COLUMNS)


def response_rejects(responses: DataFrame) -> DataFrame:
    """Rejected responses (whole payload) and the unreadable records of accepted ones."""
    checked = with_candles(responses)
    whole = keep_where(checked, F.col("reject_reason").isNotNull()).select(
        "response_id", "nse_symbol", F.lit(None).cast("int").alias("record_pos"), "reject_reason",
        F.col("payload").alias("raw"),
    )
    records = (
        checked.select("response_id", "nse_symbol", _explode_if(F.col("bad_record")))
        .where(F.col("c.reason").isNotNull())
        .select("response_id", "nse_symbol", F.col("c.record_pos").alias("record_pos"),
                F.col("c.reason").alias("reject_reason"), F.col("c.raw").alias("raw"))
    )
    return whole.unionByName(records)


def rejection_errors(responses: DataFrame) -> DataFrame:
    """Per symbol with rejected responses: ``rejected responses: N``.

    A response counts when its envelope is rejected or it holds a record
    that cannot be read; each landing counts once, in one parse per response.
    """
    checked = with_candles(responses)
    rejected = keep_where(checked, F.col("reject_reason").isNotNull() | F.col("bad_record"))
    return rejected.groupBy("nse_symbol").agg(F.countDistinct("response_id").alias("n")).select(
        "nse_symbol", F.concat(F.lit("rejected responses: "), F.col("n").cast("string")).alias("error")
    )


def quarantined_records(responses: DataFrame) -> DataFrame:
    """Every record of a response dropped for a bad record, each with a reason.

    Readable siblings of an unreadable record carry ``response_dropped``. The request's own
    columns stand beside each record, as a replay needs them.
    """
    return (
        with_candles(responses)
        .select("response_id", "nse_symbol", "exchange_code", "product_type", _explode_if(F.col("bad_record")))
        .where(F.col("c").isNotNull())
        .select("response_id", "nse_symbol", "exchange_code", "product_type", F.col("c.record_pos").alias("record_pos"),
                F.coalesce(F.col("c.reason"), F.lit("response_dropped")).alias("reject_reason"),
                F.col("c.raw").alias("raw"))
    )


def clean_numeric_columns(responses: DataFrame) -> DataFrame:
    """Price, volume and count rules on every record; ``ok`` false nulls all six numbers."""
    return (
        with_checks(responses)
        .select("response_id", "nse_symbol", "exchange_code", "product_type",
                F.explode(record_candles(F.col("records"))).alias("c"))
        .select(
            "response_id", F.col("c.record_pos").alias("record_pos"),
            *[F.when(F.col("c.numbers_ok"), F.col(f"c.{p}")).alias(p) for p in (*PRICES, "volume", "count")],
            F.col("c.numbers_ok").alias("ok"),
        )
    )
