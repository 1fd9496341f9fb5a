"""Series built from minute candles: daily bars, rolled futures, futures against their stock.

Every window and grouping key holds at most one instrument's day or one contract's front month, so a heavily traded
symbol is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALUES = ("close", "open", "high", "low", "volume", "open_interest")
INSTRUMENT = ("market", "symbol", "expiry_date", "strike_price", "option_type")


def best_row(*columns: str) -> Column:
    """Of repeated rows the one with the greatest ``columns``, compared in order; nulls are lowest, NaN highest."""
    return F.max(F.struct(*columns)).alias("best")


def continuous_futures(lake: DataFrame) -> DataFrame:
    """One series of minutes for each underlying, always from the contract that expires next.

    A contract counts until its expiry date, that day included, also on days when only a later one traded.
    ``rolled`` marks the first minute of every contract but the series' first.
    """
    expiries = lake.groupBy("stock_code").agg(F.collect_set("expiry_date").alias("expiries"))
    day = F.to_date("datetime")
    front = lake.join(expiries, "stock_code").where(
        F.col("expiry_date") == F.array_min(F.filter("expiries", lambda e: e >= day)))
    starts = front.groupBy("stock_code", "expiry_date").agg(F.min("datetime").alias("start"))
    contracts = Window.partitionBy("stock_code").orderBy("start")
    starts = starts.withColumn("later", F.row_number().over(contracts) > 1)
    minutes = front.groupBy("stock_code", "expiry_date", "datetime").agg(best_row(*VALUES))
    return minutes.join(starts, ["stock_code", "expiry_date"]).select(
        "stock_code", "datetime", "expiry_date",
        *[F.col(f"best.{c}").alias(c) for c in ("open", "high", "low", "close", "volume", "open_interest")],
        (F.col("later") & (F.col("datetime") == F.col("start"))).alias("rolled"))


def all_markets(cash: DataFrame, futures: DataFrame, options: DataFrame) -> DataFrame:
    """The candles of the three markets in common columns."""
    def own(frame: DataFrame, market: str, symbol: str, **known: Column) -> DataFrame:
        columns = {"expiry_date": "date", "strike_price": "double", "option_type": "string", "open_interest": "long",
                   "ingested_at": "timestamp_ntz"}
        values = {c: known.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in columns.items()}
        return frame.select(F.lit(market).alias("market"), F.col(symbol).alias("symbol"), "datetime",
                            "open", "high", "low", "close", "volume", *values.values())

    expiry, interest, ingested = F.col("expiry_date"), F.col("open_interest"), F.col("ingested_at")
    return own(cash, "cash", "nse_symbol", ingested_at=ingested).unionByName(
        own(futures, "futures", "stock_code", expiry_date=expiry, open_interest=interest)).unionByName(
        own(options, "options", "underlying", expiry_date=expiry, open_interest=interest, ingested_at=ingested,
            strike_price=F.col("strike_price"), option_type=F.upper("option_type")))


def daily_bars(candles: DataFrame) -> DataFrame:
    """One bar for each instrument and day from ``all_markets`` candles.

    Of a minute's rows the one ingested last counts. Null and NaN prices are passed over; ``minutes`` is the number
    of different minutes.
    """
    day = [*INSTRUMENT, "trade_date"]
    # Dealt by day once; both groupings then find their rows in place.
    dealt = candles.withColumn("trade_date", F.to_date("datetime")).repartition(*day)
    minutes = dealt.groupBy(*day, "datetime").agg(best_row("ingested_at", *VALUES))

    def price(name: str) -> Column:
        value = F.col(f"best.{name}")
        return F.when(~F.isnan(value), value)

    def when_known(value: Column) -> Column:
        return F.when(value.isNotNull(), F.col("datetime"))

    interest = F.col("best.open_interest")
    return minutes.groupBy(*day).agg(
        F.min_by(price("open"), when_known(price("open"))).alias("open"),
        F.max(price("high")).alias("high"),
        F.min(price("low")).alias("low"),
        F.max_by(price("close"), when_known(price("close"))).alias("close"),
        F.sum("best.volume").alias("volume"),
        F.max_by(interest, when_known(interest)).alias("open_interest"),
        F.count(F.lit(1)).alias("minutes"))


def with_latest_price(moments: DataFrame, cash: DataFrame) -> DataFrame:
    """``moments`` with ``spot``: datetime and close of the latest price of ``nse_symbol`` that day, up to the same minute.

    Prices and moments are merged in time order within a symbol's day, which replaces a join on time ranges.
    """
    prices = cash.where(~F.isnan("close")).select(
        "nse_symbol", "datetime", "ingested_at", "close", F.struct("datetime", "close").alias("spot"))
    merged = moments.withColumn("is_moment", F.lit(True)).unionByName(
        prices.withColumn("is_moment", F.lit(False)), allowMissingColumns=True)
    so_far = Window.partitionBy("nse_symbol", F.to_date("datetime")).orderBy(
        "datetime", "is_moment", "ingested_at", "close").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = merged.withColumn("spot", F.last("spot", ignorenulls=True).over(so_far)).where("is_moment")
    return last.select(*moments.columns, "spot")


def futures_basis(futures: DataFrame, symbols: DataFrame, cash: DataFrame) -> DataFrame:
    """Every future's close beside the latest price of its stock on the same day, up to the same minute.

    A broker code stands for each symbol that has it. Without a price that day the spot columns are null.
    """
    codes = symbols.select("nse_symbol", F.col("breeze_code").alias("stock_code")).distinct()
    own = futures.where(~F.isnan("close")).join(codes, "stock_code").groupBy(
        "nse_symbol", "expiry_date", "datetime").agg(F.max("close").alias("futures_close"))
    traded = futures.select("stock_code").distinct().join(codes, "stock_code").select("nse_symbol").distinct()
    return with_latest_price(own, cash.join(traded, "nse_symbol", "left_semi")).select(
        "nse_symbol", "expiry_date", "datetime", "futures_close",
        F.col("spot.datetime").alias("spot_time"), F.col("spot.close").alias("spot_close"),
        (F.col("futures_close") - F.col("spot.close")).alias("basis"))
