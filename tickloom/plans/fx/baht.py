"""Gold and bitcoin prices in baht, using point-in-time exchange rates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, explode, lit, when

from tickloom.functions.clock import floor_hour, floor_second, local_date, to_wall_clock
from tickloom.market import BAHT
from tickloom.operators.asof import ASOF_TIME, asof_join, asof_values
from tickloom.operators.bars import BAR_TIME
from tickloom.operators.joins import lookup_join
from tickloom.operators.winners import keep_greatest
from tickloom.plans.quotes import RATE_PRECEDENCE, read_usd_rates, read_symbol_quotes
from tickloom.session import materialize
from tickloom.sources.tables import scan_table


def gold_bars_in_baht(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert hourly gold bars from their quote currency to baht via USD.

    Each bar uses the latest rates published before the end of its hour. Rates are looked up once per currency
    and hour, not once per bar.
    """
    quotes = read_symbol_quotes(spark, data_dir).filter(
        "currency IS NOT NULL AND price > 0"
    )
    quotes = quotes.withColumn(ASOF_TIME, floor_hour("quoted_at"))
    lookup_keys = quotes.select(
        explode(array("currency", lit(BAHT))).alias("currency"), ASOF_TIME
    )
    published_rates = (
        read_usd_rates(spark, data_dir)
        .withColumn(ASOF_TIME, floor_hour("published_at"))
        .drop("base")
    )
    rates = keep_greatest(published_rates, [ASOF_TIME, "currency"], RATE_PRECEDENCE)
    baht_rate = F.max(when(col("currency") == BAHT, col("rate"))).over(
        Window.partitionBy(ASOF_TIME)
    )
    hourly_rates = asof_values(
        lookup_keys, rates, ["currency"], RATE_PRECEDENCE, hourly=True
    ).select(
        "currency",
        ASOF_TIME,
        col("rate").alias("currency_rate"),
        baht_rate.alias("baht_rate"),
    )
    bars = quotes.groupBy("symbol", "currency", ASOF_TIME).agg(
        F.max("price").alias("price")
    )
    return lookup_join(bars, hourly_rates, ["currency", ASOF_TIME]).select(
        "symbol",
        "currency",
        to_wall_clock(ASOF_TIME).alias(BAR_TIME),
        "price",
        "currency_rate",
        "baht_rate",
        (col("price") / col("currency_rate") * col("baht_rate")).alias("price_baht"),
    )


def bitcoin_baht_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of the bitcoin-implied USD/THB rate to the published rate, per exchange and day.

    A ratio of 1 means no premium. Polls before the first published rate are excluded.
    """
    polls = (
        scan_table(spark, data_dir, "raw_bitcoin")
        .filter("exchange IS NOT NULL AND usd > 0 AND thb > 0")
        .selectExpr(
            "exchange", "create_at_bi AS polled_at", "thb / usd AS implied_rate"
        )
    )
    rates = (
        read_usd_rates(spark, data_dir)
        .filter(col("currency") == BAHT)
        .select(*RATE_PRECEDENCE)
    )
    rates = materialize(keep_greatest(rates, ["published_at"], RATE_PRECEDENCE))
    rate_history = rates.withColumn(ASOF_TIME, col("published_at"))
    polls_with_rates = asof_join(
        _with_rate_lookup_time(polls, rates), rate_history, [], RATE_PRECEDENCE
    )
    ratio = col("implied_rate") / col("rate")
    return (
        polls_with_rates.filter("rate IS NOT NULL")
        .groupBy("exchange", local_date("polled_at").alias("price_date"))
        .agg(
            count("*").alias("poll_count"),
            avg(ratio).alias("mean_ratio"),
            F.min(ratio).alias("min_ratio"),
            F.max(ratio).alias("max_ratio"),
        )
    )


def _with_rate_lookup_time(polls: DataFrame, rates: DataFrame) -> DataFrame:
    """Add a low-cardinality as-of timestamp that resolves to the same rate as the poll's own timestamp.

    Only polls between two publications in the same hour need second precision. The lookup result is then
    usually small enough to broadcast, which avoids shuffling the polls.
    """
    hourly_bounds = rates.groupBy(floor_hour("published_at").alias("hour")).agg(
        F.min("published_at").alias("first"), F.max("published_at").alias("last")
    )
    lookup_time = (
        when(col("polled_at") >= col("last"), col("last"))
        .when(col("polled_at") >= col("first"), floor_second("polled_at"))
        .otherwise(col("hour"))
    )
    with_bounds = lookup_join(
        polls.withColumn("hour", floor_hour("polled_at")),
        hourly_bounds,
        ["hour"],
        "left",
    )
    return with_bounds.select(*polls.columns, lookup_time.alias(ASOF_TIME))
