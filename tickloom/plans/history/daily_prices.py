"""Daily price summaries per series, by the market's local date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_from_unix_date,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    unix_date,
    unix_micros,
    when,
)

from tickloom.functions.clock import SECOND, day_start, local_date, micros
from tickloom.market import GOLD_METAL
from tickloom.operators.slices import with_running_aggregate
from tickloom.plans.quotes import read_exchange_polls, read_symbol_quotes
from tickloom.sources.schemas import GRAM_COLUMNS


def time_weighted_daily_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bitcoin's daily time-weighted average price (TWAP) for each exchange.

    A price stays in effect until the next poll, even across midnight and outages, so uneven polling adds no bias.
    """
    poll = struct("quoted_at", "price")
    polls = read_exchange_polls(spark, data_dir)
    intervals = with_running_aggregate(
        polls, ["exchange"], "quoted_at", F.max, poll, "standing", include_current=False
    )
    days = sequence(
        unix_date(local_date("standing.quoted_at")), unix_date(local_date("quoted_at"))
    )
    day_segments = intervals.withColumn("day", explode(days)).withColumn(
        "price_date", date_from_unix_date("day")
    )

    start = greatest("standing.quoted_at", day_start("price_date"))
    end = least("quoted_at", day_start(date_add("price_date", 1)))
    return (
        day_segments.withColumn("length", unix_micros(end) - unix_micros(start))
        .groupBy("exchange", "price_date")
        .agg(
            (F.sum("length") / micros(SECOND)).alias("covered_seconds"),
            try_divide(
                F.sum(col("length") * col("standing.price")), F.sum("length")
            ).alias("mean_price"),
        )
        .filter("covered_seconds > 0")
    )


def karat_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gold symbol's low, high and last price per gram, by day and karat.

    The eight karat columns are unpivoted after aggregation, which shuffles one eighth as many rows.
    """

    def aggregate_karat_prices(karat: int, price_col: str) -> Column:
        has_price = col(price_col) > 0
        quote = struct("timestamp", "create_at_bi", col(price_col).alias("gram"))
        return struct(
            lit(karat).alias("karat"),
            F.min(when(has_price, col(price_col))).alias("low_price"),
            F.max(when(has_price, col(price_col))).alias("high_price"),
            F.max(when(has_price, quote))["gram"].alias("last_price"),
        )

    return (
        read_symbol_quotes(spark, data_dir)
        .filter(col("metal") == GOLD_METAL)
        .groupBy("symbol", local_date("quoted_at").alias("price_date"))
        .agg(
            array(
                *(aggregate_karat_prices(*entry) for entry in GRAM_COLUMNS.items())
            ).alias("karats")
        )
        .select("symbol", "price_date", inline("karats"))
        .filter("last_price IS NOT NULL")
    )
