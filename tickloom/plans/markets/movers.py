"""Top daily gainers and losers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, when

from tickloom.functions.changes import raw_pct_change
from tickloom.market import GOLD_CLOSE_HOUR
from tickloom.operators.cards import get_daily_reference_bars
from tickloom.plans.quotes import read_priced_symbol_bars


def top_daily_movers(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return each day's gold symbols with the largest percent gains and losses since the close.

    Each task keeps only its local `top_n` before the shuffle, so no single task receives all of a day's symbols.
    """
    change = raw_pct_change("current_price", "base_price")
    daily_changes = (
        get_daily_reference_bars(
            read_priced_symbol_bars(spark, data_dir), ["symbol"], GOLD_CLOSE_HOUR
        )
        .withColumns(
            {
                "change_percent": change,
                "side": when(change > 0, "gainer").otherwise("loser"),
            }
        )
        .filter("change_percent <> 0")
        .withColumnsRenamed({"card_date": "price_date", "base_price": "close_price"})
    )
    rank_window = Window.partitionBy("price_date", "side").orderBy(
        F.abs("change_percent").desc(), "symbol"
    )
    return (
        daily_changes.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "price_date",
            "side",
            "place",
            "symbol",
            "close_price",
            "current_price",
            "change_percent",
        )
    )
