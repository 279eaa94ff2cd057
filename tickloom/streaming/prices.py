"""Streaming jobs that update the dashboard's prices: bitcoin cards, the bitcoin/gold ratio and exchange rates."""

from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tickloom.functions.clock import (
    btc_open_anchor,
    floor_hour,
    instant,
    local_date,
    to_wall_clock,
)
from tickloom.functions.labels import format_labels
from tickloom.market import DEFAULT_AS_OF, DOLLAR
from tickloom.operators.bars import BAR_TIME, hourly_max
from tickloom.operators.cards import (
    prune_card_bars,
    build_change_cards,
    rename_anchor_columns,
    with_trend_colors,
)
from tickloom.operators.winners import keep_greatest
from tickloom.plans.quotes import (
    RATE_PRECEDENCE,
    union_usd_prices,
    extract_published_rates,
    stage_btc,
)
from tickloom.sources.tables import stream_table
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.runner import make_upsert_handler, run_stream

CARD_BAR_SCHEMA = "exchange string, rounded_timestamp timestamp_ntz, price double"
CARD_SCHEMA = """
    exchange string, open_time timestamp_ntz, open_price double, open_price_timestamp timestamp_ntz,
    current_price double, current_price_timestamp timestamp_ntz,
    prev_hr_price double, prev_hr_price_timestamp timestamp_ntz,
    one_day_change decimal(5,2), one_hr_change decimal(5,2)
"""
RATIO_SCHEMA = """
    exchange string, rounded_timestamp timestamp_ntz,
    btc_price double, gold_price double, ounces_per_btc double, bar_date date
"""
RATE_SCHEMA = "base string, currency string, rate double, published_at timestamp, create_at_bi timestamp"


class LiveCards:
    """Maintains each exchange's bitcoin card, the report sheet and the bars needed to refresh them."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._bars = warehouse.merge_table("live_card_bars", CARD_BAR_SCHEMA)
        self._cards = warehouse.merge_table("live_cards", CARD_SCHEMA)

    def read(self) -> DataFrame:
        return self._cards.read()

    def refuse_earlier_day(self, as_of: datetime) -> None:
        """Raise ValueError if `as_of` would move the open time back, since earlier bars have been pruned."""
        if (
            not self.read()
            .filter(col("open_time") > btc_open_anchor(instant(as_of)))
            .isEmpty()
        ):
            raise ValueError(
                f"the stored cards are of a later day than {as_of}; use a new output folder"
            )

    def add_ticks(self, ticks_df: DataFrame, load_id: str, as_of: datetime) -> None:
        """Merge ticks into the stored bars, and prune the bars that the cards no longer need."""

        def merge_and_prune(bars_df: DataFrame) -> DataFrame:
            merged_df = bars_df.groupBy("exchange", BAR_TIME).agg(
                F.max("price").alias("price")
            )
            return prune_card_bars(
                merged_df, ["exchange"], btc_open_anchor(instant(as_of))
            )

        self._bars.merge(hourly_max(ticks_df, ["exchange"]), load_id, merge_and_prune)

    def refresh(self, as_of: datetime) -> None:
        """Overwrite the report and then the cards, unless already built for this bars version and UTC date."""
        load_id = f"bars-{self._bars.version()}-on-{as_of.astimezone(UTC):%Y-%m-%d}"
        if self._cards.has_load(load_id):
            return
        cards_df = rename_anchor_columns(
            build_change_cards(
                self._bars.read(), ["exchange"], btc_open_anchor(instant(as_of))
            ),
            "open",
        )
        labels = format_labels(
            "current_price",
            lit(DOLLAR),
            "one_hr_change",
            "one_day_change",
            "hr_font_color",
        )
        report_df = (
            with_trend_colors(cards_df)
            .withColumns(labels)
            .select("exchange", "current_price_timestamp", *labels)
        )
        self._warehouse.replace_sheet("live_bitcoin_report", report_df)
        self._cards.commit(cards_df, load_id)


def stream_change_cards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Refresh each exchange's bitcoin card and the report sheet whenever polls arrive, including late ones.

    The open time is based on the UTC date of `as_of`. If `every` is set, `as_of` advances with elapsed time.
    """
    warehouse = Warehouse.at(spark, output_dir)
    cards = LiveCards(warehouse)
    cards.refuse_earlier_day(as_of)
    started_at = datetime.now(UTC)

    def current_as_of() -> datetime:
        return as_of + (datetime.now(UTC) - started_at) if every else as_of

    def update_cards(batch_df: DataFrame, load_id: str) -> None:
        cards.add_ticks(batch_df, load_id, current_as_of())
        cards.refresh(current_as_of())

    polls_df = stream_table(spark, data_dir, "raw_bitcoin", files_per_batch).filter(
        "exchange IS NOT NULL"
    )
    ticks_df = stage_btc(polls_df).select(
        col("series").alias("exchange"), "quoted_at", "price"
    )
    run_stream(ticks_df, warehouse, "live_cards", update_cards, every)
    cards.refresh(current_as_of())
    return cards.read().drop("open_time")


def stream_bitcoin_gold_ratio(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the hourly price of one bitcoin in ounces of gold for each exchange.

    Uses a union instead of a stream-stream join. An hour with only one price stays pending in the table rather
    than in memory, so the other price can arrive arbitrarily late.
    """
    warehouse = Warehouse.at(spark, output_dir)
    table = warehouse.merge_table("bitcoin_gold_ratio", RATIO_SCHEMA, "bar_date")
    feed_dfs = (
        stream_table(spark, data_dir, name, files_per_batch)
        for name in ("raw_bitcoin", "raw_gold")
    )
    prices_df = union_usd_prices(*feed_dfs).select(
        "exchange",
        to_wall_clock(floor_hour("quoted_at")).alias(BAR_TIME),
        "btc_price",
        "gold_price",
        local_date("quoted_at").alias("bar_date"),
    )
    derived_columns = {"ounces_per_btc": col("btc_price") / col("gold_price")}
    upsert_max_prices = make_upsert_handler(
        table, {"btc_price": F.max, "gold_price": F.max}, derived_columns
    )
    run_stream(prices_df, warehouse, "bitcoin_gold_ratio", upsert_max_prices, every)
    return table.read().filter("ounces_per_btc IS NOT NULL").drop("bar_date")


def stream_latest_fx_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the latest rate for each currency pair. A stale snapshot never overwrites a newer rate."""
    warehouse = Warehouse.at(spark, output_dir)
    table = warehouse.merge_table("latest_fx_rates", RATE_SCHEMA)
    get_latest_rates = partial(
        keep_greatest, keys=["base", "currency"], ranked_by=RATE_PRECEDENCE
    )
    rates_df = extract_published_rates(
        stream_table(spark, data_dir, "fx_snapshots", files_per_batch)
    )
    run_stream(
        rates_df,
        warehouse,
        "latest_fx_rates",
        partial(table.merge, fold=get_latest_rates),
        every,
    )
    return table.read()
