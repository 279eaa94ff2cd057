"""End-to-end hourly pipeline, from landed responses to change cards."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tickloom.market import BITCOIN_FEED, BTC, DEFAULT_AS_OF, DOLLAR, GOLD_FEED
from tickloom.operators.bars import hourly_max
from tickloom.operators.cards import build_change_cards
from tickloom.plans.ingest.decoding import RAW_TABLES
from tickloom.plans.marts import models
from tickloom.plans.marts.build import quarantine_bad_ticks
from tickloom.plans.marts.dashboard import asset_anchor
from tickloom.plans.quotes import SERIES_KEYS, stage_btc, stage_gold, union_prices
from tickloom.sources.schemas import TABLES
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.responses import feed_events_table, route_responses

log = logging.getLogger(__name__)

EXCHANGE_BARS = "exchange_price_hr"
EXCHANGE_CARDS = "exchange_change_cards"


def responses_to_cards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Ingest new responses, then rebuild, export and return the USD cards per feed and polled exchange.

    Ingestion tracks which files it has processed, and every later step overwrites its output. The job can
    therefore be rerun after an interruption at any point, or run hourly on a growing landing directory.

    Until the feed events show an accepted response from both feeds, the rebuild is skipped and the result is empty.
    """
    warehouse = Warehouse.at(spark, output_dir)
    route_responses(warehouse, data_dir)
    received_feeds = {
        feed
        for (feed,) in feed_events_table(warehouse)
        .read()
        .select("feed")
        .distinct()
        .collect()
    }
    if missing_feeds := {BITCOIN_FEED, GOLD_FEED} - received_feeds:
        log.warning(
            "no rebuild: still waiting for %s", " and ".join(sorted(missing_feeds))
        )
        return _build_exchange_cards(
            hourly_max(
                stage_btc(spark.createDataFrame([], TABLES["raw_bitcoin"])), SERIES_KEYS
            ),
            as_of,
        )

    raw_bitcoin, raw_gold = (
        warehouse.append_table(RAW_TABLES[feed]).read()
        for feed in (BITCOIN_FEED, GOLD_FEED)
    )
    gold_by_exchange = raw_gold.filter(col("currency") == DOLLAR).withColumn(
        "symbol", col("polled_exchange")
    )
    tick_models = {
        models.BTC_TICKS: stage_btc(raw_bitcoin),
        models.GOLD_TICKS: stage_gold(gold_by_exchange),
    }
    valid_ticks = union_prices(*quarantine_bad_ticks(warehouse, tick_models).values())
    bars = warehouse.replace_mart(EXCHANGE_BARS, hourly_max(valid_ticks, SERIES_KEYS))
    cards = warehouse.replace_mart(EXCHANGE_CARDS, _build_exchange_cards(bars, as_of))
    warehouse.replace_sheet(EXCHANGE_CARDS, cards)
    return cards


def _build_exchange_cards(bars: DataFrame, as_of: datetime) -> DataFrame:
    return build_change_cards(bars, SERIES_KEYS, asset_anchor(as_of)).select(
        when(col("type") == BTC, BITCOIN_FEED).otherwise(GOLD_FEED).alias("feed"),
        col("series").alias("exchange"),
        "base_price",
        "prev_hr_price",
        "current_price",
        "current_price_timestamp",
        "one_day_change",
        "one_hr_change",
    )
