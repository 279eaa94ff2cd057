"""Export marts as dashboard sheets and hourly report messages."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, when

from tickloom.functions.clock import instant
from tickloom.functions.labels import format_labels
from tickloom.market import DEFAULT_AS_OF, DOLLAR
from tickloom.plans.marts import models
from tickloom.plans.marts.build import build_marts_unchecked
from tickloom.plans.quotes import stage_btc, stage_gold
from tickloom.session import run_concurrently, create_small_dataframe
from tickloom.sources.schemas import TABLES
from tickloom.sources.tables import scan_table
from tickloom.sources.warehouse import Warehouse, format_load_id

EXPORTED, NOT_BUILT = "exported", "not_built"
REPORT_TITLE = "Hourly Gold Price Report"
OUTBOX = "outbox"


def export_marts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    marts_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Overwrite the sheet for each valid export list entry and return the status of every entry.

    Marts are read from `marts_dir`, a build's output directory; if it is omitted, they are built first.
    A valid entry whose mart does not exist there is reported as `not_built`, and its sheet is left unchanged.
    The list is manually maintained configuration, and each export runs as a separate distributed write.
    """
    target_warehouse = Warehouse.at(spark, output_dir)
    source_warehouse = Warehouse.at(spark, marts_dir)
    if marts_dir is None:
        build_marts_unchecked(source_warehouse, data_dir, as_of)
    entries = validate_export_list(
        scan_table(spark, data_dir, "export_list"), models.MARTS
    ).collect()

    def export_entry(entry: Row) -> tuple:
        if entry.status != EXPORTED:
            return *entry, None
        if not source_warehouse.has_mart(entry.table_name):
            return entry.table_name, entry.sheet_name, NOT_BUILT, None
        return (
            *entry,
            target_warehouse.replace_sheet(
                entry.sheet_name, source_warehouse.read_mart(entry.table_name)
            ).count(),
        )

    results = run_concurrently(
        spark, [partial(export_entry, entry) for entry in entries]
    )
    return create_small_dataframe(
        spark,
        results,
        "table_name string, sheet_name string, status string, row_count bigint",
    )


def validate_export_list(
    export_list: DataFrame, known_marts: Sequence[str]
) -> DataFrame:
    """Assign each distinct entry a `status`: `incomplete`, `unknown_table`, `conflict` or `exported`."""
    is_complete = ((length("table_name") > 0) & (length("sheet_name") > 0)).eqNullSafe(
        True
    )
    known_table_name = when(
        col("table_name").isin(list(known_marts)), col("table_name")
    )
    sheet_window = Window.partitionBy("sheet_name")
    status = (
        when(~is_complete, "incomplete")
        .when(known_table_name.isNull(), "unknown_table")
        .when(
            F.min(known_table_name).over(sheet_window)
            != F.max(known_table_name).over(sheet_window),
            "conflict",
        )
        .otherwise(EXPORTED)
    )
    return export_list.distinct().select(
        "table_name", "sheet_name", status.alias("status")
    )


def hourly_price_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    marts_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    title: str = REPORT_TITLE,
) -> DataFrame:
    """Append one outbox message per card whose mart is on both the export list and the allow-list.

    Cards are read from `marts_dir`, or computed from the raw tables if it is omitted. A missing card mart
    is treated as empty. No messages are sent, and reruns with the same `as_of` are idempotent.
    """
    source_warehouse = Warehouse.at(spark, marts_dir)

    def load_cards(
        mart: str, raw_table: str, stage_ticks: Callable, build_cards: Callable
    ) -> DataFrame:
        if source_warehouse.has_mart(mart):
            df = source_warehouse.read_mart(mart)
        else:
            raw_df = (
                spark.createDataFrame([], TABLES[raw_table])
                if marts_dir
                else scan_table(spark, data_dir, raw_table)
            )
            df = build_cards(models.asset_bars(stage_ticks(raw_df)), as_of)
        return df.withColumn("table_name", lit(mart))

    btc_cards = load_cards(
        models.BTC_CARD, "raw_bitcoin", stage_btc, models.btc_change_card
    )
    gold_cards = load_cards(
        models.GOLD_CARDS, "raw_gold", stage_gold, models.gold_change_card
    )
    cards = gold_cards.unionByName(
        btc_cards.withColumn("currency", lit(DOLLAR)), allowMissingColumns=True
    )
    for list_name in ("export_list", "report_allow_list"):
        cards = filter_allowed_tables(cards, scan_table(spark, data_dir, list_name))
    outbox = Warehouse.at(spark, output_dir).append_table(OUTBOX)
    outbox.append(build_price_report(cards, as_of, title), format_load_id(as_of))
    return outbox.read(format_load_id(as_of))


def filter_allowed_tables(df: DataFrame, allowed_tables: DataFrame) -> DataFrame:
    """Keep rows whose `table_name` is in `allowed_tables`; duplicate entries do not duplicate rows."""
    return df.join(allowed_tables, "table_name", "left_semi")


def build_price_report(
    cards: DataFrame, as_of: datetime, title: str = REPORT_TITLE
) -> DataFrame:
    """Build a report message for each card with a non-null currency."""
    labels = format_labels(
        "current_price", "currency", "one_hr_change", "one_day_change", "hr_font_color"
    )
    fields = {"title": lit(title), **labels, "reported_at": instant(as_of)}
    return (
        cards.filter("currency IS NOT NULL")
        .withColumns(fields)
        .select("table_name", "currency", *fields)
    )
