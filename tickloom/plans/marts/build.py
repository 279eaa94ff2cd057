"""Hourly rebuild of all models, with data quality checks between layers."""

import logging
from collections.abc import Collection, Iterable, Mapping
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.clock import instant
from tickloom.market import DEFAULT_AS_OF
from tickloom.operators.checks import ERROR, WARN, summarize_checks, split_valid_invalid
from tickloom.plans.marts import models
from tickloom.plans.quality.freshness import report_freshness
from tickloom.plans.quotes import read_btc_ticks, read_gold_ticks, union_prices
from tickloom.session import run_concurrently, create_small_dataframe
from tickloom.sources.files import Folder
from tickloom.sources.warehouse import Warehouse, format_load_id

log = logging.getLogger(__name__)

BUILD = "build"
SUCCESS = "success"
SKIPPED = "skipped"

RUN_RESULTS = "reports/run_results"
FRESH_MARTS_SIGNAL = "signals/fresh_marts"
TICK_QUARANTINE = "quarantine/ticks"
PRICE_SHEET = "bitcoin_and_gold_price"


class StepResult(NamedTuple):
    """Result of a model build or check; `row_count` is total rows for a build and failing rows for a check."""

    model: str
    step: str
    status: str
    row_count: int | None


class FailedCheckError(RuntimeError):
    """Raised when a check with severity `error` finds failing rows."""


def build_marts_gated(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild all models, skipping those downstream of a failed error-level check; return the run results.

    A skipped mart keeps its stored version. Consumers are signalled only if no check reports an error.
    """
    warehouse = Warehouse.at(spark, output_dir)
    report_freshness(warehouse, data_dir, as_of)
    publish_views(warehouse, data_dir)
    results = build_models(warehouse, _get_tick_models(spark, data_dir), as_of)
    return _record_run(warehouse, results, as_of)


def build_and_export_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Quarantine invalid ticks, rebuild all marts from the valid ones, then export and return the combined prices.

    The combined prices are stored first. Checks and bars then read that narrow mart instead of the raw tables.
    """
    warehouse = Warehouse.at(spark, output_dir)
    report_freshness(warehouse, data_dir, as_of)
    publish_views(warehouse, data_dir)
    valid_ticks = quarantine_bad_ticks(warehouse, _get_tick_models(spark, data_dir))
    prices = warehouse.replace_mart(
        models.ALL_PRICES, models.combined_prices(*valid_ticks.values())
    )
    results = build_models(
        warehouse, models.split_prices(prices), as_of, stored=[models.ALL_PRICES]
    )
    _record_run(warehouse, results, as_of)
    raise_on_error(results)
    return warehouse.replace_sheet(PRICE_SHEET, warehouse.read_mart(models.ALL_PRICES))


def publish_views(warehouse: Warehouse, data_dir: str) -> None:
    """Publish both tick models as session views and as catalog views alongside the marts."""
    raw_dir = Folder(warehouse.spark, data_dir).path
    for model in models.TICK_SOURCES:
        models.materialize_view(model, warehouse.spark, raw_dir)
        warehouse.replace_view(model, models.view_sql(model, raw_dir))


def _get_tick_models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the bitcoin and gold ticks keyed by model name."""
    return {
        models.BTC_TICKS: read_btc_ticks(spark, data_dir),
        models.GOLD_TICKS: read_gold_ticks(spark, data_dir),
    }


def quarantine_bad_ticks(
    warehouse: Warehouse, tick_models: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Quarantine ticks that fail their model's checks, with the failure reason, and return the valid ticks."""
    splits = {
        name: split_valid_invalid(df, models.model_checks(name))
        for name, df in tick_models.items()
    }
    warehouse.replace(
        TICK_QUARANTINE,
        union_prices(*(invalid_df for _, invalid_df in splits.values())),
    )
    return {name: valid_df for name, (valid_df, _) in splits.items()}


def build_models(
    warehouse: Warehouse,
    tick_models: Mapping[str, DataFrame],
    as_of: datetime,
    stored: Collection[str] = (),
) -> list[StepResult]:
    """Validate the tick models, then build and validate each mart whose inputs all passed without errors.

    Marts named in `stored` were already written by this run and are only validated.
    """
    valid_models: dict[str, DataFrame] = {}

    def validate_model(name: str, df: DataFrame) -> list[StepResult]:
        results = audit_model(name, df)
        if not _filter_errors(results):
            valid_models[name] = df
        return results

    def rebuild_mart(mart: models.Mart) -> list[StepResult]:
        if not all(name in valid_models for name in mart.inputs):
            steps = [BUILD, *(check.name for check in models.model_checks(mart.name))]
            return [StepResult(mart.name, step, SKIPPED, None) for step in steps]
        if mart.name in stored:
            return validate_model(mart.name, warehouse.read_mart(mart.name))
        df = mart.build(*(valid_models[name] for name in mart.inputs))
        return validate_model(mart.name, warehouse.replace_mart(mart.name, df))

    model_results = run_concurrently(
        warehouse.spark,
        [partial(validate_model, name, df) for name, df in tick_models.items()],
    )
    for layer in models.mart_layers(as_of):
        model_results += run_concurrently(
            warehouse.spark, [partial(rebuild_mart, mart) for mart in layer]
        )
    return [result for results in model_results for result in results]


def build_marts_unchecked(warehouse: Warehouse, data_dir: str, as_of: datetime) -> None:
    """Rebuild all five marts from the raw tables without running data quality checks."""
    built_models = _get_tick_models(warehouse.spark, data_dir)

    def rebuild_mart(mart: models.Mart) -> tuple[str, DataFrame]:
        return mart.name, warehouse.replace_mart(
            mart.name, mart.build(*(built_models[name] for name in mart.inputs))
        )

    for layer in models.mart_layers(as_of):
        built_models.update(
            run_concurrently(
                warehouse.spark, [partial(rebuild_mart, mart) for mart in layer]
            )
        )


def audit_model(model: str, df: DataFrame) -> list[StepResult]:
    """Count a model's rows and run all its checks in one pass."""
    checks = models.model_checks(model)
    check_results = summarize_checks(df, checks).collect() if checks else []
    build_result = StepResult(
        model,
        BUILD,
        SUCCESS,
        check_results[0].row_count if check_results else df.count(),
    )
    return [
        build_result,
        *(
            StepResult(model, row.check_name, row.status, row.failure_count)
            for row in check_results
        ),
    ]


def raise_on_error(results: Iterable[StepResult]) -> None:
    """Raise `FailedCheckError` if any of the results is an error."""
    if errors := _filter_errors(results):
        raise FailedCheckError(
            "; ".join(f"{e.model}: {e.row_count} rows fail {e.step}" for e in errors)
        )


def _filter_errors(results: Iterable[StepResult]) -> list[StepResult]:
    return [result for result in results if result.status == ERROR]


def _record_run(
    warehouse: Warehouse, results: list[StepResult], as_of: datetime
) -> DataFrame:
    spark = warehouse.spark
    for result in results:
        if result.status in (WARN, ERROR):
            log.warning(
                "%s of %s: %d rows fail %s",
                result.status,
                result.model,
                result.row_count,
                result.step,
            )
    results_df = create_small_dataframe(
        spark, results, "model string, step string, status string, row_count bigint"
    )
    warehouse.replace(RUN_RESULTS, results_df.withColumn("as_of", instant(as_of)))
    if not _filter_errors(results):
        signal_df = create_small_dataframe(
            spark,
            [(mart, as_of) for mart in models.MARTS],
            "mart string, as_of timestamp",
        )
        warehouse.append_table(FRESH_MARTS_SIGNAL).append(
            signal_df, format_load_id(as_of)
        )
    return results_df
