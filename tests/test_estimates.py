"""Test sketches against exact results and evaluate models on held-out data."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest

from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    sorted_rows,
    sorted_values,
)
from tests.tables import append_tables, bitcoin_row, quote, utc
from tickloom.plans.learning.anomalies import learn_quote_anomalies
from tickloom.plans.learning.clusters import cluster_symbols
from tickloom.plans.learning.next_bar import (
    forecast_next_hour_price,
    predict_next_hour_direction,
)
from tickloom.plans.markets.dealing import approx_spread_quantiles
from tickloom.plans.operations.polling import approx_distinct_quotes
from tickloom.sources.schemas import GRAM_COLUMNS
from tickloom.sources.warehouse import Warehouse


@pytest.fixture
def large_sample(sample_data):
    return str(sample_data / "sf0.1")


def test_forecast_beats_naive_baseline_on_holdout(spark, tmp_path, large_sample):
    forecasts = (
        forecast_next_hour_price(spark, large_sample, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    assert (forecasts.predicted_price > 0).all()
    scored = forecasts.dropna()
    predictions = scored.predicted_price, scored.price
    errors = [
        (prediction / scored.next_price - 1).abs().clip(upper=0.05).mean()
        for prediction in predictions
    ]
    assert errors[0] < 0.9 * errors[1]
    report_df = Warehouse.at(spark, str(tmp_path)).read("reports/forecast_error")
    assert sorted_rows(report_df, *report_df.columns[:3]) == [
        pytest.approx((len(scored), *errors))
    ]
    assert (
        report_df.where("examples_left_out BETWEEN 1 AND examples_used / 20").count()
        == 1
    )


def test_direction_auc_beats_chance_on_holdout(spark, tmp_path, large_sample):
    predictions = (
        predict_next_hour_direction(spark, large_sample, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    assert predictions.up_probability.between(0, 1).all()
    scored = predictions.dropna()
    positive_ranks = scored.up_probability.rank()[scored.went_up.astype(bool)]
    auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(scored) - len(positive_ranks)
    )
    assert auc > 0.62
    report_df = Warehouse.at(spark, str(tmp_path)).read("reports/direction_quality")
    assert sorted_rows(report_df, "scored_bars", "area_under_roc") == [
        pytest.approx((len(scored), auc), abs=1e-3)
    ]


@pytest.mark.parametrize(
    ("job", "report"),
    [
        (forecast_next_hour_price, "forecast_error"),
        (predict_next_hour_direction, "direction_quality"),
    ],
)
@pytest.mark.parametrize("swing", [1, 0])
def test_fits_small_training_set_unless_labels_are_constant(
    spark, tmp_path, job, report, swing
):
    ticks = [
        (f"2024-03-01 {hour:02d}:05", 100.0 + swing * (hour % 2))
        for hour in range(10, 20)
    ]
    data_dir = append_tables(
        tmp_path,
        raw_gold=[quote(*tick) for tick in ticks],
        raw_bitcoin=[bitcoin_row(*tick) for tick in ticks],
    )
    result_df = job(spark, data_dir, str(tmp_path / "out"))
    after_high, after_low, _ = (
        prediction
        for _, prediction in sorted_rows(
            result_df, "rounded_timestamp", result_df.columns[-1]
        )
    )
    assert (after_high < after_low) == bool(swing)
    report_df = Warehouse.at(spark, str(tmp_path / "out")).read(f"reports/{report}")
    assert sorted_rows(report_df, "examples_used", "model_fitted") == [(6, bool(swing))]


@pytest.mark.parametrize(
    ("job", "outcome"),
    [
        (forecast_next_hour_price, "next_price"),
        (predict_next_hour_direction, "went_up"),
    ],
)
def test_predictions_have_no_lookahead_bias(spark, tmp_path, job, outcome):
    rng = random.Random(1)
    ticks = [
        (
            str(utc("2024-02-28") + timedelta(hours=hour)),
            100 * math.exp(rng.gauss(0, 0.004)),
            series_name,
        )
        for hour in range(90)
        for series_name in ("ABCD" if hour < 68 else "ABCDE")
    ]

    def predict(base_dir, history):
        data_dir = append_tables(
            base_dir,
            raw_gold=[quote(*tick) for tick in history],
            raw_bitcoin=[bitcoin_row(*tick) for tick in history],
        )
        return (
            job(spark, data_dir)
            .drop(outcome)
            .where("rounded_timestamp < TIMESTAMP_NTZ '2024-03-02 07:00:00'")
        )

    baseline_df = predict(
        tmp_path / "early", [tick for tick in ticks if tick[0] < "2024-03-02"]
    )
    assert len(set(sorted_values(baseline_df, baseline_df.columns[-1]))) > 20
    assert_same_rows(predict(tmp_path / "all", ticks), baseline_df)


def test_clusters_converge_with_cost_close_to_best_local_kmeans_run(
    spark, large_sample
):
    result = cluster_symbols(spark, large_sample).toArrow()
    assert_matches_sql(
        result.select(["symbol", "log_spread", "log_move"]),
        """WITH quotes AS (FROM raw_gold WHERE timestamp IS NOT NULL AND price > 0),
        bars AS (SELECT symbol, timestamp // 3600 AS hr, max(price) AS price FROM quotes GROUP BY ALL),
        spreads AS (SELECT symbol, median((ask - bid) / bid) AS s FROM quotes WHERE bid > 0 AND bid <= ask GROUP BY 1),
        moves AS (
            SELECT b.symbol, median(abs(ln(b.price / e.price))) AS m
            FROM bars b JOIN bars e ON b.symbol = e.symbol AND b.hr = e.hr + 1 GROUP BY 1)
        SELECT symbol, ln(s) AS log_spread, ln(m) AS log_move FROM spreads JOIN moves USING (symbol)
        WHERE s > 0 AND m > 0""",
        large_sample,
    )
    assignments = result.to_pandas()
    points = assignments[["log_spread", "log_move"]].to_numpy()
    means = assignments.drop(columns="symbol").groupby("cluster_id").mean()
    centers = means[["center_spread", "center_move"]].to_numpy()
    assert list(means.index) == [0, 1, 2, 3]
    assert np.abs(means[["log_spread", "log_move"]].to_numpy() - centers).max() < 0.005

    def squared_distances(centroids):
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_cost(seed):
        centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        for _ in range(30):
            labels = squared_distances(centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == cluster].mean(axis=0) for cluster in set(labels)]
            )
        return squared_distances(centroids).min(axis=1).sum()

    assert (squared_distances(centers).argmin(axis=1) == assignments.cluster_id).all()
    assert squared_distances(centers).min(axis=1).sum() < 1.1 * min(
        map(compute_kmeans_cost, range(100))
    )


def test_fewer_distinct_points_than_clusters_get_one_cluster_each(spark, tmp_path):
    quotes = [
        quote(quoted_at, price, symbol, bid=1.0, ask=ask)
        for symbol, ask in (
            ("A", 1.1),
            ("twin of A", 1.1),
            ("B", 1.5),
            ("no spread", 1.0),
        )
        for quoted_at, price in (("2024-01-01 00:05", 1.0), ("2024-01-01 01:05", 2.0))
    ]
    clusters = dict(
        sorted_rows(
            cluster_symbols(spark, append_tables(tmp_path, raw_gold=quotes)),
            "symbol",
            "cluster_id",
        )
    )
    assert (
        len(clusters) == 3 and clusters["A"] == clusters["twin of A"] != clusters["B"]
    )


def test_anomalies_rank_first_and_report_the_anomalous_field(spark, tmp_path):
    rng = random.Random(4)

    def make_quote(quoted_at, symbol, scale=1.0, **overrides):
        price, close = (scale * 2000 * math.exp(rng.gauss(0, 0.003)) for _ in range(2))
        fields = {
            column: price / 31.1035 * karat / 24
            for karat, column in GRAM_COLUMNS.items()
        }
        fields |= {"prev_close_price": close, "open_price": close}
        fields |= {"ch": price - close, "chp": (price / close - 1) * 100}
        fields |= {"low_price": min(price, close), "high_price": max(price, close)}
        fields |= {
            "bid": price * rng.uniform(0.999, 1),
            "ask": price * rng.uniform(1, 1.001),
        }
        return quote(quoted_at, price, symbol, **fields | overrides)

    # The anomalies are synthetic; each symbol names the field that should be flagged.
    def make_daily_quotes(quoted_at):
        anomalies = [
            make_quote(quoted_at, "level", scale=10.0),
            make_quote(quoted_at, "price") | {"price": 20.0},
            make_quote(quoted_at, "bid", bid=2500.0),
            make_quote(quoted_at, "price_gram_18k", price_gram_18k=4.8),
            make_quote(quoted_at, "chp", chp=12.0),
        ]
        return anomalies + [make_quote(quoted_at, "sound") for _ in range(300)]

    ranked_df = learn_quote_anomalies(
        spark,
        append_tables(
            tmp_path,
            raw_gold=make_daily_quotes("2024-02-01") + make_daily_quotes("2024-03-03"),
        ),
    )
    ranked_rows = sorted_rows(
        ranked_df, "review_rank", "symbol", "most_unusual", "anomaly_score"
    )
    assert len(ranked_rows) == 305
    assert all(
        symbol == flagged_field for _, symbol, flagged_field, _ in ranked_rows[:5]
    )
    assert all(
        rank == 1 + sum(other[3] > score for other in ranked_rows)
        for rank, _, _, score in ranked_rows
    )
