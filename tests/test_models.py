"""Validate models against NumPy references, known parameters of simulated series, or held-out data."""

import itertools
import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, timestamp_seconds

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    run_duckdb_query,
    rows,
    table,
    trade,
)
from wickwork.functions.times import HOUR, MINUTE
from wickwork.models import (
    anomalies,
    clusters,
    comovement,
    factor,
    forecasts,
    volatility,
)
from wickwork.operators.candles import symbol_candles
from wickwork.operators.components import connected_components
from wickwork.operators.returns import log_returns
from wickwork.plans import common_sql, models, models_sql
from wickwork.sources.tables import read_table

RETURNS_SCHEMA = "currency string, window_start timestamp, log_return double"


@pytest.fixture(scope="module")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def examples_sql(window_seconds: int) -> str:
    return f"""
        SELECT currency, window_start, ln("max" / "min") AS range, "close" > lag("close") OVER w AS went_up
        FROM ({common_sql.candles(common_sql.POSITIVE_PRICE_TRADES, window_seconds)})
        WINDOW w AS (PARTITION BY currency ORDER BY window_start)
        QUALIFY lag(window_end) OVER w = window_start
    """


def split(data_dir, window_seconds: int) -> tuple[pd.DataFrame, pd.DataFrame]:
    examples = run_duckdb_query(
        data_dir, examples_sql(window_seconds) + " ORDER BY 1, 2"
    ).to_pandas()
    day = examples["window_start"].dt.date
    return examples[day < models.TEST_DAY], examples[day == models.TEST_DAY]


def test_connected_components_on_chain_star_and_cycle(spark):
    chain = random.Random(2).sample(range(40), 40)
    edges = [
        *itertools.pairwise(chain),
        *((200, leaf) for leaf in range(100, 110)),
        (50, 51),
        (51, 52),
        (52, 50),
        (60, 60),
    ]
    roots = dict(
        rows(connected_components(spark.createDataFrame(edges, "a int, b int")))
    )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 110), 200], 100
    ) | {51: 50, 52: 50}


def test_comovement_groups_are_independent_of_block_size(spark, large_dir):
    groups = comovement.comovement_groups(
        log_returns(read_table(spark, large_dir, "trades")), symbols_per_block=25
    )
    assert_matches_sql(groups, large_dir, models_sql.COMOVEMENT_GROUPS)
    assert groups.agg(F.max("group_size")).first()[0] > 2


def test_constant_series_form_singleton_groups(spark):
    returns = [
        (symbol, at(3600 * hour), 0.1 if symbol < "C" else 0.01 * (hour % 5))
        for symbol in "ABCD"
        for hour in range(30)
    ]
    assert rows(
        comovement.comovement_groups(spark.createDataFrame(returns, RETURNS_SCHEMA))
    ) == [
        ("A", "A", 1, 0),
        ("B", "B", 1, 0),
        ("C", "C", 2, 1),
        ("D", "C", 2, 1),
    ]


def test_factor_loadings_match_numpy_svd(spark, data_dir):
    returns = run_duckdb_query(data_dir, common_sql.HOURLY_RETURNS).to_pandas()
    matrix = returns.pivot(
        index="currency", columns="window_start", values="log_return"
    )
    matrix = matrix[(matrix.count(axis=1) >= 5) & (matrix.abs().sum(axis=1) > 0)]
    values = matrix.fillna(0).to_numpy()
    left_vectors, singular_values, _ = np.linalg.svd(
        values / np.linalg.norm(values, axis=1, keepdims=True)
    )
    loadings = left_vectors[:, 0] * np.sign(left_vectors[:, 0].sum())

    result = rows(models.market_factor_loadings(spark, data_dir))
    assert [row[:2] for row in result] == list(matrix.count(axis=1).items())
    np.testing.assert_allclose(
        [row[2:] for row in result],
        [(loading, singular_values[0] ** 2 / len(values)) for loading in loadings],
        atol=1e-8,
    )


def test_factor_loadings_on_one_year_of_hourly_returns(spark):
    rng = np.random.default_rng(3)
    values = rng.standard_normal((60, 8760)) + 0.05 * np.outer(
        rng.random(60), rng.standard_normal(8760)
    )
    symbols, hours = np.indices(values.shape).reshape(2, -1)
    raw_df = spark.createDataFrame(
        pd.DataFrame({"symbol": symbols, "hour": hours, "log_return": values.ravel()})
    )
    start = timestamp_seconds(col("hour") * 3600)
    returns = raw_df.withColumns(
        {"currency": format_string("%02d", "symbol"), "window_start": start}
    )
    left_vector = np.linalg.svd(
        values / np.linalg.norm(values, axis=1, keepdims=True), full_matrices=False
    )[0][:, 0]
    actual = [
        loading
        for _, loading in rows(factor.factor_loadings(returns), "currency", "loading")
    ]
    np.testing.assert_allclose(
        actual, left_vector * np.sign(left_vector.sum()), atol=1e-7
    )


def test_eigensolver_restarts_on_slowly_converging_spectrum():
    spectrum = np.linspace(0, 1, 3000)
    eigenvalue, eigenvector = factor._leading_eigenpair(
        lambda block: spectrum[:, None] * block, len(spectrum)
    )
    assert eigenvalue == pytest.approx(1) and np.abs(eigenvector[:-1]).max() < 1e-6


def test_garch_recovers_simulated_parameters_and_forecasts_true_variance(spark):
    noise, returns, true_variance = (
        np.random.default_rng(5).standard_normal((2, 8000)),
        [],
        {},
    )
    for (symbol, alpha, beta), shocks in zip(
        [("clustered", 0.12, 0.8), ("steady", 0.0, 0.0)], noise
    ):
        variance = 1e-6
        for minute, shock in enumerate(shocks):
            log_return = float(np.sqrt(variance) * shock)
            returns.append(
                (symbol, at(60 * minute), 0.7 if minute == 100 else log_return)
            )
            variance = (
                1e-6 * (1 - alpha - beta) + alpha * log_return**2 + beta * variance
            )
        true_variance[symbol] = variance
    returns += [("flat", at(60 * minute), 0.0) for minute in range(60)] + [
        ("brief", at(0), 0.1)
    ]

    fits = {
        fit.currency: fit
        for fit in volatility.fit_garch(
            spark.createDataFrame(returns, RETURNS_SCHEMA)
        ).collect()
    }
    flat, brief = fits.pop("flat"), fits.pop("brief")
    assert 0 < flat.next_variance < 1e-7 and set(fits) == {"clustered", "steady"}
    # A single return gives no evidence of volatility clustering, so the fit stays at the pooled parameters.
    assert brief.pooled_alpha > 0
    assert (brief.alpha, brief.beta) == pytest.approx(
        (brief.pooled_alpha, brief.pooled_beta)
    )
    assert brief.long_run_variance == pytest.approx(0.005, rel=0.01)
    clustered = fits["clustered"]
    assert (clustered.alpha, clustered.beta) == pytest.approx((0.12, 0.8), abs=0.04)
    assert (
        clustered.log_likelihood > clustered.constant_log_likelihood + 100
        and clustered.clipped_returns >= 1
    )
    assert fits["steady"].alpha < 0.03
    assert {symbol: fit.next_variance for symbol, fit in fits.items()} == pytest.approx(
        true_variance, rel=0.2
    )


def test_garch_fits_stationary_model_for_every_symbol_with_returns(spark, data_dir):
    fits = models.volatility_model_fit(spark, data_dir)
    counts = run_duckdb_query(
        data_dir, f"SELECT currency, count(*) FROM ({examples_sql(60)}) GROUP BY 1"
    )
    assert rows(fits, "currency", "returns") == rows(counts)
    for fit in fits.collect():
        assert fit.omega > 0 and fit.next_variance > 0 and 0 <= fit.alpha + fit.beta < 1
        # Constant variance is a candidate model, so the fit can be worse by at most that model's prior penalty.
        prior_penalty = (
            np.sum(
                (
                    np.array([fit.pooled_alpha, fit.pooled_beta])
                    / volatility.PRIOR_SPREAD
                )
                ** 2
            )
            / 2
        )
        assert fit.log_likelihood >= fit.constant_log_likelihood - prior_penalty - 1e-6


def test_clipping_can_be_disabled(spark):
    returns = spark.createDataFrame(
        [("A", at(60 * n), 1.0 if n == 9 else 0.01) for n in range(10)], RETURNS_SCHEMA
    )
    clipped, raw = (
        volatility.fit_garch(returns, clip_threshold).first()
        for clip_threshold in (12.0, None)
    )
    assert (clipped.clipped_returns, clipped.long_run_variance) == (
        1,
        pytest.approx(0.00153),
    )
    assert (raw.clipped_returns, raw.long_run_variance) == (0, pytest.approx(0.10009))


def test_range_forecast_beats_median_baseline_on_held_out_day(
    spark, large_dir, tmp_path
):
    training, test = split(large_dir, 3600)
    result = rows(models.next_hour_range_forecast(spark, large_dir, str(tmp_path)))
    assert_same_rows(
        [row[:3] for row in result],
        [
            (symbol, start.to_pydatetime(), log_range)
            for symbol, start, log_range, _ in test.values
        ],
    )
    predicted = np.array([row[3] for row in result])
    error, baseline = (
        np.median(np.abs(test["range"] - y_pred))
        for y_pred in (predicted, training["range"].median())
    )
    assert predicted.min() >= 0 and error < 0.8 * baseline
    assert rows(spark.read.parquet(str(tmp_path / "report")))[0] == pytest.approx(
        (len(test), error, baseline), rel=0.02
    )


def test_direction_forecast_beats_base_rate_on_log_loss(spark, large_dir, tmp_path):
    training, test = split(large_dir, 60)
    result = rows(models.next_candle_direction(spark, large_dir, str(tmp_path)))
    went_up, p_up = (np.array([row[index] for row in result]) for index in (2, 3))
    assert (
        went_up.tolist() == test["went_up"].tolist() and 0 < p_up.min() < p_up.max() < 1
    )
    loss, baseline = (
        -np.log(np.where(went_up, y_prob, 1 - y_prob)).mean()
        for y_prob in (p_up, training["went_up"].mean())
    )
    assert loss < baseline
    assert rows(spark.read.parquet(str(tmp_path / "report")))[0] == pytest.approx(
        (len(test), loss, baseline)
    )


@pytest.mark.parametrize(
    "build, size",
    [(forecasts.range_examples, HOUR), (forecasts.direction_examples, MINUTE)],
)
def test_features_have_no_target_leakage(spark, build, size):
    step = size.total_seconds()
    original = [
        trade(index, index // 2 * step, 10 + index * 7 % 5) for index in range(120)
    ]
    modified = original[:100] + [
        trade(index, index // 3 * step + 17 * step, index) for index in range(100, 140)
    ]

    def collect_features(trades):
        examples = build(symbol_candles(table(spark, "trades", trades), size))
        return rows(
            examples.where(col("window_start") <= lit(at(50 * step))),
            "window_start",
            "inputs",
        )

    assert (
        collect_features(original) == collect_features(modified)
        and len(collect_features(original)) == 50
    )


def test_forecast_raises_without_training_data(spark, empty_dir):
    with pytest.raises(forecasts.NoTrainingDataError):
        models.next_hour_range_forecast(spark, empty_dir)


def test_clusters_converge_close_to_best_of_random_restarts(spark, data_dir):
    result = rows(models.symbol_activity_clusters(spark, data_dir))
    share_exprs = ", ".join(
        f"avg((hour(ts) // 6 = {quarter})::INT)" for quarter in range(4)
    )
    reference_sql = f"SELECT currency, count(*), {share_exprs} FROM ({common_sql.POSITIVE_PRICE_TRADES}) GROUP BY 1 HAVING count(*) >= 20"
    assert_same_rows(
        [row[:6] for row in result], rows(run_duckdb_query(data_dir, reference_sql))
    )

    points = np.array([row[2:6] for row in result])
    labels = np.array([row[6] for row in result])

    def centroid_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return np.linalg.norm(points[:, None] - centroids, axis=2)

    def kmeans_cost(seed_indices):
        labels = np.linalg.norm(points[:, None] - points[seed_indices], axis=2).argmin(
            axis=1
        )
        for _ in range(20):
            labels = centroid_distances(labels).argmin(axis=1)
        return (centroid_distances(labels).min(axis=1) ** 2).sum()

    assigned_distances = centroid_distances(labels)[np.arange(len(points)), labels]
    assert (
        set(labels) == {0, 1, 2}
        and (assigned_distances - centroid_distances(labels).min(axis=1)).max() < 0.001
    )
    rng = np.random.default_rng(0)
    assert (assigned_distances**2).sum() <= 1.05 * min(
        kmeans_cost(rng.choice(len(points), 3, replace=False)) for _ in range(200)
    )


@pytest.mark.parametrize(
    "firsts, used",
    [([0.0, 1.0, 1.0 - 1e-9, 1.0], 3), ([0.2, 0.2, 0.7], 2), ([0.5], 1), ([], 0)],
)
def test_cluster_count_matches_distinct_point_count(spark, firsts, used):
    shares = spark.createDataFrame(
        [(share, 1 - share, 0.0, 0.0) for share in firsts],
        ", ".join(f"{name} double" for name in clusters.SHARE_COLUMNS),
    )
    assert (
        len(
            set(
                rows(clusters.assign(shares, clusters.fit_centroids(shares)), "cluster")
            )
        )
        == used
    )


def test_injected_anomalies_are_flagged_with_top_feature(spark):
    rng = random.Random(4)
    trades = [
        trade(index, index * 20, 100 + rng.gauss(0, 0.05), volume=rng.uniform(1, 3))
        for index in range(1500)
    ]
    trades[1301] = trade(1301, 1301 * 20, 100, volume=1e6)
    trades[1400] = trade(1400, 1400 * 20, 100.01, "new")
    trades[1450] = trade(1450, 1450 * 20, 120)
    features = anomalies.candle_features(
        symbol_candles(table(spark, "trades", trades), MINUTE)
    )
    is_held_out = col("window_start") >= lit(at(24_000))
    scores = anomalies.score(
        features.where(is_held_out),
        anomalies.fit_baselines(features.where(~is_held_out)),
    )
    assert rows(scores.where("is_unusual"), "window_start", "top_feature") == [
        (at(25_980), "volume"),
        (at(28_980), "range"),
    ]
    assert rows(scores.where("NOT own_baseline AND score IS NOT NULL"), "currency") == [
        ("new",)
    ]


def test_baseline_shifts_smoothly_from_market_to_symbol_as_history_grows(spark):
    history = [
        ("busy", at(0), 0.0, 0.0, float(index % 10), 0.0) for index in range(20_000)
    ]
    history += [
        (f"{count:02}", at(0), 0.0, 0.0, 1.0, 0.0)
        for count in range(60)
        for _ in range(count)
    ]
    columns = ["currency", "window_start", *anomalies.FEATURES]
    test_df = spark.createDataFrame(
        [(f"{count:02}", at(60), 0.0, 0.0, 9.0, 0.0) for count in range(60)], columns
    )
    scored = anomalies.score(
        test_df, anomalies.fit_baselines(spark.createDataFrame(history, columns))
    )
    score_deltas = np.diff([score for _, score in rows(scored, "currency", "score")])
    assert 0 < score_deltas.min() and score_deltas.max() < 3 * score_deltas.min()


def test_anomaly_rate_is_low_on_held_out_day(spark, sample_dir):
    flags = [
        flag
        for (flag,) in rows(
            models.unusual_candle_scores(spark, sample_dir), "is_unusual"
        )
    ]
    assert 0 < sum(flags) < 0.05 * len(flags)
