"""Model-fitting jobs. Predictive models are trained on the days before ``test_day`` and evaluated on that day."""

from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wickwork.functions.times import HOUR, MINUTE, utc_date
from wickwork.models import (
    anomalies,
    clusters,
    comovement,
    factor,
    forecasts,
    volatility,
)
from wickwork.operators.candles import symbol_candles
from wickwork.operators.returns import log_returns
from wickwork.session import materialize
from wickwork.sinks.console import print_report
from wickwork.sinks.tables import replace_table
from wickwork.sources.tables import read_table
from wickwork.workspace import Workspace

TEST_DAY = date(2024, 3, 1)


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into connected components, linking those whose hourly returns are correlated."""
    return comovement.comovement_groups(log_returns(_trades(spark, data_dir)))


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the common market factor from hourly returns and compute each symbol's loading on it."""
    return factor.factor_loadings(log_returns(_trades(spark, data_dir)))


def volatility_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model to each symbol's one-minute returns and forecast the next period's variance."""
    return volatility.fit_garch(log_returns(_trades(spark, data_dir), MINUTE))


def next_hour_range_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_day: date = TEST_DAY,
) -> DataFrame:
    """Forecast each symbol's next hourly price range. Writes the model to ``model`` and its error to ``report``."""
    workspace = Workspace.open(spark, out_dir, "range-forecast")
    train_df, test_df = _train_test_split(
        forecasts.range_examples(symbol_candles(_trades(spark, data_dir), HOUR)),
        test_day,
    )
    forecasts.train_range_model(train_df).write().overwrite().save(
        workspace.path("model")
    )
    predictions = forecasts.predict_range(
        test_df, LinearRegressionModel.load(workspace.path("model"))
    )
    print_report(
        replace_table(
            forecasts.evaluate_range_predictions(predictions, train_df),
            workspace.path("report"),
        )
    )
    return predictions


def next_candle_direction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_day: date = TEST_DAY,
) -> DataFrame:
    """Predict each symbol's probability of a higher next-minute close. Writes ``model`` and a loss ``report``."""
    workspace = Workspace.open(spark, out_dir, "direction-forecast")
    train_df, test_df = _train_test_split(
        forecasts.direction_examples(symbol_candles(_trades(spark, data_dir), MINUTE)),
        test_day,
    )
    forecasts.train_direction_model(train_df).write().overwrite().save(
        workspace.path("model")
    )
    predictions = forecasts.predict_direction(
        test_df, LogisticRegressionModel.load(workspace.path("model"))
    )
    print_report(
        replace_table(
            forecasts.evaluate_direction_predictions(predictions, train_df),
            workspace.path("report"),
        )
    )
    return predictions


def symbol_activity_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster symbols by trading hours to separate session-based markets from 24/7 ones. Writes ``centres``."""
    activity_shares = materialize(
        clusters.activity_shares(_trades(spark, data_dir)), "activity-shares"
    )
    centroids = replace_table(
        clusters.fit_centroids(activity_shares),
        Workspace.open(spark, out_dir, "clusters").path("centres"),
    )
    return clusters.assign(activity_shares, centroids)


def unusual_candle_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_day: date = TEST_DAY,
) -> DataFrame:
    """Score one-minute candles from ``test_day`` onward for anomalies. Fits and writes per-symbol ``baselines``."""
    candles = symbol_candles(_trades(spark, data_dir), MINUTE)
    features = materialize(anomalies.candle_features(candles), "candle-features")
    in_scoring_period = utc_date("window_start") >= lit(test_day)
    workspace = Workspace.open(spark, out_dir, "unusual-candles")
    baselines = replace_table(
        anomalies.fit_baselines(features.filter(~in_scoring_period)),
        workspace.path("baselines"),
    )
    return anomalies.score(features.filter(in_scoring_period), baselines)


def _train_test_split(
    examples: DataFrame, test_day: date
) -> tuple[DataFrame, DataFrame]:
    examples = materialize(examples, "examples")
    window_date = utc_date("window_start")
    return examples.filter(window_date < lit(test_day)), examples.filter(
        window_date == lit(test_day)
    )


def _trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trades")
