"""Next-candle forecasting models, trained across all symbols with Spark ML.

A candle is used as an example if its symbol also has a candle in the immediately preceding window.
Features are computed from earlier candles only.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    get,
    greatest,
    lag,
    least,
    lit,
    ln,
    percentile_approx,
    shiftright,
    signum,
    size,
    sort_array,
    try_divide,
    when,
)

from wickwork.functions.times import utc_hour_of_day
from wickwork.operators.indicators import symbol_window

# Ranges are modelled as ln(range + RANGE_OFFSET): they span orders of magnitude and may be 0.
RANGE_OFFSET = 1e-3
RANGE_DECIMALS = 9
IRLS_ITERATIONS = 2
MIN_RESIDUAL = 0.1

DIRECTION_REG_PARAM = 0.05
MIN_PROBABILITY = 1e-3


class NoTrainingDataError(ValueError):
    """Raised when the training period has no examples."""


def range_examples(candles: DataFrame) -> DataFrame:
    """Build hourly ``actual_range`` examples with lagged, rolling and same-hour range and activity features."""
    labeled = candles.withColumn("actual_range", ln(col("max") / col("min")))
    labeled = labeled.withColumns(
        {"label": ln(col("actual_range") + RANGE_OFFSET), "activity": ln("trades")}
    )
    same_hour_window = Window.partitionBy(
        "currency", utc_hour_of_day("window_start")
    ).orderBy("window_start")
    features = []
    for name in ("label", "activity"):
        long_median = _rolling_median(48, name, symbol_window())
        same_hour_median = coalesce(
            _rolling_median(7, name, same_hour_window), long_median
        )
        features += [
            lag(name).over(symbol_window()),
            _rolling_median(5, name, symbol_window()),
            long_median,
            same_hour_median,
        ]
    return _build_examples(labeled, features, "actual_range", "label")


def train_range_model(examples: DataFrame) -> LinearRegressionModel:
    """Fit a median (least absolute deviations) regression using iteratively reweighted least squares."""
    training = _prepare_training_data(examples)
    regression = LinearRegression(weightCol="weight", regParam=1e-4, solver="normal")
    model = regression.fit(training.withColumn("weight", lit(1.0)))
    for _ in range(IRLS_ITERATIONS):
        residual = greatest(F.abs(col("label") - col("prediction")), lit(MIN_RESIDUAL))
        model = regression.fit(
            model.transform(training)
            .withColumn("weight", 1 / residual)
            .drop("prediction")
        )
    return model


def predict_range(examples: DataFrame, model: LinearRegressionModel) -> DataFrame:
    # Round for reproducibility: the last digits of a fit depend on task completion order.
    predicted = F.round(
        greatest(exp("prediction") - RANGE_OFFSET, lit(0.0)), RANGE_DECIMALS
    )
    return model.transform(_with_feature_vector(examples)).select(
        "currency",
        col("window_start").alias("hour_start"),
        "actual_range",
        predicted.alias("predicted_range"),
    )


def evaluate_range_predictions(
    predictions: DataFrame, training: DataFrame
) -> DataFrame:
    """Compute the median absolute error of the model and of a baseline that always predicts the training median."""
    training_median = training.select(percentile_approx("actual_range", 0.5)).scalar()
    errors = predictions.select(
        F.abs(col("actual_range") - col("predicted_range")).alias("model"),
        F.abs(col("actual_range") - training_median).alias("baseline"),
    )
    medians = (
        percentile_approx(name, 0.5).alias(f"{name}_error") for name in errors.columns
    )
    return errors.agg(count("*").alias("examples"), *medians)


def direction_examples(candles: DataFrame) -> DataFrame:
    """Build ``went_up`` examples from recent price directions and the previous close's location within its range."""
    direction = signum(col("close") - lag("close").over(symbol_window()))
    close_location = try_divide(
        2 * col("close") - col("max") - col("min"), col("max") - col("min")
    )
    labeled = candles.withColumns(
        {"move": direction, "place": close_location, "went_up": direction > 0}
    )
    lookback_window = symbol_window().rowsBetween(-30, -1)
    features = [
        lag("move").over(symbol_window()),
        lag("move", 2).over(symbol_window()),
        lag("place").over(symbol_window()),
        avg("move").over(lookback_window),
        avg(1 - F.abs("move")).over(lookback_window),
    ]
    imputed = [coalesce(feature, lit(0.0)) for feature in features]
    return _build_examples(
        labeled.withColumn("label", col("went_up").cast("double")),
        imputed,
        "went_up",
        "label",
    )


def train_direction_model(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression, strongly regularized because prices are close to a random walk."""
    return LogisticRegression(
        regParam=DIRECTION_REG_PARAM, tol=1e-5, family="binomial"
    ).fit(_prepare_training_data(examples))


def predict_direction(examples: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    p_up = _clip_probability(vector_to_array("probability")[1])
    return model.transform(_with_feature_vector(examples)).select(
        "currency", "window_start", "went_up", p_up.alias("p_up")
    )


def evaluate_direction_predictions(
    predictions: DataFrame, training: DataFrame
) -> DataFrame:
    """Compute the mean log loss of the model and of a baseline that always predicts the training base rate."""
    base_rate = _clip_probability(training.select(avg("label")).scalar())

    def log_loss(p_up: Column) -> Column:
        return -ln(when(col("went_up"), p_up).otherwise(1 - p_up))

    losses = predictions.select(
        log_loss(col("p_up")).alias("model"), log_loss(base_rate).alias("baseline")
    )
    means = (avg(name).alias(f"{name}_log_loss") for name in losses.columns)
    return losses.agg(count("*").alias("examples"), *means)


def _rolling_median(lookback: int, column: str, window: WindowSpec) -> Column:
    """Return the lower median of the previous ``lookback`` rows.

    A median is used instead of a mean because one bad print can inflate an hour's range a hundredfold.
    """
    values = sort_array(collect_list(column).over(window.rowsBetween(-lookback, -1)))
    return get(values, shiftright(size(values) - 1, 1))


def _build_examples(
    candles: DataFrame, features: list[Column], *targets: str
) -> DataFrame:
    is_consecutive = lag("window_end").over(symbol_window()) == col("window_start")
    candidates = candles.withColumns(
        {"inputs": array(*features), "is_example": is_consecutive}
    )
    return candidates.filter("is_example").select(
        "currency", "window_start", *targets, "inputs"
    )


def _with_feature_vector(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector("inputs"))


def _prepare_training_data(examples: DataFrame) -> DataFrame:
    if examples.isEmpty():
        raise NoTrainingDataError("there are no examples to learn from")
    return _with_feature_vector(examples.select("label", "inputs"))


def _clip_probability(probability: Column) -> Column:
    return least(greatest(probability, lit(MIN_PROBABILITY)), lit(1 - MIN_PROBABILITY))
