"""The common market factor, estimated as the leading singular vector of the returns matrix."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exists, explode, lit, pandas_udf, size

from wickwork.operators.returns import return_series
from wickwork.session import materialize

MIN_HOURS = 5

BLOCK_SIZE = 16
MAX_BASIS_SIZE = 128
MAX_PASSES = 1_000
TOLERANCE = 1e-11


def factor_loadings(returns: DataFrame, min_hours: int = MIN_HOURS) -> DataFrame:
    """Compute each symbol's loading on the common factor, and the share of total variation that the factor explains.

    The returns matrix has a unit-norm row per symbol and a column per hour, with 0 for missing returns. It stays
    sparse and distributed, and is only ever multiplied by a few vectors with one entry per hour.
    """
    has_nonzero_return = exists("log_return", lambda value: value != 0)
    series = materialize(
        return_series(returns).where((size("at") >= min_hours) & has_nonzero_return),
        "return-series",
    )
    hours = np.sort(
        [row[0] for row in series.select(explode("at")).distinct().collect()]
    )
    symbols = series.withColumn("hours", size("at").cast("bigint"))
    if not len(hours):
        return symbols.select(
            "currency",
            "hours",
            lit(0.0).alias("loading"),
            lit(0.0).alias("explained_share"),
        )

    eigenvalue, eigenvector = _leading_eigenpair(
        lambda block: _gram_multiply(series, hours, block), len(hours)
    )
    weights = eigenvector / np.sqrt(eigenvalue)

    @pandas_udf("double")
    def compute_loadings(timestamps: pd.Series, log_returns: pd.Series) -> pd.Series:
        return pd.Series(
            [
                row @ weights[col_idx]
                for col_idx, row in _normalized_rows(hours, timestamps, log_returns)
            ],
            dtype=float,
        )

    symbols = symbols.select(
        "currency", "hours", compute_loadings("at", "log_return").alias("loading")
    )
    loading_sum, num_symbols = symbols.agg(F.sum("loading"), count("*")).first()
    sign = 1 if loading_sum >= 0 else -1
    explained_share = eigenvalue / num_symbols
    return symbols.withColumns(
        {"loading": sign * col("loading"), "explained_share": lit(explained_share)}
    )


def _leading_eigenpair(
    multiply: Callable[[np.ndarray], np.ndarray], dimension: int
) -> tuple[float, np.ndarray]:
    """Find the leading eigenpair of a symmetric matrix using matrix-free block Krylov iteration.

    Each pass extends the basis with the residuals of the leading Ritz vectors. When the basis is full, the
    iteration restarts from the leading half of the Ritz vectors.
    """
    basis = products = np.zeros((dimension, 0))
    block = np.random.default_rng(0).standard_normal((dimension, BLOCK_SIZE))
    for _ in range(MAX_PASSES):
        block = block[:, : dimension - basis.shape[1]]
        # Orthogonalize twice, because rounding error dominates the first pass when residuals are near zero.
        for _ in range(2):
            block = np.linalg.qr(block - basis @ (basis.T @ block))[0]
        basis = np.c_[basis, block]
        products = np.c_[products, multiply(block)]
        eigvals, eigvecs = np.linalg.eigh(basis.T @ products)
        eigvals, eigvecs = eigvals[::-1], eigvecs[:, ::-1]
        block = (
            products @ eigvecs[:, :BLOCK_SIZE]
            - basis @ eigvecs[:, :BLOCK_SIZE] * eigvals[:BLOCK_SIZE]
        )
        if np.linalg.norm(block[:, 0]) <= TOLERANCE * eigvals[0]:
            return float(eigvals[0]), basis @ eigvecs[:, 0]
        if basis.shape[1] + BLOCK_SIZE > MAX_BASIS_SIZE:
            basis = basis @ eigvecs[:, : MAX_BASIS_SIZE // 2]
            products = products @ eigvecs[:, : MAX_BASIS_SIZE // 2]
    raise ArithmeticError(f"the leading factor did not settle in {MAX_PASSES} passes")


def _gram_multiply(
    series: DataFrame, hours: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ block`` in one pass over the rows of the normalized returns matrix ``A``."""
    broadcast_block = series.sparkSession.sparkContext.broadcast(block)
    columns = [f"v{n}" for n in range(block.shape[1])]

    def multiply_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        product = np.zeros_like(broadcast_block.value)
        for batch in batches:
            for col_idx, row in _normalized_rows(
                hours, batch["at"], batch["log_return"]
            ):
                product[col_idx] += np.outer(row, row @ broadcast_block.value[col_idx])
        yield pd.DataFrame(product, columns=columns).assign(hour=np.arange(len(hours)))

    partial_products = series.mapInPandas(
        multiply_partition,
        ", ".join([*(f"{name} double" for name in columns), "hour bigint"]),
    )
    summed = np.array(sorted(partial_products.groupBy("hour").sum(*columns).collect()))
    broadcast_block.unpersist()
    return summed[:, 1:]


def _normalized_rows(
    hours: np.ndarray, timestamps: pd.Series, log_returns: pd.Series
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for times, returns in zip(timestamps, log_returns):
        yield np.searchsorted(hours, times), returns / np.linalg.norm(returns)
