"""Console previews for monitoring a job."""

from pyspark.sql import DataFrame

PREVIEW_ROWS = 20


def print_batch(df: DataFrame, batch_id: int, limit: int = PREVIEW_ROWS) -> None:
    """Print the first rows of a micro-batch without truncating values."""
    print(f"Batch {batch_id}")
    df.show(limit, truncate=False)


def print_report(report: DataFrame) -> None:
    """Print a single-row report vertically, one metric per line."""
    report.show(1, truncate=False, vertical=True)
