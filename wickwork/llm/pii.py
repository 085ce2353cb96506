"""PII detection and redaction using strict rules plus candidate spans classified by boosted trees.

High-recall generators propose overlapping spans. The trees score each span from its format and context, the scores
are calibrated on a holdout set, and each PII kind gets the threshold at which that set reaches the target precision.
Texts are processed independently with no shuffle, so null ids and duplicate rows need no special handling.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from wickwork.llm.boosting import BoostedTrees, fit_platt_scaling, sigmoid
from wickwork.llm.pii_spans import (
    PII_KINDS,
    PREFILTER_PATTERN,
    Span,
    find_candidate_spans,
    find_strict_spans,
    features,
)

FINDING_SCHEMA = (
    "kind string, start int, end int, probability double, is_certain boolean"
)
HOLDOUT_INTERVAL = 4
SCORING_BATCH_SIZE = 2_000


@dataclass(frozen=True)
class SpanModel:
    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self.trees.margins(feature_matrix) + self.intercept)


def fit_span_model(
    labelled: DataFrame, max_examples: int = 6_000, precision: float = 0.98
) -> SpanModel:
    """Fit on at most ``max_examples`` sentences with ``text`` and ground-truth ``spans``, holding out a quarter.

    A kind whose holdout candidates never reach ``precision`` is detected by the strict rules only.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (
                    span.kind,
                    features(text, span),
                    span in {Span(**true_span) for true_span in spans or ()},
                    text_hash,
                )
                for text, spans, text_hash in zip(*batch.to_pydict().values())
                for span in find_candidate_spans(text or "")
            ]
            if rows:
                kinds, feature_rows, labels, text_hashes = zip(*rows)
                feature_rows = np.array(feature_rows, float).tolist()
                yield pa.record_batch(
                    {
                        "kind": kinds,
                        "features": feature_rows,
                        "label": labels,
                        "draw": text_hashes,
                    }
                )

    sample = (
        labelled.select("text", "spans", xxhash64("text").alias("draw"))
        .orderBy("draw")
        .limit(max_examples)
    )
    table = sample.mapInArrow(
        extract_features,
        "kind string, features array<double>, label boolean, draw long",
    ).toArrow()
    kinds, labels = table["kind"].to_numpy(), table["label"].to_numpy()
    is_held_out = table["draw"].to_numpy() % HOLDOUT_INTERVAL == 0
    if is_held_out.all() or not is_held_out.any():
        raise ValueError(
            "there are too few labelled candidates to fit and calibrate on"
        )
    feature_matrix = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )

    trees = BoostedTrees.fit(feature_matrix[~is_held_out], labels[~is_held_out])
    margins, kinds, labels = (
        trees.margins(feature_matrix[is_held_out]),
        kinds[is_held_out],
        labels[is_held_out],
    )
    slope, intercept = fit_platt_scaling(margins, labels)
    probs = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _select_threshold(probs[kinds == kind], labels[kinds == kind], precision)
        for kind in PII_KINDS
    }
    return SpanModel(trees, slope, intercept, thresholds)


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``findings`` to ``docs``: an array of ``FINDING_SCHEMA`` structs, ordered by kind and then start.

    Offsets are in code points. Spans matched by the strict rules are always included. Other spans are accepted in
    descending order of probability unless they overlap an accepted span; ties are broken by kind name, start and
    end. A null text has no findings.
    """
    findings_type = ArrayType(StructType.fromDDL(FINDING_SCHEMA))
    arrow_type = to_arrow_type(findings_type)

    @arrow_udf(findings_type)
    def detect_udf(texts: pa.Array) -> pa.Array:
        prefiltered = pc.if_else(
            pc.match_substring_regex(texts, PREFILTER_PATTERN), texts, None
        ).to_pylist()
        return pa.array(
            [
                _detect_in_text(text.decode(errors="replace"), model) if text else []
                for text in prefiltered
            ],
            arrow_type,
        )

    return docs.withColumn("findings", detect_udf(col("text").cast("binary")))


def redact(docs: DataFrame) -> DataFrame:
    """Replace each finding in ``text`` with its kind in brackets, such as ``[EMAIL]``, merging overlapping findings.

    A null text stays null.
    """

    @arrow_udf("string")
    def redact_udf(texts: pa.Array, findings: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_text, texts.to_pylist(), findings.to_pylist()), pa.string()
        )

    return docs.withColumn("text", redact_udf(make_valid_utf8("text"), "findings"))


def _select_threshold(probs: np.ndarray, labels: np.ndarray, precision: float) -> float:
    """Return the lowest threshold of at least 0.5 that achieves ``precision``, or infinity if none does."""
    for threshold in np.r_[0.5, np.sort(probs[probs > 0.5])]:
        if (is_accepted := probs >= threshold).any() and labels[
            is_accepted
        ].mean() >= precision:
            return float(threshold)
    return np.inf


def _detect_in_text(text: str, model: SpanModel) -> list[tuple]:
    findings = [(*span, 1.0, True) for span in find_strict_spans(text)]
    scored = []
    is_covered = np.zeros(len(text), bool)
    for _, start, end, _, _ in findings:
        is_covered[start:end] = True
    candidates = (
        span
        for span in find_candidate_spans(text)
        if not is_covered[span.start : span.end].any()
    )
    for spans in batched(candidates, SCORING_BATCH_SIZE):
        probs = model.probabilities(
            np.array([features(text, span) for span in spans], float)
        ).tolist()
        scored += [
            (-prob, span)
            for prob, span in zip(probs, spans)
            if prob >= model.thresholds[span.kind]
        ]
    for neg_prob, span in sorted(scored):
        if not is_covered[span.start : span.end].any():
            is_covered[span.start : span.end] = True
            findings.append((*span, -neg_prob, False))
    return sorted(
        findings, key=lambda finding: (PII_KINDS.index(finding[0]), finding[1])
    )


def _redact_text(text: str | None, findings: list[dict]) -> str | None:
    parts, cursor = [], 0
    for finding in sorted(findings, key=lambda finding: finding["start"]):
        if finding["start"] >= cursor:
            parts += [text[cursor : finding["start"]], f"[{finding['kind'].upper()}]"]
        cursor = max(cursor, finding["end"])
    return text and "".join(parts) + text[cursor:]
