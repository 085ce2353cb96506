"""Fill-in-the-middle examples (Bavarian et al., 2022): split a text in three and move the middle part to the end.

No shuffle is needed. Python only locates the two split points of each text (see ``swar``); Spark generates the
random draws and builds the output.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    conv,
    greatest,
    lit,
    octet_length,
    sha2,
    substr,
    substring,
    substring_index,
    when,
)

from wickwork.llm import swar
from wickwork.llm.batches import flatten_text_bytes
from wickwork.llm.markers import validate_markers
from wickwork.llm.rows import unpack_row, row_struct

SPLIT_COLUMNS = (
    "n_units",
    "prefix_bytes",
    "middle_bytes",
    "prefix_chars",
    "middle_chars",
)
HEX_DIGITS_PER_DRAW = 8


@dataclass(frozen=True)
class InfillingConfig:
    """Fill-in-the-middle settings.

    ``percent`` of the texts are split at unit boundaries, and ``suffix_first_percent`` of those start with the suffix.
    A ``unit`` is a ``line`` including its line feed, a ``word`` including trailing whitespace, or a ``character``.
    """

    unit: str = "line"
    percent: int = 100
    suffix_first_percent: int = 50
    seed: int = 7
    prefix_marker: str = "<P>"
    suffix_marker: str = "<S>"
    middle_marker: str = "<M>"

    def __post_init__(self):
        if self.unit not in swar.UNIT_ENDS:
            raise ValueError(f"unit must be one of {list(swar.UNIT_ENDS)}")
        validate_markers(self.markers)

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.prefix_marker, self.suffix_marker, self.middle_marker


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Add ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and the rearranged text as ``output`` to ``docs``.

    The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``. Each part follows
    its marker and may be empty: both split points are sampled uniformly from the n + 1 unit boundaries and can
    coincide. All draws derive from the SHA-256 of the seed and ``doc_id``, so results are deterministic across
    reruns and duplicate rows.

    A plain output is the unchanged text, with null lengths. A row is always plain if its text is null or empty, if
    its text contains a marker and so could not be restored, or if its ``doc_id`` is null. Texts are never truncated.
    """
    text = coalesce(col("row.text").cast("string"), lit(""))
    seeded_hash = sha2(
        concat(lit(f"{config.seed}:"), col("doc_id").cast("string")), 256
    )
    df = docs.select(row_struct(), seeded_hash.alias("draws"))
    df = df.withColumn(
        "cuts",
        _make_split_udf(config.unit)(
            text.cast("binary"), _random_draw(0), _random_draw(1)
        ),
    )

    is_plain = (
        col("draws").isNull() | (text == "") | (_random_draw(2) % 100 >= config.percent)
    )
    is_plain |= greatest(*map(text.contains, config.markers))
    form = (
        when(is_plain, "plain")
        .when(_random_draw(3) % 100 < config.suffix_first_percent, "spm")
        .otherwise("psm")
    )

    prefix_len = col("cuts.prefix_bytes")
    middle_len = col("cuts.middle_bytes")
    spans = (
        (lit(0), prefix_len),
        (prefix_len + middle_len, octet_length(text) - prefix_len - middle_len),
        (prefix_len, middle_len),
    )
    prefix, suffix, middle = (
        concat(lit(marker), substr(text.cast("binary"), start + 1, size).cast("string"))
        for marker, (start, size) in zip(config.markers, spans)
    )
    is_split = col("form") != "plain"
    is_psm = col("form") == "psm"
    output = when(is_psm, concat(prefix, suffix, middle)).when(
        is_split, concat(suffix, prefix, middle)
    )
    return unpack_row(
        df.withColumn("form", form),
        n_units=col("cuts.n_units"),
        form=col("form"),
        prefix_chars=when(is_split, col("cuts.prefix_chars")),
        middle_chars=when(is_split, col("cuts.middle_chars")),
        output=output.otherwise(text),
    )


def restore_text(
    output: Column, form: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Reconstruct the original text from the ``output`` and ``form`` produced by ``fill_in_middle``."""

    def text_after(marker: str) -> Column:
        return substring_index(output, marker, -1)

    def text_between(marker: str, next_marker: str) -> Column:
        return substring_index(text_after(marker), next_marker, 1)

    prefix, suffix, middle = config.markers
    from_psm = concat(
        text_between(prefix, suffix), text_after(middle), text_between(suffix, middle)
    )
    from_spm = concat(
        text_between(prefix, middle), text_after(middle), text_between(suffix, prefix)
    )
    return when(form == "psm", from_psm).when(form == "spm", from_spm).otherwise(output)


def _random_draw(index: int) -> Column:
    return conv(
        substring("draws", index * HEX_DIGITS_PER_DRAW + 1, HEX_DIGITS_PER_DRAW), 16, 10
    ).cast("long")


def _make_split_udf(unit: str):
    @arrow_udf(", ".join(f"{name} long" for name in SPLIT_COLUMNS))
    def compute_splits(
        texts: pa.Array, first_draws: pa.Array, second_draws: pa.Array
    ) -> pa.Array:
        draws = np.array(
            [column.fill_null(0).to_numpy() for column in (first_draws, second_draws)]
        )
        return pa.StructArray.from_arrays(
            find_split_points(*flatten_text_bytes(texts), draws, unit), SPLIT_COLUMNS
        )

    return compute_splits


def find_split_points(
    data: np.ndarray, bounds: np.ndarray, draws: np.ndarray, unit: str
) -> list[np.ndarray]:
    """Compute the ``SPLIT_COLUMNS`` of the texts delimited by ``bounds``, given two rows of random ``draws``."""
    words, starts = swar.as_words(data), bounds[:-1]
    units, characters = (
        swar.TextUnits(words, bounds, ends)
        for ends in (swar.UNIT_ENDS[unit], swar.character_ends)
    )
    unit_offsets = units.rank(bounds)
    unit_counts = np.diff(unit_offsets)
    byte_offsets = np.vstack(
        [
            starts,
            units.select(
                unit_offsets[:-1] + np.sort(draws % (unit_counts + 1), axis=0)
            ),
        ]
    )
    return [
        unit_counts,
        *np.diff(byte_offsets, axis=0),
        *np.diff(characters.rank(byte_offsets), axis=0),
    ]
