"""Generate labelled sentences with synthetic PII and hard negatives, for training when no hand-labelled text exists."""

import random
import string
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, substring, xxhash64

from wickwork.llm.pii_spans import (
    NEGATIVE_KEYWORDS,
    CONTEXT_KEYWORDS,
    PREFILTER_PATTERN,
    Span,
    iban_remainder,
    passes_luhn,
)

# Layout placeholders: # is a digit, N a digit from 1 to 8, x a hex digit, A an uppercase letter or digit,
# a any letter or digit, and w a word. These layouts are recognizable as PII without context:
PLAIN_LAYOUTS = {
    "email": (
        "w.w [at] w [dot] com",
        "w(at)w.org",
        "w at w dot net",
        "w## @ w.de",
        "wé@w.fr",
        "w.##@w.w.com",
    ),
    "ip": (
        "1##.N#.#.1##",
        "N#.1##.N#.N",
        "2xxx:xxx:xxxx:x:xx:xxxx:xxx:xxxx",
        "2xxx:xxx::xxx:xxxx",
    ),
    "card": (
        "#" * 16,
        "#### #### #### ####",
        "####-####-####-####",
        "3### ###### #####",
        "3" + "#" * 14,
    ),
    "phone": (
        *("(N##) ###-####", "N##-###-####", "N##.###.####"),
        *("+N (###) ###-####", "+N# ## #### ####", "0N ## ## ## ##"),
        *(
            "0N### ######",
            "0N# #### ####",
            "0N## ### ####",
            "(0N#) ### ####",
            "0N## #######",
        ),
    ),
    "ssn": ("1##-N#-N###", "4##-N#-###N"),
    "iban": (
        "DE00" + "#" * 18,
        "FR00 #### #### #### #### #### ###",
        "GB00 AAAA #### #### #### ##",
    ),
    "secret": ("AKIA#" + "A" * 15, "ghp_#" + "a" * 35, "sk-#" + "a" * 31),
}
# These layouts count as PII only when preceded by a context keyword.
CUED_LAYOUTS = {
    "card": ("#" * 16, "#### #### #### ####"),
    "phone": ("N#########", "N##-####", "N## ### ###"),
    "ssn": ("N########", "N## ## ####"),
    "secret": ("#" + "x" * 39, "#" + "x" * 31, "#" + "a" * 23, "#" + "a" * 43),
}
LOOK_ALIKES = (
    *("#" * num_digits for num_digits in (7, 8, 9, 10, 12, 13, 16, 16, 16)),
    *(
        "20##-0N-1#",
        "1#.0N.19##",
        "20##-0N-2# 1#:N#:0#",
        "19##-20##",
        "N ### ### ###",
        "N##.###.###",
        "N#.######",
    ),
    *(
        "978-#-###-#####-#",
        "N.#.N#.#.N",
        "9##.N#.3##.N",
        "N# N# N# N# N#",
        "N### N### N###",
        "#### #### #### ####",
    ),
    *(
        "#" + "x" * 39,
        "#" + "x" * 63,
        "xxxxxxx#-xxxx-4xxx-xxxx-xxxxxxxxxxxx",
        "w-w-w-w-20##",
        "w/w/w_w##/w",
    ),
    *("w at w.w", "w at w dot w", "w@N.#.#", "AB## AAAA AAAA AAAA"),
    *(
        "0N.00-1N.30",
        "0N.15-1N.45 1N.00",
        "1N.30-2#.00",
        "0N.0N.20##",
        "0N-1#-19##",
        "0.########",
        "N##.## N##.##",
    ),
)
FILLERS = (
    "the",
    "of",
    "and",
    "it",
    "was",
    "der",
    "und",
    "les",
    "que",
    "para",
    "river",
    "window",
    "morning",
    "|",
)
ALPHABETS = {
    "#": string.digits,
    "N": "12345678",
    "x": "0123456789abcdef",
    "A": string.ascii_uppercase + string.digits,
    "a": string.ascii_letters + string.digits,
    "w": ("mira", "tollan", "harbor", "quell", "northfield", "osk", "vendra", "lake"),
}
LITERALS = ("AKIA", "AB", " at ", "[at]", "(at)")


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6_000, seed: int = 0, prose: Sequence[str] = ()
) -> DataFrame:
    """Generate ``count`` rows of ``text`` with labelled ``spans``, deterministically for a given ``seed``.

    Values are embedded in word sequences from ``prose``, e.g. the result of ``sample_pii_free_words`` on the target corpus.
    """

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
        )
        for batch in batches:
            texts, spans = zip(
                *(
                    generate_sentence(random.Random(f"{seed}:{row_id}"), prose)
                    for row_id in batch["id"].to_pylist()
                )
            )
            yield pa.record_batch(
                {"text": pa.array(texts), "spans": pa.array(spans, pa.list_(span_type))}
            )

    schema = "text string, spans array<struct<kind:string,start:int,end:int>>"
    return spark.range(count, numPartitions=2).mapInArrow(generate_batches, schema)


def sample_pii_free_words(
    docs: DataFrame, max_passages: int = 500, passage_chars: int = 300
) -> list[str]:
    """Return filler words for training from at most ``max_passages`` random passages that contain no PII candidates."""
    # Downsample first; otherwise every task would send its own top passages to the driver.
    sampled_docs = docs.filter(
        xxhash64("doc_id") % (docs.count() // max_passages + 1) == 0
    )
    passages = sampled_docs.select(
        make_valid_utf8(substring("text", 1, passage_chars)).alias("passage")
    ).distinct()
    sample = (
        passages.filter(~col("passage").rlike(PREFILTER_PATTERN))
        .orderBy(xxhash64("passage"))
        .limit(max_passages)
    )
    return [word for row in sample.collect() for word in row.passage.split()]


def generate_sentence(
    rng: random.Random, prose: Sequence[str] = ()
) -> tuple[str, list[Span]]:
    """Generate a sentence of filler words and one or two possibly adjacent values, and return it with its PII spans."""

    def sample_words(count: int) -> str:
        if not prose:
            return " ".join(rng.choices(FILLERS, k=count))
        start = rng.randrange(len(prose))
        return " ".join(prose[start : start + count])

    text, spans = "", []
    for value_index in range(rng.choice((1, 1, 2))):
        if value_index == 0 or rng.random() < 0.7:
            text += sample_words(rng.randint(8 * value_index, 9)) + " "
        kind, keyword, value = _generate_value(rng)
        opening, closing = rng.choice(
            ((" ", ""), (": ", ""), (' = "', '"'), ("=", ""), (" is ", ""))
        )
        text += rng.choice((keyword, keyword.upper())) + opening if keyword else ""
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += (
            value
            + (closing if keyword else "")
            + rng.choice((" ", " ", ". ", ", ", "\n", "!! "))
        )
    return text + rng.choice(FILLERS), spans


def _generate_value(rng: random.Random) -> tuple[str | None, str, str]:
    """Return a random PII kind (``None`` for a hard negative), a context keyword (possibly empty) and a value."""
    draw = rng.random()
    if draw < 0.45:
        value = _fill_pattern(rng.choice(LOOK_ALIKES), rng)
        while (
            len(digits := value.replace(" ", "")) == 16
            and digits.isdigit()
            and passes_luhn(digits)
        ):
            value = value[:-1] + rng.choice(string.digits)
        return None, rng.choice(("", rng.choice(NEGATIVE_KEYWORDS))), value
    needs_keyword = draw < 0.65
    kind, layouts = rng.choice(
        list((CUED_LAYOUTS if needs_keyword else PLAIN_LAYOUTS).items())
    )
    value = _fill_pattern(rng.choice(layouts), rng)
    while (
        kind == "card"
        and not needs_keyword
        and not passes_luhn("".join(filter(str.isdigit, value)))
    ):
        value = value[:-1] + rng.choice(string.digits)
    if kind == "iban":
        value = (
            f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
        )
    return (
        kind,
        (
            rng.choice(CONTEXT_KEYWORDS[kind])
            if needs_keyword or rng.random() < 0.4
            else ""
        ),
        value,
    )


def _fill_pattern(layout: str, rng: random.Random) -> str:
    for literal in LITERALS:
        if literal in layout:
            return literal.join(
                _fill_pattern(part, rng) for part in layout.split(literal)
            )
    return "".join(rng.choice(ALPHABETS.get(char, char)) for char in layout)
