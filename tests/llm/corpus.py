"""Small test corpora and pure-Python reference implementations of the operators. All texts are synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row",
    "version",
    "place",
    "digest",
    "lines",
    "removed",
    "spans",
    "size",
    "kept",
    "shard",
    "rank",
    "found",
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words, words_per_line=None):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]
    step = words_per_line or n_words
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, n_words, step)
    )


def documents(spark, texts, lang="en", source="web"):
    """Create a documents DataFrame from ``(doc_id, text)`` pairs, with extra columns to test name collisions."""
    rows = [
        (doc_id, text, lang, source, None if text is None else len(text))
        for doc_id, text in texts
    ]
    return with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))


def with_conflicting_columns(df):
    return df.withColumns({name: lit("theirs") for name in CONFLICTING_COLUMNS})


def read_sample_rows(sample_dir, table_name="documents"):
    return pq.read_table(f"{sample_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_by_doc_id(df):
    return {row["doc_id"]: row for row in collect_rows(df)}


def shingles(text, width):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def reference_components(texts, width):
    """Map each document to the smallest id in its connected component, linking all pairs with Jaccard >= 0.8."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts}
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for id_a, set_a in shingle_sets.items():
        for id_b, set_b in shingle_sets.items():
            if (
                id_a < id_b
                and set_a
                and 5 * min(len(set_a), len(set_b)) >= 4 * max(len(set_a), len(set_b))
            ):
                n_shared = len(set_a & set_b)
                if 100 * n_shared >= 80 * (len(set_a) + len(set_b) - n_shared):
                    low, high = sorted((component_ids[id_a], component_ids[id_b]))
                    component_ids = {
                        doc_id: low if root == high else root
                        for doc_id, root in component_ids.items()
                    }
    return component_ids


def reference_duplicate_mask(texts, window_size):
    """Return a byte mask per document id, marking bytes covered by a window that already occurred earlier."""
    seen, masks = set(), {}
    for doc_id, text in sorted(dict(texts).items()):
        data = (text or "").encode()
        masks[doc_id] = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if (window := data[start : start + window_size]) in seen:
                masks[doc_id][start : start + window_size] = b"\1" * window_size
            seen.add(window)
    return masks
