"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Documents = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "found",
    "digest",
    "text_id",
    "id",
    "part",
    "pool",
    "spans",
    "score",
    "count",
    "ids",
    "places",
    "n_tokens",
    "n_bytes",
    "n_hit",
    "component_id",
    "contaminated",
    "lang_pred",
    "_salt",
    "a.b",
)


def documents(spark: SparkSession, rows: Documents, **extra_columns: list) -> DataFrame:
    """Build a documents DataFrame with optional extra string columns, plus columns with conflicting names."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **{
            name: pa.array(values, pa.string())
            for name, values in extra_columns.items()
        },
    }
    return spark.createDataFrame(pa.table(columns)).select(
        "*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate text by sampling uniformly from `vocabulary` distinct words of two or more syllables."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta vé ri do pu".split()
    word_ids = (rng.randrange(10, 10 + vocabulary) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def edge_case_documents(first_id: int = 9000) -> Documents:
    """Return rows covering null and duplicate IDs; null, empty, blank, non-Latin and very long text; and duplicate rows."""
    duplicate_text = generate_text(9001, 30)
    null_id_text = generate_text(9002, 30)
    texts = [None, "", " \t\n", "x", "日本語のテキスト 😀 \0 ΟΔΟΣ İ"]
    texts += [generate_text(9003, 30_000), "a" * 70_000, duplicate_text]
    duplicate_id = first_id + len(texts) - 1
    return [
        *enumerate(texts, first_id),
        (duplicate_id, duplicate_text),
        (duplicate_id, generate_text(9004, 30)),
        (None, null_id_text),
        (None, null_id_text),
        (None, duplicate_text),
        (None, None),
    ]


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return a Counter of rows for order-independent comparison, converting lists to tuples."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )
