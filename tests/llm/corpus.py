"""Helpers for building small synthetic corpora for the text operator tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = "ba de ki lo mu na pe ri so tu va we xi yo zu".split()
FUNCTION_WORDS = "the of and to in a is it".split()


def words(seed: object, count: int, syllables: Sequence[str] = SYLLABLES) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def generate_prose(
    seed: object, count: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate capitalised sentences with function words and full stops, a few per line."""
    rng = random.Random(f"prose {seed}")
    tokens = [
        rng.choice(FUNCTION_WORDS) if rng.random() < 0.3 else word
        for word in words(seed, count, syllables)
    ]
    sentences = [
        " ".join(tokens[start : start + 11]).capitalize() + "."
        for start in range(0, count, 11)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from rows of ID and text, optionally followed by language and source."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(*row, None if row[1] is None else len(row[1])) for row in padded_rows],
    ).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, names operators use internally, and names that need quoting."""
    default_names = (
        "key",
        "row",
        "lot",
        "block",
        "count",
        "a",
        "b",
        "_key_hash",
        "dotted.name",
        "with space",
    )
    return df.withColumns({name: lit("extra") for name in (*default_names, *names)})


def read_table_rows(data_dir: Path, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(data_dir / f"{table_name}.parquet", columns=list(columns))
    return list(zip(*(table[column].to_pylist() for column in columns)))
