"""Small test corpora. All texts, names, addresses and numbers in them are synthetic."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu".split()
VOCABULARY = ["".join(Random(n).choices(_SYLLABLES, k=1 + n % 4)) for n in range(600)]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "!!! ???",
    "\0 nul \x1c\x1f controls \x7f",
    "no\xa0break line\x85next​zero﻿mark",
    "ΟΔΟΣ İstanbul STRASSE Straße ǅ é ﬁn",
    "漢字かな交じり文 😀👩‍👩‍👧 ١٢٣",
    "x" * 70_000,
]


def prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    rng = Random(seed)
    words = rng.choices(VOCABULARY, [1 / rank for rank in range(5, 605)], k=n_words)
    sentences = (" ".join(words[start : start + 9]) for start in range(0, n_words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of documents with ids starting at 0, spread across three sources."""
    rows = [
        (n, text, "en", f"s{n % 3}", text and len(text) or 0)
        for n, text in enumerate(texts)
    ]
    return make_df(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' own columns or need quoting."""
    names = """
        score predicted label weight order features key size slot source_size target first member
        fingerprint component count detections licenses n_words token_ids n_tokens decoded entity
        kind start end surrogate shard block rank payload sha256 _scan_0 _finds_0 _ROW_0 _member_0
        _slot_0 a.b
    """.split()
    return df.withColumns(
        dict.fromkeys(names, F.lit("own")) | {"tags": F.expr("map(1, 2)")}
    )


def write_corpus(folder: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


def run_corpus_sql(folder: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the Parquet tables in `folder` and return its rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.execute(sql).fetchall()
