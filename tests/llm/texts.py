"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from eventpulse.llm import corpus

_ARROW_TYPES = {"bigint": pa.int64(), "string": pa.string()}
_SCHEMAS = {
    "documents": corpus.DOCUMENTS_SCHEMA,
    "benchmark": corpus.BENCHMARK_SCHEMA,
    "pages": corpus.PAGES_SCHEMA,
}

_LANGUAGES = {
    "en": (
        "the the the of of and to a in is".split(),
        "th er on an re he ing st ly wh".split(),
    ),
    "de": (
        "der der der die die und den von zu das".split(),
        "sch ung ei ch ü ß ge ä tz".split(),
    ),
    "ru": (
        "и и и в в не на что он как".split(),
        "ст но то ен ов ни ра во ко ый".split(),
    ),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "two Words",
    "ÉCOLE école İstanbul STRASSE straße",
    "no break spaces\x1cor\x85these \x00 nul",
    "汉字没有空格 😀😀 é ́",
    "<|endoftext|> it's 'quoted' ... 1234",
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row place tie shard slot first document spans item_ids ranges clean_text N_WORDS n_hit "
    "fingerprint members labels score kept characters piece length offset content payload holder "
    "a.b"
).split()


def prose(num_words: int, seed: int, lang: str = "en") -> str:
    """Generate sentences of stop words and random pseudo-words, determined by the seed."""
    rng, (stop_words, syllables) = random.Random(seed), _LANGUAGES[lang]
    words = [
        (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=4))
        )
        for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Build an Arrow table, filling missing trailing columns with nulls."""
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str = corpus.DOCUMENTS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(table(rows, schema)).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def write_corpus(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write every corpus table as Parquet. Omitted tables are written empty."""
    for name, schema in _SCHEMAS.items():
        pq.write_table(table(tables.get(name, ()), schema), folder / f"{name}.parquet")
    return str(folder)


def read_texts_by_id(folder: str) -> dict[int, str]:
    """Return document texts keyed by doc_id, replacing null text with an empty string."""
    rows = pq.read_table(Path(folder, "documents.parquet")).to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()
