"""Helpers for building small test corpora. Text is generated from random syllables."""

from __future__ import annotations

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from entloom.frames import literal_table
from entloom.llm.ragged import Ragged
from entloom.llm.tables import SCHEMAS

SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "É é\u00a0É\u2003😀 \x00",
    "a b",
    "A  B",
    "123 456",
    "same " * 5,
]

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row size key part offset number count score start end group label copies content pattern member shard slot "
    "host path rule verdict node component component_id block spans kept found id"
).split()


def generate_text(seed: int, num_words: int, syllables=SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def to_ragged(*texts: str | bytes | None) -> Ragged:
    return Ragged.of_bytes(
        pa.array(
            [text.encode() if isinstance(text, str) else text for text in texts],
            pa.binary(),
        )
    )


def make_document_rows(texts, langs=None, sources=None) -> list[tuple]:
    langs, sources = langs or ["en"] * len(texts), sources or ["web"] * len(texts)
    return [
        (doc_id, text, lang, source, None if text is None else len(text))
        for doc_id, (text, lang, source) in enumerate(
            zip(texts, langs, sources, strict=True)
        )
    ]


def table(spark, name: str, rows) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that expose column name collisions in operators."""
    extra_columns = {
        column_name: lit("extra") for column_name in CONFLICTING_COLUMN_NAMES
    }
    return (
        literal_table(spark, rows, SCHEMAS[name])
        .withColumns(extra_columns)
        .repartition(3)
    )


def create_documents_df(spark, texts, langs=None, sources=None) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, "documents", make_document_rows(texts, langs, sources))


def write_corpus(output_dir: Path, **tables) -> str:
    """Write all corpus tables to ``output_dir`` and return its path. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_table_rows(data_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
