"""Small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import make_dataframe

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "labels": "doc_id long, quality int, toxic int",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "Ünï ÇODE 😀 a b\x00c",
    "z" * 70_000,
    "same " * 20_000,
]
# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row_id",
    "key",
    "size",
    "node",
    "label",
    "score",
    "ids",
    "record",
    "span",
    "found",
    "hit",
    "place",
    "a.b",
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate text with a heavily skewed word frequency distribution."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def with_edge_case_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Assign ids to the given and edge-case texts, then append a duplicate row, a duplicate id and a null id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "another text under a used id"),
        (None, "a text without any id"),
    ]


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "*",
        *[
            f"'extra' as `{name}`"
            for name in CONFLICTING_COLUMNS
            if name not in rows.columns
        ],
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return with_conflicting_columns(
        make_dataframe(spark, rows, "doc_id long, text string")
    )


def write_tables(folder: Path, **rows: Iterable[Sequence]) -> str:
    """Write the given rows as Parquet tables in ``folder`` and return its path; omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in rows.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def compute_degrees_and_components(
    ids: Sequence[int | None], adjacency: np.ndarray
) -> list[tuple]:
    """Return each row's degree and the minimum id in its connected component, given an adjacency matrix."""
    adjacency = adjacency & ~np.eye(len(ids), dtype=bool)
    reachable = adjacency | np.eye(len(ids), dtype=bool)
    for _ in range(len(ids).bit_length()):
        reachable = reachable.astype(np.float32) @ reachable > 0
    components = [
        [ids[node] for node in np.flatnonzero(row) if ids[node] is not None]
        for row in reachable
    ]
    return [
        (int(row.sum()), min(member_ids, default=None))
        for row, member_ids in zip(adjacency, components)
    ]
