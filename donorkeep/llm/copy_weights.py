"""Weight texts so that exact duplicates count once in total, and a cluster of near-duplicates about once.

Near-duplicates are detected with MinHash LSH over shingles, so no pairwise comparison is needed. Two texts share a band
almost always at a Jaccard similarity of 0.8, about two thirds of the time at 0.5, and almost never at 0.1.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StructType

from donorkeep.frames import aggregate_by
from donorkeep.llm.arrays import list_array, mix64, sizes_to_offsets
from donorkeep.llm.dataflow import Batches, map_batches
from donorkeep.llm.texts import hash_shingles, text_slices
from donorkeep.sources.storage import Scratch

_SHINGLE_WORDS = 3
_BANDS, _HASHES_PER_BAND = 16, 4
_MINHASH_MULTIPLIERS = (
    mix64(np.arange(_BANDS * _HASHES_PER_BAND) + 1).astype(np.uint32) | 1
).reshape(_HASHES_PER_BAND, _BANDS)


def _minhash_bands(texts: pa.Array) -> pa.ListArray:
    """Compute the LSH band hashes of each text. All texts without words get the same hashes."""
    hashes, shingle_counts = hash_shingles(texts, _SHINGLE_WORDS)
    hashes, non_empty = hashes.astype(np.uint32), np.flatnonzero(shingle_counts)
    starts = sizes_to_offsets(shingle_counts)[non_empty]
    bands = np.tile(mix64(np.arange(_BANDS) + 1), (len(texts), 1))
    for multipliers in _MINHASH_MULTIPLIERS:
        min_hashes = np.column_stack(
            [
                np.minimum.reduceat(hashes * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        bands[non_empty] = mix64(bands[non_empty] + min_hashes)
    return list_array(bands.ravel().view(np.int64), np.arange(len(texts) + 1) * _BANDS)


def sketch(documents: DataFrame) -> DataFrame:
    """Replace each row's ``text`` with its MinHash LSH ``bands``."""

    def replace_text(batches: Batches) -> Iterator[pa.RecordBatch]:
        return (
            batch.drop_columns("text").append_column(
                "bands", _minhash_bands(batch["text"])
            )
            for batch in text_slices(batches)
        )

    schema = StructType([*documents.drop("text").schema]).add(
        "bands", ArrayType(LongType())
    )
    return map_batches(documents, replace_text, schema)


def compute_duplicate_weights(sketches: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the number of exact ``copies`` and their shared ``weight`` for each text with exact or near-duplicates.

    Texts are keyed by their hash, ``draw``. The weight is 1 over the number of distinct texts in the text's largest
    LSH bucket.
    """
    distinct_texts = scratch.store(
        aggregate_by(sketches, ["draw", "bands"], "count(*) as copies"), "texts"
    )
    bucket_members = distinct_texts.selectExpr("draw", "explode(bands) as band")
    # This table grows with the corpus, so force a sort-merge join instead of a broadcast.
    bucket_sizes = (
        aggregate_by(bucket_members, ["band"], "count(*) as crowd")
        .filter("crowd > 1")
        .hint("merge")
    )
    weights = aggregate_by(
        bucket_members.join(bucket_sizes, "band"), ["draw"], "1 / max(crowd) as weight"
    )
    return scratch.store(
        distinct_texts.filter("copies > 1")
        .drop("bands")
        .join(weights, "draw", "full")
        .fillna(1),
        "copied",
    )


def with_weights(df: DataFrame, duplicate_weights: DataFrame) -> DataFrame:
    """Join ``copies`` and ``weight`` on ``draw``. Both default to 1 for texts not in ``duplicate_weights``."""
    return df.join(duplicate_weights, "draw", "left").fillna(1, ["copies", "weight"])
