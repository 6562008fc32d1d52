"""Pack tokenized documents into fixed-length training sequences, splitting only documents that exceed the capacity.

``tokenize_into_pieces`` tokenizes, ``pack`` assigns each piece a sequence and offset, and ``assemble`` builds the
sequences. Only the length histogram is collected and only the packing plan is broadcast; the capacity bounds both.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, struct

from donorkeep.frames import aggregate_by
from donorkeep.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from donorkeep.llm.dataflow import Batches, map_batches
from donorkeep.llm.packing_plan import Layout, plan_packing
from donorkeep.llm.texts import text_slices
from donorkeep.llm.tokenizing import SLICE_BYTES, JsonTokenizer
from donorkeep.operators.blocks import with_row_number
from donorkeep.sources.storage import materialize

SEQUENCE_CAPACITY = 4096

# Rows include their token ids, so even a few hundred pieces of one length justify a separate task.
_MIN_BLOCK_PIECES = 128
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "pieces",
    "first_sequence",
    "repeats",
    "first_offset",
)


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_CAPACITY,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Each piece has ``doc_id``, a 0-based ``piece`` index, ``start`` (its token offset), ``length``, and ``ids`` encoded
    as little-endian uint32. A null or empty text yields one piece containing only ``end_id``. Rows with null or
    duplicate ids are processed normally, and extra columns are ignored.
    """
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(
        JsonTokenizer.load(tokenizer_path)
    )

    def tokenize_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, SLICE_BYTES):
            encoded = tokenizer_bc.value.encode(batch["text"])
            offsets = encoded.offsets.to_numpy().astype(np.int64)
            token_ids = np.insert(
                encoded.values.to_numpy(), offsets[1:], end_id
            ).astype("<u4")
            doc_lengths = np.diff(offsets) + 1
            n_pieces = -(-doc_lengths // capacity)
            doc_indices = parent_indices(n_pieces)
            piece_indices = concat_ranges(0, n_pieces)
            lengths = np.minimum(
                doc_lengths[doc_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": binary_array(
                        token_ids, token_ids.itemsize * sizes_to_offsets(lengths)
                    ).cast(pa.binary()),
                }
            )

    texts_df = documents.selectExpr("bigint(doc_id) as doc_id", "text")
    return map_batches(
        texts_df,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _build_slot_table(layouts: list[Layout]) -> pa.Table:
    """Map rank ranges of equal-length pieces to ranges of sequence ids, with ``repeats`` pieces per sequence."""
    slots = []
    assigned_counts = Counter()
    sequence_id = 0
    for layout in layouts:
        offset = 0
        for length, repeats in layout.parts:
            slots.append(
                (
                    length,
                    assigned_counts[length] + 1,
                    layout.count * repeats,
                    sequence_id,
                    repeats,
                    offset,
                )
            )
            assigned_counts[length] += layout.count * repeats
            offset += length * repeats
        sequence_id += layout.count
    return pa.table(
        dict(
            zip(
                _SLOT_COLUMNS,
                np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T,
            )
        )
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both contiguous from 0, to rows with ``doc_id``, ``piece`` and ``length``.

    Pieces of equal length are assigned in ``doc_id``, ``piece`` order. Every row, including duplicates, is assigned
    exactly once, and empty input gives no sequences. Existing ``sequence_id`` and ``offset`` columns are replaced and
    all others are preserved. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    record = struct("*").alias("record")
    records_df = pieces.drop("sequence_id", "offset").select(
        "length", "doc_id", "piece", record
    )
    records_df = materialize(
        records_df.selectExpr("*", "monotonically_increasing_id() as row_id"), "pieces"
    )
    counts_df = aggregate_by(
        records_df, [f"if(length between 1 and {capacity}, length, null)"], "count(*)"
    )
    histogram = dict(counts_df.collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    slots_df = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_packing(histogram, capacity))
    )
    ranked_df = with_row_number(
        records_df, ["length"], ["doc_id", "piece", "row_id"], "rank", _MIN_BLOCK_PIECES
    )
    assigned_df = ranked_df.join(broadcast(slots_df), "length").filter(
        "rank >= first_rank and rank < first_rank + pieces"
    )
    return assigned_df.selectExpr(
        "record.*",
        "first_sequence + (rank - first_rank) div repeats as sequence_id",
        "first_offset + (rank - first_rank) % repeats * length as offset",
    )


def assemble(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ordered ``doc_ids`` and ``lengths`` and its concatenated, unpadded ``ids``."""
    parts_expr = (
        "sort_array(collect_list(struct(offset, doc_id, length, ids))) as parts"
    )
    return aggregate_by(packed_df, ["sequence_id"], parts_expr).selectExpr(
        "sequence_id",
        "parts.doc_id as doc_ids",
        "parts.length as lengths",
        "aggregate(parts.ids, binary(''), (whole, part) -> concat(whole, part)) as ids",
    )
