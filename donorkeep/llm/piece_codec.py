"""SentencePiece encoding and decoding, with oversized documents distributed across tasks by a max-plus scan.

An oversized text is split into chunks at arbitrary characters. Each chunk yields a transfer matrix between the pieces
that could span its two boundaries (see ``piece_lattice``). Only these small matrices are grouped by document; their
associative product determines the piece at every boundary, and each chunk then backtracks its own part of the path.
A regular text is a single chunk with known boundaries, so it only needs that last step and avoids a shuffle.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.types import StructType

from donorkeep.frames import aggregate_by
from donorkeep.llm.arrays import slices_by_budget
from donorkeep.llm.dataflow import (
    Batches,
    map_batches,
    map_groups,
    with_positional_names,
)
from donorkeep.llm.piece_lattice import best_states
from donorkeep.llm.piece_model import SPACE_MARKER, PieceModel
from donorkeep.llm.texts import text_slices
from donorkeep.llm.tokenizing import SLICE_BYTES
from donorkeep.sources.storage import materialize

CHUNK_CHARACTERS = 2**14

_CHUNK_LIST_TYPE = pa.list_(
    pa.struct({"text": pa.string(), "start": pa.int32(), "stop": pa.int32()})
)
_LANE_CHARACTERS = 2**18


def _split_into_chunks(text: str, chunk_size: int, overlap: int) -> list[dict]:
    """Split into even chunks of at least ``chunk_size`` characters, plus ``overlap`` for boundary-spanning pieces."""
    num_chunks = max(len(text) // chunk_size, 1)
    chunks = []
    for start, stop in pairwise(
        len(text) * i // num_chunks for i in range(num_chunks + 1)
    ):
        offset = min(start, overlap)
        chunks.append(
            {
                "text": text[start - offset : stop + overlap],
                "start": offset,
                "stop": offset + stop - start,
            }
        )
    return chunks


def _stretch(
    model: PieceModel, text: str, start: int, stop: int
) -> tuple[str, np.ndarray, np.ndarray]:
    """Return a chunk's text and entry and exit states, omitting interior words that score the same on every path."""
    overlap = model.longest_piece
    suffix_length = len(text) - stop
    if model.splits_words:
        interior = text[start + overlap : max(stop - overlap, 0)].lstrip(SPACE_MARKER)
        first = interior.find(SPACE_MARKER)
        last = len(interior.rpartition(SPACE_MARKER)[0].rstrip(SPACE_MARKER))
        if 0 < first < last:
            offset = stop - overlap - len(interior)
            text = text[: offset + first] + text[offset + last :]
    return (
        text,
        model.lattice.states(text, start),
        model.lattice.states(text, len(text) - suffix_length),
    )


def _compute_transfer_matrices(
    batches: Batches, model: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's transfer matrix in row-major order, and how far each exit state extends past the chunk."""
    for batch in text_slices(batches, SLICE_BYTES):
        chunks = batch.select(["text", "start", "stop"]).to_pylist()
        segments = [_stretch(model.value, **chunk) for chunk in chunks]
        slices = slices_by_budget(
            np.array([len(text) * len(entries) for text, entries, _ in segments]),
            _LANE_CHARACTERS,
        )
        lattice = model.value.lattice
        matrices = [
            matrix.ravel()
            for part in slices
            for matrix in lattice.transfer_matrices(segments[part])
        ]
        overhangs = [
            exits[:, 1] - len(text) + len(chunk["text"]) - chunk["stop"]
            for chunk, (text, _, exits) in zip(chunks, segments)
        ]
        keys = {name: batch[name] for name in ("row_id", "chunk")}
        yield pa.record_batch(keys | {"matrix": matrices, "overhangs": overhangs})


def _resolve_chunk_boundaries(transfers: pa.Table) -> pa.Table:
    """Compute the shifts that align one document's chunk boundaries with the next piece boundary on its best path."""
    transfers = transfers.sort_by("chunk")
    overhangs = transfers["overhangs"].to_pylist()
    matrices = [
        flat.values.to_numpy().reshape(-1, len(exits))
        for flat, exits in zip(transfers["matrix"], overhangs)
    ]
    shifts = [0] + [
        exits[state] for exits, state in zip(overhangs, best_states(matrices)[1:])
    ]
    keys = {name: transfers[name] for name in ("row_id", "chunk")}
    return pa.table(keys | {"start_shift": shifts[:-1], "stop_shift": shifts[1:]})


def _encode_chunks(batches: Batches, model: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, SLICE_BYTES):
        yield batch.drop_columns("text").append_column(
            "ids", model.value.encode_normalised(batch["text"])
        )


def _encode_rows(df: DataFrame, model: Broadcast, with_decoded: bool) -> DataFrame:
    def encode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, SLICE_BYTES):
            ids = model.value.encode_normalised(model.value.normalise(batch["text"]))
            decoded = {"text": model.value.decode(ids)} if with_decoded else {}
            yield pa.record_batch({"kept": batch["kept"], "ids": ids} | decoded)

    schema = f"{df.select('kept').schema.toDDL()}, ids array<int>" + (
        ", text string" if with_decoded else ""
    )
    return map_batches(df, encode_batches, schema).selectExpr("*", "1 as n_chunks")


def _decode_rows(encoded: DataFrame, model: Broadcast, output_col: str) -> DataFrame:
    df = encoded.drop(output_col)
    renamed = with_positional_names(df)
    ids_index = df.columns.index("ids")

    def decode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        return (
            batch.append_column("decoded", model.value.decode(batch.column(ids_index)))
            for batch in batches
        )

    return map_batches(
        renamed, decode_batches, StructType([*renamed.schema]).add("decoded", "string")
    ).toDF(*df.columns, output_col)


def _encode_oversized_texts(
    df: DataFrame, model: Broadcast, chunk_size: int
) -> DataFrame:
    def split_texts(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = model.value.normalise(batch["text"]).to_pylist()
            chunks = [
                _split_into_chunks(text, chunk_size, model.value.longest_piece)
                for text in texts
            ]
            yield pa.record_batch(
                {"kept": batch["kept"], "chunks": pa.array(chunks, _CHUNK_LIST_TYPE)}
            )

    schema = f"{df.select('kept').schema.toDDL()}, chunks array<struct<text: string, start: int, stop: int>>"
    with_row_ids = map_batches(df, split_texts, schema).selectExpr(
        "*", "monotonically_increasing_id() as row_id"
    )
    exploded = with_row_ids.selectExpr(
        "row_id", "kept", "posexplode(chunks) as (chunk, part)"
    )
    chunks = materialize(
        exploded.selectExpr(
            "row_id", "chunk", "if(chunk = 0, kept, null) kept", "part.*"
        ),
        "chunks",
    )
    repartitioned = chunks.drop("kept").repartition("row_id", "chunk")
    schema = "row_id long, chunk int, matrix array<double>, overhangs array<long>"
    transfers = map_batches(
        repartitioned, partial(_compute_transfer_matrices, model=model), schema
    )
    shifts = map_groups(
        transfers,
        ["row_id"],
        _resolve_chunk_boundaries,
        "row_id long, chunk int, start_shift long, stop_shift long",
    )
    aligned_text_expr = "substr(text, start + start_shift + 1, stop + stop_shift - start - start_shift) as text"
    aligned_chunks = repartitioned.join(shifts, ["row_id", "chunk"]).selectExpr(
        "row_id", "chunk", aligned_text_expr
    )
    aligned_chunks = map_batches(
        aligned_chunks,
        partial(_encode_chunks, model=model),
        "row_id long, chunk int, ids array<int>",
    )
    ids_expr = "flatten(sort_array(collect_list(struct(chunk, ids))).ids) as ids"
    encoded = aggregate_by(
        aligned_chunks, ["row_id"], ids_expr, "int(count(*)) as n_chunks"
    )
    if (unknown_id := model.value.unknown_run_id) is not None:
        is_repeated_unknown = f"id = {unknown_id} and get(ids, place - 1) <=> id"
        encoded = encoded.withColumn(
            "ids", expr(f"filter(ids, (id, place) -> not ({is_repeated_unknown}))")
        )
    return (
        chunks.filter("chunk = 0")
        .select("row_id", "kept")
        .join(encoded, "row_id")
        .drop("row_id")
    )


def encode(
    documents: DataFrame,
    model_path: str,
    chunk_characters: int = CHUNK_CHARACTERS,
    with_decoded: bool = False,
) -> DataFrame:
    """Replace ``text`` with its token ``ids`` and add ``n_chunks``, the number of chunks it was encoded in.

    Texts at least two chunks long are oversized. Regardless of chunk boundaries, the ids match the ``sentencepiece``
    package without BOS or EOS tokens, except that ties between unigram paths may be broken differently. Null and
    empty texts have no ids. All rows, including duplicates, and all columns other than these three are preserved.
    Empty input gives empty output.

    ``with_decoded`` is equivalent to calling ``decode`` afterwards, but avoids a second Python worker per task.
    """
    model = PieceModel.load(model_path)
    if chunk_characters < 2 * model.longest_piece:
        raise ValueError(
            f"Chunks need at least {2 * model.longest_piece} characters for this model"
        )
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    passthrough = documents.drop("text", "ids", "n_chunks")
    passthrough_struct = struct(
        *[col(f"`{name}`") for name in passthrough.columns]
    ).cast(passthrough.schema.toNullable())
    df = documents.select(passthrough_struct.alias("kept"), "text")
    # Check the byte length first: it is free and short-circuits the character count for most texts.
    threshold = 2 * chunk_characters
    is_oversized = f"coalesce(octet_length(text) >= {threshold} and length(text) >= {threshold}, false)"
    regular = _encode_rows(
        df.filter(f"not {is_oversized}"), broadcast_model, with_decoded
    )
    oversized = _encode_oversized_texts(
        df.filter(is_oversized), broadcast_model, chunk_characters
    )
    encoded = regular.unionByName(
        _decode_rows(oversized, broadcast_model, "text") if with_decoded else oversized
    )
    return encoded.selectExpr("kept.*", "* except (kept)")


def decode(encoded: DataFrame, model_path: str, output_col: str = "text") -> DataFrame:
    """Decode ``ids`` into ``output_col``: the normalised original text, with ``▁`` replaced by a space.

    A null list decodes to null and an empty list to empty text. Control ids are skipped, null and out-of-vocabulary
    ids are treated as unknown, and invalid UTF-8 bytes become U+FFFD. An existing ``output_col`` is overwritten.
    """
    return _decode_rows(
        encoded,
        encoded.sparkSession.sparkContext.broadcast(PieceModel.load(model_path)),
        output_col,
    )
