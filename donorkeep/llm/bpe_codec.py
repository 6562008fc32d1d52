"""Byte-pair encoding and decoding, split at boundaries that no merge can cross (see ``bpe_model``).

Regular texts are encoded without a shuffle. Since fragments are encoded independently, an oversized text is split into
chunks at such boundaries, the chunks are distributed across tasks, and their token ids are concatenated.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from donorkeep.frames import aggregate_by
from donorkeep.llm.arrays import list_array, sizes_to_offsets, run_offsets
from donorkeep.llm.bpe_model import BpeModel, split_words
from donorkeep.llm.dataflow import replace_column
from donorkeep.sources.storage import materialize

CHUNK_BYTES = 2**20

# Bytes of text per call: large enough for most words to repeat, small enough to fit in task memory.
_SLICE_BYTES = 2**22


def _split_into_chunks(texts: pa.Array, chunk_bytes: int) -> pa.ListArray:
    """Split each text at word boundaries. A chunk may exceed ``chunk_bytes``, but by less than its last word."""
    words = split_words(texts)
    word_starts = sizes_to_offsets(pc.binary_length(words.values).to_numpy())[:-1]
    chunk_offsets = np.union1d(
        run_offsets(word_starts // chunk_bytes), words.offsets.to_numpy()
    )
    return list_array(
        pc.binary_join(list_array(words.values, chunk_offsets), ""),
        np.searchsorted(chunk_offsets, words.offsets),
    )


def _encode_rows(
    df: DataFrame, model: Broadcast, with_decoded: bool = False
) -> DataFrame:
    def encode_texts(texts: pa.Array) -> list[pa.Array]:
        ids = model.value.encode(texts)
        return [ids, model.value.decode(ids)] if with_decoded else [ids]

    return replace_column(
        df,
        "text",
        encode_texts,
        "ids array<int>" + ", text string" * with_decoded,
        _SLICE_BYTES,
    )


def _decode_rows(df: DataFrame, model: Broadcast) -> DataFrame:
    output_schema = f"ids {df.schema['ids'].dataType.simpleString()}, text string"
    return replace_column(
        df,
        "ids",
        lambda ids: [ids, model.value.decode(ids)],
        output_schema,
        _SLICE_BYTES,
    )


def _encode_oversized_texts(
    oversized: DataFrame, model: Broadcast, chunk_bytes: int
) -> DataFrame:
    chunked = replace_column(
        oversized,
        "text",
        lambda texts: [_split_into_chunks(texts, chunk_bytes)],
        "chunks array<string>",
    )
    with_row_ids = chunked.selectExpr("*", "monotonically_increasing_id() as row_id")
    chunks = with_row_ids.selectExpr(
        "row_id", "kept", "posexplode(chunks) as (chunk, text)"
    )
    # Materialize the chunks to keep row ids stable, as a retried task might otherwise assign different ones.
    chunks = materialize(
        chunks.selectExpr(
            "row_id", "chunk", "if(chunk = 0, kept, null) as kept", "text"
        ),
        "chunks",
    )
    return aggregate_by(
        _encode_rows(chunks.repartition("row_id", "chunk"), model),
        ["row_id"],
        "first(kept) filter (where chunk = 0) as kept",
        "flatten(sort_array(collect_list(struct(chunk, ids))).ids) as ids",
    ).drop("row_id")


def encode(
    documents: DataFrame,
    tokenizer_path: str,
    chunk_bytes: int = CHUNK_BYTES,
    with_decoded: bool = False,
) -> DataFrame:
    """Replace ``text`` with its token ``ids``, matching the ``tokenizers`` library without truncation, padding or
    added special tokens. A special token that appears literally in a text is encoded as its id.

    Null and empty texts produce no ids. Texts larger than ``chunk_bytes`` are encoded in chunks, with the same result;
    a span without whitespace is never split across tasks. All rows are preserved, including duplicates, as are all
    other columns except an existing ``ids``. Empty input gives empty output.

    ``with_decoded`` is equivalent to calling ``decode`` afterwards, but avoids a second Python process per task.
    """
    model = documents.sparkSession.sparkContext.broadcast(BpeModel.load(tokenizer_path))
    other_columns = documents.drop("text", "ids").columns
    # The trailing placeholder field prevents an empty struct, which cannot be written to storage.
    passthrough = struct(
        *[
            col(f"`{name}`").alias(f"column_{i}")
            for i, name in enumerate(other_columns)
        ],
        lit(0).alias("end"),
    )
    df = documents.select(passthrough.alias("kept"), "text")
    df = df.withColumn(
        "kept", col("kept").cast(df.schema["kept"].dataType.toNullable())
    )
    is_oversized = f"coalesce(octet_length(text) > {chunk_bytes}, false)"
    oversized = _encode_oversized_texts(df.filter(is_oversized), model, chunk_bytes)
    regular = _encode_rows(df.filter(f"not {is_oversized}"), model, with_decoded)
    encoded = regular.unionByName(
        _decode_rows(oversized, model) if with_decoded else oversized
    )
    restored_columns = [
        col(f"kept.column_{i}").alias(name) for i, name in enumerate(other_columns)
    ]
    return encoded.select(*restored_columns, *encoded.drop("kept").columns)


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, matching the ``tokenizers`` library with special tokens included.

    If the tokenizer has no decoder, tokens are joined with spaces. A null list decodes to null and an empty list to an
    empty string. Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD. All rows and columns are
    preserved, except that an existing ``text`` is overwritten. Very long lists are decoded without chunking.
    """
    return _decode_rows(
        encoded,
        encoded.sparkSession.sparkContext.broadcast(BpeModel.load(tokenizer_path)),
    )
