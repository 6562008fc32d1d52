"""Spark helpers shared by several operators. All collected or broadcast data has an explicit size bound."""

import ctypes
import math
from collections import defaultdict, namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from functools import partial
from itertools import chain, groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from donorkeep.frames import aggregate_by
from donorkeep.llm.arrays import slices_by_budget
from donorkeep.llm.texts import text_slices
from donorkeep.shipping import ship_package
from donorkeep.sources.storage import estimated_bytes

Batches = Iterable[pa.RecordBatch]

_STREAM_BATCH_BYTES = 2**22
_KEY_COUNT_BATCH_SIZE = 3_000_000
_VECTOR_BLOCK_SIZE = 2**15
_INPUT_BYTES_PER_VECTOR = 2**27
_MAX_TASKS = 2**24
_FILTER_BITS_PER_KEY = 32
_MAX_FILTER_BITS = 2**28


def _release_memory() -> None:
    """Release freed memory to the OS. Workers are reused, and their allocators would otherwise retain peak memory."""
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available in glibc.
    with suppress(OSError, AttributeError):
        ctypes.CDLL("libc.so.6").malloc_trim(0)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Run ``mapInArrow`` with this package available on the executors."""

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_memory()

    ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def with_positional_names(documents: DataFrame) -> DataFrame:
    """Rename all columns except ``text`` by position, so the names are collision-free and safe for ``map_batches``."""
    return documents.toDF(
        *[
            name if name == "text" else f"column_{i}"
            for i, name in enumerate(documents.columns)
        ]
    )


def replace_column(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], list[pa.Array]],
    result_ddl: str,
    slice_bytes: int = 2**19,
) -> DataFrame:
    """Replace a string or array column with the columns returned by ``func``, applied to size-bounded slices.

    ``result_ddl`` declares the new columns. Other columns are preserved, whatever their names, unless a new column
    has the same name.
    """
    result_schema = StructType.fromDDL(result_ddl)
    df = df.drop(*set(result_schema.names) - {column})
    column_index = df.columns.index(column)
    positional_df = df.toDF(*[f"column_{i}" for i in range(len(df.columns))])

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(column_index)
            lengths, item_bytes = (
                (values.value_lengths(), 4)
                if values.type.num_fields
                else (pc.binary_length(values), 1)
            )
            for rows in slices_by_budget(
                lengths.fill_null(0).to_numpy() + 1, slice_bytes // item_bytes
            ):
                passthrough = batch[rows].remove_column(column_index)
                yield pa.record_batch(
                    [*passthrough.columns, *func(values[rows])],
                    [*passthrough.column_names, *result_schema.names],
                )

    schema = StructType(
        [*positional_df.drop(f"column_{column_index}").schema, *result_schema]
    )
    return map_batches(positional_df, process_partition, schema).toDF(
        *df.drop(column).columns, *result_schema.names
    )


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` with this package on the executors. Callers must ensure each group fits in memory."""
    ship_package(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def stream_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable,
    schema: str,
) -> DataFrame:
    """Call ``func`` with each group's first row and an iterator over all its sorted rows, and return the rows it yields."""
    make_row_type = partial(namedtuple, "Row", df.columns)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        row_type = make_row_type()
        buffer = []
        buffer_bytes = 0
        rows = chain.from_iterable(
            map(row_type, *[column.to_pylist() for column in batch.columns])
            for batch in batches
        )
        for _, group in groupby(rows, attrgetter(*keys)):
            for row in func(first_row := next(group), chain([first_row], group)):
                buffer.append(row)
                buffer_bytes += sum(
                    len(value) if type(value) is str else 8 for value in row
                )
                if buffer_bytes >= _STREAM_BATCH_BYTES:
                    yield pa.record_batch(list(zip(*buffer)), arrow_schema)
                    buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), arrow_schema)

    return map_batches(
        df.sortWithinPartitions(*keys, *order_by), process_partition, schema
    )


def count_keys(
    texts: DataFrame,
    extract_keys: Callable[[pa.Array], np.ndarray],
    local_minimum: int = 1,
) -> DataFrame:
    """Count the occurrences (``n``) of each 64-bit ``key`` across all texts, using map-side aggregation.

    If ``local_minimum`` is above 1, a task only emits keys that occur at least that often in a buffer of a few million.
    The counts are then lower bounds, which identify heavy hitters without shuffling every key.
    """

    def flush_counts(buffer: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.concatenate(buffer).view(np.int64)
        buffer.clear()
        keys.sort()
        offset = local_minimum - 1
        shifted = keys[offset:]
        keys, counts = np.unique(
            shifted[shifted == keys[: len(shifted)]], return_counts=True
        )
        return pa.record_batch({"key": keys, "n": counts + offset})

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in text_slices(batches):
            buffer.append(extract_keys(batch["text"]))
            if sum(map(len, buffer)) >= _KEY_COUNT_BATCH_SIZE:
                yield flush_counts(buffer)
        if buffer:
            yield flush_counts(buffer)

    return aggregate_by(
        map_batches(texts.select("text"), count_partition, "key long, n long"),
        ["key"],
        "sum(n) as n",
    )


def most_frequent(counts: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``limit`` keys and their counts from a materialized ``count_keys`` result, most frequent first.

    The cutoff comes from a histogram of the counts, which avoids a global sort. Tied keys that would exceed the limit
    are all excluded.
    """
    remaining, cutoff = limit, 0
    for count, num_keys in sorted(
        aggregate_by(counts, ["n"], "count(*)").collect(), reverse=True
    ):
        remaining -= num_keys
        if remaining < 0:
            cutoff = count
            break
    top_keys = (
        counts.where(f"n > {cutoff}")
        .toArrow()
        .sort_by([("n", "descending"), ("key", "ascending")])
    )
    return top_keys["key"].to_numpy().view(np.uint64), top_keys["n"].to_numpy()


def sum_vectors(
    df: DataFrame, compute_vector: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Compute one integer vector per task and return their sum, which is exact regardless of order.

    Vectors are summed block by block after a shuffle, so the driver collects one vector regardless of the task count.
    """

    def compress_blocks(
        blocks: Iterable[tuple[int, np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        for start, block in blocks:
            if block.any():
                content = pa.compress(block.astype(np.int64).data, "zstd", asbytes=True)
                yield pa.record_batch({"start": [start], "content": [content]})

    def decompress_blocks(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            for start, content in zip(batch["start"].to_pylist(), batch["content"]):
                length = min(_VECTOR_BLOCK_SIZE, size - start)
                yield start, np.frombuffer(
                    pa.decompress(content.as_buffer(), 8 * length, "zstd"), np.int64
                )

    def compute_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
        vector = compute_vector(batches)
        return compress_blocks(
            (start, vector[start : start + _VECTOR_BLOCK_SIZE])
            for start in range(0, size, _VECTOR_BLOCK_SIZE)
        )

    def sum_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        for start, block in decompress_blocks(batches):
            sums[start] = sums[start] + block
        return compress_blocks(sums.items())

    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        parallelism, min(estimated_bytes(df) // _INPUT_BYTES_PER_VECTOR, _MAX_TASKS)
    )
    schema = "start long, content binary"
    sums = map_batches(
        map_batches(df.coalesce(num_tasks), compute_blocks, schema).repartition(
            "start"
        ),
        sum_blocks,
        schema,
    )
    total = np.zeros(size, np.int64)
    for start, block in decompress_blocks(sums.toArrow().to_batches()):
        total[start : start + len(block)] = block
    return total


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, hash_column: str
) -> tuple[DataFrame, DataFrame]:
    """Split texts into those that may match ``keys_df`` on ``hash_column`` and those that definitely do not.

    This prefilters the large side of a join before the shuffle. The filter is a bitmap of at most 32 MB, so its false
    positive rate grows with the number of keys.
    """
    num_bits = min(
        2 ** math.ceil(math.log2(_FILTER_BITS_PER_KEY * (keys_df.count() + 2))),
        _MAX_FILTER_BITS,
    )
    positions = keys_df.selectExpr(f"{hash_column} & {num_bits - 1} as place")
    words = aggregate_by(
        positions,
        ["place div 64 as word"],
        "bit_or(shiftleft(1L, int(place % 64))) as bits",
    ).toArrow()
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    broadcast_bitmap = keys_df.sparkSession.sparkContext.broadcast(bitmap)

    def filter_by_bit(expected_bit: int) -> DataFrame:
        def filter_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                word, bit = np.divmod(
                    batch[hash_column].to_numpy() & (num_bits - 1), 64
                )
                yield batch.filter(
                    (broadcast_bitmap.value[word] >> bit) & 1 == expected_bit
                )

        return map_batches(df, filter_partition, df.schema)

    return filter_by_bit(1), filter_by_bit(0)


def in_tiles(members: DataFrame) -> DataFrame:
    """Replicate each row to the tiles ``(low, high)`` pairing its ``block`` with its group's first ``blocks`` blocks.

    Two rows from different blocks share at most one tile, and each tile contains at most two blocks.
    """
    replicated = members.selectExpr("*", "explode(sequence(0, blocks - 1)) as other")
    return replicated.selectExpr(
        "* except (other, blocks)",
        "least(block, other) as low",
        "greatest(block, other) as high",
    )
