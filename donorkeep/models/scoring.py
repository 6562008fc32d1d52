"""Score a DataFrame by broadcasting an array model and applying it to Arrow batches."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from donorkeep.models.arrays import LinearModel, TreeEnsemble
from donorkeep.shipping import ship_package

ArrayModel = TreeEnsemble | LinearModel

# About 1 GB of node arrays. Every task that uses a model holds all of it in memory.
MAX_MODEL_NODES = 20_000_000

# Large enough to amortise NumPy call overhead, and small enough for a feature's values to fit in the CPU cache.
ROWS_PER_CALL = 30_000

LARGEST_DECK_ROWS = 30_000

_SMALLEST_DECK_ROWS = 500
_SMALL_BUCKET_COUNT = 8
_BUCKETS_PER_TASK = 64
_BUCKETS_PER_CHUNK = 16
_PACK_BATCH_ROWS = 2**18
_TASKS_PER_CORE = 2


@dataclass(frozen=True)
class Scorer:
    """A model with its feature ``names`` and the SQL expression that builds a row's feature array."""

    model: ArrayModel
    names: Sequence[str]
    inputs: str

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast the model to the executors. Its size was checked when it was loaded."""
        ship_package(spark)
        return spark.sparkContext.broadcast(self.model)

    def probability(self, spark: SparkSession) -> Column:
        """Return a column with the predicted probability of class 1."""
        broadcast_model = self.broadcast(spark)

        @arrow_udf("double")
        def model_probability(inputs: pa.Array) -> pa.Array:
            return pa.array(
                broadcast_model.value.probability(to_feature_matrix(inputs))
            )

        return model_probability(expr(self.inputs))


def check_model_size(nodes: int) -> None:
    if nodes > MAX_MODEL_NODES:
        raise ValueError(
            f"A model of {nodes} nodes is too large to broadcast; the limit is {MAX_MODEL_NODES}"
        )


def to_feature_matrix(inputs: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per feature; nulls become NaN."""
    lists = inputs.combine_chunks() if isinstance(inputs, pa.ChunkedArray) else inputs
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(lists), len(values) // max(len(lists), 1)).T.copy()


def group_rows_by_flags(flags: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each distinct combination of flags in a batch, with the indices of the matching rows."""
    order = np.lexsort(flags)
    boundaries = np.flatnonzero(np.diff(flags.take(order, axis=1)).any(axis=0)) + 1
    return (
        (flags[:, indices[0]].copy(), indices)
        for indices in np.split(order, boundaries)
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    num_features, num_rows = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_features, matrix.T.ravel()
    )


def bucket_count(size: int, num_replicas: int = 1) -> int:
    """Return the number of buckets per replica for a dataset of ``size`` rows."""
    min_buckets = min(
        math.ceil(_SMALL_BUCKET_COUNT / num_replicas), size // _SMALLEST_DECK_ROWS
    )
    return max(1, min_buckets, math.ceil(size / LARGEST_DECK_ROWS))


def map_buckets(
    bucketed_df: DataFrame,
    num_buckets: int,
    key: str,
    func: Callable[[pa.Table, np.random.Generator], pa.Table],
    schema: str,
    seed: int,
) -> DataFrame:
    """Apply ``func`` to each bucket of rows. The ``deck`` column holds the bucket ID, which is below ``num_buckets``.

    Each bucket is sorted by ``key`` and gets a random generator that depends only on its ID and ``seed``.
    """
    num_cores = bucketed_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        num_buckets, max(_TASKS_PER_CORE * num_cores, num_buckets // _BUCKETS_PER_TASK)
    )

    def process_bucket(group_key: tuple[pa.Scalar, ...], bucket: pa.Table) -> pa.Table:
        return func(
            bucket.sort_by(key), np.random.default_rng([seed, group_key[0].as_py()])
        )

    return (
        bucketed_df.repartitionById(num_partitions, "deck")
        .groupBy("deck")
        .applyInArrow(process_bucket, schema)
    )


def map_replicated_buckets(
    rows: DataFrame,
    num_buckets: int,
    key: str,
    func: Callable[[pa.Table, np.random.Generator], pa.Table],
    schema: str,
    seed: int,
) -> DataFrame:
    """Like ``map_buckets``, for rows whose ``decks`` column lists one bucket ID per replica.

    Each row is shuffled once per replica, so rows are compressed as Parquet in chunks of adjacent buckets.
    """
    num_tasks = _TASKS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    buckets_per_chunk = max(min(num_buckets // num_tasks, _BUCKETS_PER_CHUNK), 1)
    chunk_schema = pa.schema({"parcel": pa.int32(), "content": pa.binary()})

    def pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches, _PACK_BATCH_ROWS):
            for bucket_ids in to_feature_matrix(table["decks"]):
                bucketed = table.drop_columns("decks").append_column(
                    "deck", pa.array(bucket_ids)
                )
                chunk_ids = bucket_ids // buckets_per_chunk
                order = np.argsort(chunk_ids, kind="stable")
                payloads = {}
                for indices in np.split(
                    order, np.flatnonzero(np.diff(chunk_ids[order])) + 1
                ):
                    payloads[int(chunk_ids[indices[0]])] = _to_parquet_bytes(
                        bucketed.take(indices), key
                    )
                yield pa.record_batch(
                    [list(payloads), list(payloads.values())], chunk_schema
                )

    def process_chunk(chunk: pa.Table) -> pa.Table:
        files = (
            pq.ParquetFile(pa.BufferReader(payload.as_buffer()))
            for payload in chunk["content"]
        )
        tables_by_bucket = defaultdict(list)
        for table in coalesce_batches(
            (file.read(use_threads=False) for file in files), _PACK_BATCH_ROWS
        ):
            bucket_ids = table["deck"].to_numpy()
            for bucket_id in np.unique(bucket_ids).tolist():
                tables_by_bucket[bucket_id].append(
                    table.take(np.flatnonzero(bucket_ids == bucket_id))
                )
        return pa.concat_tables(
            func(
                pa.concat_tables(tables).sort_by(key),
                np.random.default_rng([seed, bucket_id]),
            )
            for bucket_id, tables in tables_by_bucket.items()
        )

    packed_df = rows.mapInArrow(pack_chunks, "parcel int, content binary")
    return (
        packed_df.repartitionById(math.ceil(num_buckets / buckets_per_chunk), "parcel")
        .groupBy("parcel")
        .applyInArrow(process_chunk, schema)
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch | pa.Table], rows: int
) -> Iterator[pa.Table]:
    """Combine whole batches into contiguous tables of at least ``rows`` rows. The last table may be smaller."""
    pending, pending_rows = [], 0
    for batch in filter(len, batches):
        pending.append(pa.table(batch))
        if (pending_rows := pending_rows + len(batch)) >= rows:
            table = pa.concat_tables(pending).combine_chunks()
            pending = []
            pending_rows = 0
            yield table
    if pending:
        yield pa.concat_tables(pending).combine_chunks()


def _to_parquet_bytes(table: pa.Table, key: str) -> bytes:
    sink = pa.BufferOutputStream()
    dictionary_cols = [name for name in table.column_names if name != key]
    pq.write_table(
        table,
        sink,
        compression="zstd",
        use_dictionary=dictionary_cols,
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()
