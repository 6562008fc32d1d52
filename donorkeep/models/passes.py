"""One pass of an iterative fit: tasks compute partial sums of arrays, which are combined by tree aggregation.

Arrays are serialised as rows with a few integer keys and one binary ``content`` column.
"""

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType

from donorkeep.shipping import ship_package
from donorkeep.sources.schemas import INT, record

Batches = Iterable[pa.RecordBatch]

# Maximum number of partial sums that a reducer combines per key.
FAN_IN = 32
# The final partial sums are combined on the driver if their total size is within this limit.
COLLECTED_BYTES = 2**23

_BATCH_BYTES = 2**22
_UINT8_MAX = 255
_KEY = ("fit", "piece")


@cache
def _exclude_modules_from_gc() -> None:
    """Freeze existing objects. Workers run GC after every task, and scanning modules costs more than a pass."""
    gc.freeze()


def _packed(rows: Iterable[tuple], keys: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(dict.fromkeys(keys, pa.int32()) | {"content": pa.binary()})
    pending, pending_bytes = [], 0
    for *key, value in rows:
        pending.append((*key, pickle.dumps(value, pickle.HIGHEST_PROTOCOL)))
        pending_bytes += len(pending[-1][-1])
        if pending_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*pending)), schema)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.record_batch(list(zip(*pending)), schema)


def unpack_batches(batches: Batches) -> Iterator[tuple]:
    """Deserialise each packed row into a ``(*keys, value)`` tuple."""
    for batch in batches:
        *key_columns, payloads = batch.columns
        for *key, payload in zip(
            *[column.to_pylist() for column in key_columns], payloads
        ):
            yield *key, pickle.loads(payload.as_buffer())


def map_packed(
    frame: DataFrame, step: Callable[[Batches], Iterable[tuple]], *keys: str
) -> DataFrame:
    """Apply ``step`` with ``mapInArrow`` and pack the ``(*keys, value)`` tuples it yields. Keys must be integers."""

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        _exclude_modules_from_gc()
        return _packed(step(batches), keys)

    ship_package(frame.sparkSession)
    return frame.mapInArrow(
        process_partition, record(**dict.fromkeys(keys, INT), content=BinaryType())
    )


def collect_packed(frame: DataFrame) -> Iterator[tuple]:
    return unpack_batches(frame.toArrow().to_batches())


def collect_and_clean_shuffle(frame: DataFrame) -> Iterator[tuple]:
    """Run ``collect_packed``, then delete the DataFrame's shuffle files, except those upstream of cached data.

    Otherwise, shuffle files would accumulate across passes until the JVM happens to run garbage collection.
    """
    rows = collect_packed(frame)
    frame.rdd.cleanShuffleDependencies()
    return rows


@contextmanager
def broadcast(spark: SparkSession, value) -> Iterator[Broadcast]:
    """Broadcast ``value`` and destroy the broadcast variable when the ``with`` block exits."""
    broadcast_var = spark.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


def added(
    partial_sums: Iterable[tuple[int, int, np.ndarray]],
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Merge a task's partial sums into one total per ``(fit, piece)`` key (a map-side combine)."""
    totals = {}
    for fit_id, piece_id, part in partial_sums:
        totals[fit_id, piece_id] = (
            totals[fit_id, piece_id] + part if (fit_id, piece_id) in totals else part
        )
    return ((*key, total) for key, total in totals.items())


class _CompressedCounts(NamedTuple):
    """Counts stored as one byte each. Counts of 255 or more are also stored in full in ``large``."""

    small: np.ndarray
    large: np.ndarray


def _compress_counts(sums: np.ndarray) -> np.ndarray | _CompressedCounts:
    if (
        sums.dtype.kind != "i"
        or max(sums.max(initial=0), -(minimum := sums.min(initial=0))) >= 2**31
    ):
        return sums
    sums = sums.astype(np.int32)
    return (
        sums
        if minimum < 0
        else _CompressedCounts(
            np.minimum(sums, _UINT8_MAX).astype(np.uint8), sums[sums >= _UINT8_MAX]
        )
    )


def _decompress_counts(part: np.ndarray | _CompressedCounts) -> np.ndarray:
    if not isinstance(part, _CompressedCounts):
        return part.astype(np.promote_types(part.dtype, np.int64), copy=False)
    sums = part.small.astype(np.int64)
    sums[part.small == _UINT8_MAX] = part.large
    return sums


def _sum_by_key(rows: Iterable[tuple], key_length: int) -> Iterator[tuple]:
    """Sum the values of consecutive rows that share their first ``key_length`` keys."""
    for key, group in groupby(rows, lambda row: row[:key_length]):
        yield *key, sum(_decompress_counts(part) for *_, part in group)


@dataclass(frozen=True)
class ShuffleEstimate:
    """A pass's shuffle volume: ``keys`` sums totalling ``size`` bytes, each from at most ``senders`` adjacent tasks."""

    keys: int
    size: int
    senders: int


def run_pass(
    rows: DataFrame,
    compute_sums: Callable[[Batches], Iterable[tuple[int, int, np.ndarray]]],
    finalize: Callable[[int, int, np.ndarray], np.ndarray],
    estimate: ShuffleEstimate,
) -> list[tuple[int, int, np.ndarray]]:
    """Sum the arrays from ``compute_sums`` by ``(fit, piece)`` key and apply ``finalize`` to each total.

    A task must yield each key at most once. Aggregation levels are added so that no reducer combines more than
    ``FAN_IN`` partial sums per key. The final shuffle is skipped if each sum comes from a single task, or if the
    partial sums are small enough to collect on the driver.
    """

    def map_partition(batches: Batches) -> Iterator[tuple]:
        sender_id = TaskContext.get().partitionId()
        return (
            (fit_id, piece_id, sender_id, _compress_counts(part))
            for fit_id, piece_id, part in compute_sums(batches)
        )

    def merge_partials(batches: Batches) -> Iterator[tuple]:
        return (
            (*key, _compress_counts(part))
            for *key, part in _sum_by_key(unpack_batches(batches), len(_KEY) + 1)
        )

    def finalize_all(totals: Iterable[tuple]) -> Iterator[tuple]:
        return (
            (fit_id, piece_id, finalize(fit_id, piece_id, total))
            for fit_id, piece_id, total in totals
        )

    def repartition_and_sort(df: DataFrame, num_groups: int, *keys: str) -> DataFrame:
        num_partitions = min(
            num_groups, df.sparkSession.sparkContext.defaultParallelism
        )
        return df.repartition(num_partitions, *keys).sortWithinPartitions(
            *_KEY, "sender"
        )

    if (num_senders := estimate.senders) <= 1:
        return list(
            collect_packed(
                map_packed(
                    rows, lambda batches: finalize_all(compute_sums(batches)), *_KEY
                )
            )
        )
    sums_df = map_packed(rows, map_partition, *_KEY, "sender")
    while num_senders > FAN_IN:
        num_senders = math.ceil(num_senders / FAN_IN)
        sums_df = sums_df.selectExpr(
            *_KEY, f"sender % {num_senders} as sender", "content"
        )
        sums_df = repartition_and_sort(
            sums_df, estimate.keys * num_senders, *_KEY, "sender"
        )
        sums_df = map_packed(sums_df, merge_partials, *_KEY, "sender")
    if num_senders * estimate.size <= COLLECTED_BYTES:
        collected = (
            collect_and_clean_shuffle(sums_df)
            if estimate.senders > FAN_IN
            else collect_packed(sums_df)
        )
        return list(
            finalize_all(
                _sum_by_key(sorted(collected, key=lambda row: row[:-1]), len(_KEY))
            )
        )
    sums_df = repartition_and_sort(sums_df, estimate.keys, *_KEY)
    result_df = map_packed(
        sums_df,
        lambda batches: finalize_all(_sum_by_key(unpack_batches(batches), len(_KEY))),
        *_KEY,
    )
    return list(collect_and_clean_shuffle(result_df))
