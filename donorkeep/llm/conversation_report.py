"""Report the fault counts, cost, audit trail and digest of each repaired conversation.

Edits are pre-aggregated map-side: each segment of consecutive edits becomes one row with its counts, its part of the
audit trail and its repaired lines. Only segments are shuffled, so even for a very large conversation the final task
only checks segment boundaries and hashes the lines, since the digest cannot be combined from partial digests.
"""

import hashlib
import io
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from donorkeep.frames import listed, union_by_name
from donorkeep.llm.arrays import list_array, sizes_to_offsets, parent_indices
from donorkeep.llm.conversation_repair import FAULTS
from donorkeep.llm.dataflow import map_batches, stream_groups

_VALID_ROLE_PAIRS = ("su", "ua", "au")
_SEGMENT_BYTES = 2**20

_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_TOTALS_SCHEMA = f"{listed(f'{name} long' for name in _COUNT_COLUMNS)}, audit string"
_SEGMENT_SCHEMA = f"""conv_id long, block int, step long, {_TOTALS_SCHEMA}, lines string,
    first_turn long, first_initial string, last_turn long, last_initial string"""
_REPORT_SCHEMA = f"conv_id long, {_TOTALS_SCHEMA}, repaired_sha256 string"


def _segment_offsets(edits: pa.RecordBatch) -> np.ndarray:
    """Return segment offsets, splitting where rows are not consecutive edits of one block or at the size threshold."""
    conv_ids = edits["conv_id"]
    line_sizes = pc.binary_length(edits["line"]).fill_null(0)
    run_ids = edits["step"].to_numpy() - np.arange(len(edits))
    keys = np.array(
        [
            conv_ids.is_null(),
            conv_ids.fill_null(0),
            edits["block"],
            run_ids,
            sizes_to_offsets(line_sizes)[:-1] // _SEGMENT_BYTES,
        ]
    )
    return np.flatnonzero(
        np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0), [True]])
    )


def _count_sequence_violations(
    turns: pa.RecordBatch, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    """Count the missing turn numbers and invalid adjacent role pairs in each segment."""
    segment_ids = parent_indices(np.diff(offsets))
    pair_starts = np.flatnonzero(segment_ids[1:] == segment_ids[:-1])
    earlier = turns.take(pair_starts)
    later = turns.take(pair_starts + 1)
    turn_deltas = (
        pc.subtract_checked(later["turn"], earlier["turn"]).fill_null(0).to_numpy()
    )
    role_pairs = pc.binary_join_element_wise(earlier["initial"], later["initial"], "")
    gaps, illegal = np.zeros((2, len(offsets) - 1), np.int64)
    np.add.at(gaps, segment_ids[pair_starts], np.maximum(turn_deltas - 1, 0))
    np.add.at(
        illegal,
        segment_ids[pair_starts],
        ~np.array(pc.is_in(role_pairs, pa.array(_VALID_ROLE_PAIRS))),
    )
    return {"gaps": gaps, "illegal": illegal}


def _aggregate_segments(edits: pa.RecordBatch) -> pa.RecordBatch:
    """Aggregate edits into one row per segment. ``initial`` is null for insertions, and ``line`` for deletions."""
    offsets = _segment_offsets(edits)
    has_turn, has_line = (
        np.array(edits[name].is_valid()) for name in ("initial", "line")
    )
    turns = edits.select(["turn", "initial"]).filter(has_turn)
    turn_offsets = sizes_to_offsets(has_turn)[offsets]
    counts = {
        name: np.add.reduceat(edits[name].to_numpy(), offsets[:-1])
        for name in (*FAULTS, "cost")
    }
    counts |= _count_sequence_violations(turns, turn_offsets)
    columns = {
        name: edits[name].take(offsets[:-1]) for name in ("conv_id", "block", "step")
    }
    columns |= {name: counts[name] for name in _COUNT_COLUMNS}
    columns["audit"] = pc.binary_join(list_array(edits["letter"], offsets), "")
    columns["lines"] = pc.binary_join(
        list_array(edits["line"].drop_null(), sizes_to_offsets(has_line)[offsets]), "\n"
    )
    for prefix, indices in (
        ("first", turn_offsets[:-1]),
        ("last", turn_offsets[1:] - 1),
    ):
        boundary_turns = turns.take(pa.array(indices, mask=np.diff(turn_offsets) == 0))
        columns |= {
            f"{prefix}_{name}": boundary_turns[name]
            for name in boundary_turns.column_names
        }
    return pa.record_batch(columns)


def _summarise_conversation(head, stretches: Iterable) -> Iterator[tuple]:
    counts = Counter()
    audit = io.StringIO()
    digest = hashlib.sha256()
    previous, separator = None, ""
    for segment in stretches:
        if segment.block is None:
            continue
        audit.write(segment.audit)
        for name in _COUNT_COLUMNS:
            counts[name] += getattr(segment, name)
        if segment.lines:
            digest.update((separator + segment.lines).encode())
            separator = "\n"
        if segment.first_initial is not None:
            if previous:
                counts["illegal"] += (
                    previous.last_initial + segment.first_initial
                    not in _VALID_ROLE_PAIRS
                )
                if previous.last_turn is not None:
                    counts["gaps"] += max(
                        segment.first_turn - previous.last_turn - 1, 0
                    )
            previous = segment
    yield head.conv_id, *[
        counts[name] for name in _COUNT_COLUMNS
    ], audit.getvalue(), digest.hexdigest()


def build_repair_report(edits: DataFrame, conversations: DataFrame) -> DataFrame:
    """Return one row per distinct ``conv_id`` in ``conversations`` or their ``edits`` from ``repair_conversations``.

    Each row counts the turn numbers missing between the first and last turn (``gaps``), each fault type, and invalid
    adjacent role pairs (``illegal``). It also has the total ``cost``, the first letter of each edit as ``audit``, and a
    digest of the repaired ``role:text`` lines. A conversation without edits gets zeros and the empty string's digest.

    The edits may have any order and partitioning. Rows with a null ``conv_id`` form one conversation, very long texts
    are hashed in full, extra columns are ignored, and empty inputs produce no rows.
    """
    edit_metrics = edits.selectExpr(
        "conv_id",
        "block",
        "step",
        "turn",
        "cost",
        *[f"bigint(fault <=> '{fault}') as {fault}" for fault in FAULTS],
        "left(role, 1) as initial",
        "upper(left(edit, 1)) as letter",
        "concat(repaired_role, ':', repaired_text) as line",
    )
    segments = map_batches(
        edit_metrics,
        lambda batches: map(_aggregate_segments, filter(len, batches)),
        _SEGMENT_SCHEMA,
    )
    df = union_by_name(
        [segments, conversations.selectExpr("bigint(conv_id)").distinct()]
    )
    return stream_groups(
        df.repartition("conv_id"),
        ["conv_id"],
        ["block", "step"],
        _summarise_conversation,
        _REPORT_SCHEMA,
    )
