"""Minimum-cost repair of conversations into an optional system turn followed by alternating user and assistant turns.

Faults are detected with window functions. The edits are a shortest path through the four states of that grammar,
decoded Viterbi-style as a task streams over the sorted turns (see ``survivors``).

Turns are range-partitioned into blocks, so no task processes all of a very large conversation. When a conversation
spans several blocks, the cost between each pair of states is first computed per block. The same decoder finds the best
path through those costs, and each block is then decoded independently between its entry and exit states on that path.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import cache, partial
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame

from donorkeep.frames import listed, aggregate_by
from donorkeep.llm.dataflow import stream_groups
from donorkeep.llm.survivors import Transition, Transitions, SurvivorPaths
from donorkeep.operators.blocks import RangeBlocks
from donorkeep.sources.storage import materialize

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")
DELETE = "delete"
INSERT = "insert"
KEEP = "keep"
REROLE = "rerole"
USER, ASSISTANT = "user", "assistant"

# Grammar states: no turns yet, only a system turn, after a user turn, after an assistant turn.
_EMPTY, _BRIEFED, _ASKED, _ANSWERED = _STATES = range(4)
_END_STATE = None

# Ties on turn number are broken by role and text. Blocks are split on their prefixes to keep boundary values small.
_BLOCK_SPLIT_COLUMNS = ("turn", "role_opening", "text_opening")
_TURN_SORT_COLUMNS = (*_BLOCK_SPLIT_COLUMNS, "role", "text", "copy")

_EDITS_SCHEMA = """conv_id long, block int, step long, turn long, role string, fault string,
    edit string, cost long, repaired_role string, repaired_text string"""


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit type. Keeping a turn is free, but a ``truncated`` turn incurs a penalty unless deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "No cost may be negative, and an insertion must cost something"
            )


def _next_expected_role(state: int) -> tuple[str, int]:
    """Return the next role in the user/assistant alternation and the resulting state."""
    return (ASSISTANT, _ANSWERED) if state == _ASKED else (USER, _ASKED)


@cache
def _turn_transitions(initial: str, fault: str | None, costs: EditCosts) -> Transitions:
    """Return each state's transitions for one turn, optionally preceded by an insertion, sorted by their edits.

    A label lists each edit with its cost and assigned role. Two consecutive insertions are only useful at the end.
    """

    def candidate_edits(state: int) -> Iterator[tuple[int, tuple]]:
        yield state, (DELETE, costs.delete, None)
        if fault not in (BLANK, DUPLICATE):
            (role, next_state), penalty = _next_expected_role(
                state
            ), costs.truncated * (fault == TRUNCATED)
            if initial == "s" and state == _EMPTY:
                yield _BRIEFED, (KEEP, penalty, None)
            yield next_state, (
                (KEEP, penalty, None)
                if initial == role[0]
                else (REROLE, costs.rerole + penalty, role)
            )

    transitions = {}
    for state in _STATES:
        role, state_after_insert = _next_expected_role(state)
        paths = [((edit,), next_state) for next_state, edit in candidate_edits(state)]
        paths += [
            (((INSERT, costs.insert, role), edit), next_state)
            for next_state, edit in candidate_edits(state_after_insert)
        ]
        transitions[state] = [
            Transition(next_state, sum(cost for _, cost, _ in edits), edits)
            for edits, next_state in sorted(paths)
        ]
    return transitions


@cache
def _final_transitions(costs: EditCosts) -> Transitions:
    """Return the end transitions, which insert a missing assistant reply or, after a lone system turn, both roles."""
    missing_roles = {
        _EMPTY: (),
        _BRIEFED: (USER, ASSISTANT),
        _ASKED: (ASSISTANT,),
        _ANSWERED: (),
    }
    return {
        state: [
            Transition(
                _END_STATE,
                costs.insert * len(roles),
                tuple((INSERT, costs.insert, role) for role in roles),
            )
        ]
        for state, roles in missing_roles.items()
    }


def _init_survivor_paths(start_state: int, costs: EditCosts) -> SurvivorPaths:
    """Create a decoder with the grammar's state dominance rules.

    Any continuation that is valid after a system turn is also valid after an assistant turn. So is any that is valid
    at the start of a conversation, at the cost of at most one deletion.
    """
    return SurvivorPaths(
        start_state, ((_BRIEFED, _ANSWERED, 0), (_EMPTY, _ANSWERED, costs.delete))
    )


def _trellis_steps(turns: Iterable, costs: EditCosts) -> Iterator[tuple]:
    return (
        (turn, _turn_transitions(turn.initial, turn.fault, costs)) for turn in turns
    )


def _compute_transfer_costs(head, turns: Iterable, costs: EditCosts) -> Iterator[tuple]:
    """Yield a block's cost from each entry state to each exit state, and the path's rank (``place``) in edit order."""
    decoders = [_init_survivor_paths(entry_state, costs) for entry_state in _STATES]
    for _, transitions in _trellis_steps(turns, costs):
        for decoder in decoders:
            decoder.advance(None, transitions)
    for entry_state, decoder in zip(_STATES, decoders):
        yield from (
            (head.conv_id, head.block, entry_state, rank, *path)
            for rank, path in enumerate(decoder.costs())
        )


def _resolve_block_states(
    head, transfers: Iterable, costs: EditCosts
) -> Iterator[tuple]:
    """Yield each block's entry and exit state on the conversation's best path. The last exit is ``_END_STATE``."""

    def block_steps() -> Iterator[tuple]:
        for block, rows in groupby(transfers, attrgetter("block")):
            transitions = defaultdict(list)
            for row in rows:
                transitions[row.entry].append(Transition(row.exit, row.cost))
            yield block, transitions

    path = _init_survivor_paths(_EMPTY, costs).decode(
        block_steps(), _final_transitions(costs)
    )
    entry_state = _EMPTY
    block, transition = next(path)
    for next_block, next_transition in path:
        yield head.conv_id, block, entry_state, (
            _END_STATE if next_block is None else transition.state
        )
        block, transition, entry_state = next_block, next_transition, transition.state


def _trace_edits(head, turns: Iterable, costs: EditCosts) -> Iterator[tuple]:
    end_transitions = (
        _final_transitions(costs)
        if head.exit is _END_STATE
        else {head.exit: [Transition(_END_STATE, 0)]}
    )
    path = _init_survivor_paths(head.entry, costs).decode(
        _trellis_steps(turns, costs), end_transitions
    )
    for step, (turn, (edit, cost, role)) in enumerate(
        (turn, edit) for turn, transition in path for edit in transition.label
    ):
        if edit == INSERT:
            yield head.conv_id, head.block, step, None, None, None, edit, cost, role, ""
        else:
            repaired = (
                (None, None) if edit == DELETE else (role or turn.role, turn.text)
            )
            yield head.conv_id, head.block, step, turn.turn, turn.role, turn.fault, edit, cost, *repaired


def _with_faults(turns: DataFrame, seen_before: str = "false") -> DataFrame:
    """Add each turn's first matching ``fault`` and its role's ``initial`` (empty if not in the grammar)."""
    last_char = r"right(trim(trailing ' \t\n\u000B\u000C\r' from text), 1)"
    copy_number = "row_number() over (partition by conv_id, block, role, text order by turn) as copy"
    return turns.selectExpr("*", copy_number, f"{last_char} as last").selectExpr(
        "* except (last)",
        "if(left(role, 1) in ('s', 'u', 'a'), left(role, 1), '') as initial",
        f"""case when last = '' then '{BLANK}'
            when copy > 1 or {seen_before} then '{DUPLICATE}'
            when last not in ('.', '!', '?') then '{TRUNCATED}' end as fault""",
    )


def _null_safe_left_join(
    turns: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join on ``keys``, treating nulls as equal."""
    join_key = f"struct({listed(keys)}) as key"
    return (
        turns.selectExpr("*", join_key)
        .join(right.selectExpr("*", join_key).drop(*keys), "key", "left")
        .drop("key")
    )


def _with_block_states(turns: DataFrame, costs: EditCosts) -> DataFrame:
    """Add faults and each block's ``entry`` and ``exit`` states to the turns of multi-block conversations."""
    block_keys = ["conv_id", "block"]
    turns = materialize(
        turns.selectExpr("*", "sha2(concat(sha2(role, 256), text), 256) as content"),
        "divided-turns",
    )
    content_blocks = aggregate_by(
        turns, ["conv_id", "content"], "collect_set(block) as blocks"
    )
    later_blocks = "explode(array_remove(blocks, array_min(blocks))) as block"
    turns = _null_safe_left_join(
        turns,
        content_blocks.selectExpr("conv_id", "content", later_blocks, "true as seen"),
        [*block_keys, "content"],
    )
    turns = _with_faults(turns.repartition(*block_keys), "seen is not null")
    schema = "conv_id long, block int, entry int, place int, exit int, cost long"
    transfers = stream_groups(
        turns,
        block_keys,
        _TURN_SORT_COLUMNS,
        partial(_compute_transfer_costs, costs=costs),
        schema,
    ).repartition("conv_id")
    sort_columns = ["block", "entry", "place"]
    schema = "conv_id long, block int, entry int, exit int"
    states = stream_groups(
        transfers,
        ["conv_id"],
        sort_columns,
        partial(_resolve_block_states, costs=costs),
        schema,
    )
    return (
        _null_safe_left_join(turns, materialize(states, "block-states"), block_keys)
        .drop("content", "seen")
        .repartition(*block_keys)
    )


def repair_conversations(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Return the minimum-cost edits for rows of ``conv_id``, ``turn``, ``role`` and ``text``, one row per ``edit``.

    ``block`` and ``step`` order a conversation's edits. Each has its ``cost`` and the ``turn``, ``role`` and first
    ``fault`` of its source row, which are null for insertions. All edits except deletions have a ``repaired_role`` and
    ``repaired_text``, which form the repaired conversation. Roles are matched by first letter. Blank turns and turns
    that duplicate an earlier role and text are deleted; a turn is truncated unless it ends in ``.``, ``!`` or ``?``.
    Ties between equal-cost repairs are broken by the lexicographic order of their edits.

    Turns are sorted by number (nulls first), then by role and text, so a repeated row is a duplicate. A null role or
    text is treated as empty, and rows with a null ``conv_id`` form one conversation. Very long texts are preserved in
    full, extra columns are ignored, and empty input produces no edits.
    """
    df = turns.selectExpr(
        "bigint(conv_id)",
        "bigint(turn)",
        "coalesce(role, '') role",
        "coalesce(text, '') text",
    )
    df = df.selectExpr(
        "*", "left(role, 32) as role_opening", "left(text, 32) as text_opening"
    )
    blocks = RangeBlocks.fit(df, ["conv_id", *_BLOCK_SPLIT_COLUMNS])
    df = blocks.with_block(df, "block")
    block_keys = ["conv_id", "block"]
    # Each block boundary splits at most one conversation.
    split_ids = {boundary.get("conv_id") for boundary in blocks.cuts}
    is_split = f"if(conv_id is null, {None in split_ids}, conv_id in ({listed(map(str, split_ids - {None})) or 'null'}))"
    unsplit_turns = _with_faults(
        df.filter(f"({is_split}) is not true").repartition(*block_keys)
    )
    parts = [unsplit_turns.selectExpr("*", f"{_EMPTY} as entry", "int(null) as exit")]
    if split_ids:
        parts.append(_with_block_states(df.filter(is_split), costs))
    first, *rest = (
        stream_groups(
            part,
            block_keys,
            _TURN_SORT_COLUMNS,
            partial(_trace_edits, costs=costs),
            _EDITS_SCHEMA,
        )
        for part in parts
    )
    return first.union(*rest) if rest else first
