"""Tests for conversation repair. All chat turns are synthetic."""

import hashlib
import random
import re
from functools import cache
from itertools import pairwise, product

import pytest

from donorkeep.llm import conversation_repair
from donorkeep.llm.conversation_repair import EditCosts
from donorkeep.llm.conversation_report import build_repair_report
from donorkeep.operators.blocks import MIN_BLOCK_ROWS_SETTING
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_by_key, make_dataframe, losing_shuffle_output

SCHEMA = "conv_id long, turn long, role string, text string"
# Insertion is never optimal under the default costs. Under these it can be, and ties are very common.
UNIT_COSTS = EditCosts(rerole=1, delete=1, insert=1, truncated=0)
CHEAP_INSERT_COSTS = EditCosts(rerole=3, delete=4, insert=2, truncated=1)


def compute_reference_report(
    turns: list[tuple], costs: EditCosts = EditCosts()
) -> tuple:
    """Compute the expected report for one conversation's (turn, role, text) rows by exhaustive search over edits."""
    turns = [(turn, role or "", text or "") for turn, role, text in turns]
    turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    faults = []
    for index, (_, role, text) in enumerate(turns):
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        is_duplicate = any((role, text) == previous[1:] for previous in turns[:index])
        faults.append(
            "blank"
            if not last_char
            else (
                "duplicate"
                if is_duplicate
                else None if last_char in ".!?" else "truncated"
            )
        )

    @cache
    def find_min_cost_repair(
        index: int, role_initials: str, consecutive_inserts: int
    ) -> tuple:
        if not re.fullmatch("s?(ua)*u?", role_initials):
            return float("inf"), "", ()
        candidates = (
            [(0, "", ())]
            if index == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials)
            else []
        )
        edits = [
            ("I", costs.insert, role, "")
            for role in ("user", "assistant")
            if consecutive_inserts < 2
        ]
        if index < len(turns):
            (_, role, text), penalty = turns[index], costs.truncated * (
                faults[index] == "truncated"
            )
            edits.append(("D", costs.delete, None, None))
            if faults[index] in (None, "truncated"):
                edits += [("K", penalty, role, text)] * bool(role)
                edits += [
                    ("R", costs.rerole + penalty, new_role, text)
                    for new_role in ("user", "assistant")
                ]
        for edit, cost, role, text in edits:
            # Collapse repeated exchanges, since they lead to the same grammar state.
            next_initials = (role_initials + (role or "")[:1]).replace("uaua", "ua")
            suffix = find_min_cost_repair(
                index + (edit != "I"),
                next_initials,
                (consecutive_inserts + 1) * (edit == "I"),
            )
            candidates.append(
                (
                    cost + suffix[0],
                    edit + suffix[1],
                    (f"{role}:{text}",) * (edit != "D") + suffix[2],
                )
            )
        return min(candidates, default=(float("inf"), "", ()))

    cost, audit, lines = find_min_cost_repair(0, "", 0)
    turn_numbers = {turn for turn, *_ in turns} - {None}
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            first[1][:1] + second[1][:1] not in ("su", "ua", "au")
            for first, second in pairwise(turns)
        ),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def _random_turns(rng: random.Random, num_turns: int) -> list[tuple]:
    def generate_turn(number: int) -> tuple:
        role = rng.choice(
            [("user", "assistant")[number % 2]] * 9
            + ["user", "system", "agent", "Tool", "", None]
        )
        edge_case_texts = [
            "Again.",
            "Again.",
            f"cut {number}",
            f"é {number}?\x0b\n",
            f"{number}. ",
            " \t",
            "",
            None,
        ]
        text = rng.choice([f"Turn {number}."] * 12 + edge_case_texts)
        return rng.choice([number] * 12 + [None, number + 3, number - 1]), role, text

    return [generate_turn(number) for number in range(num_turns)]


@pytest.fixture(scope="module")
def conversations() -> dict:
    """Build all short role sequences, random malformed conversations, and two long ones that introduce skew."""
    rng = random.Random(1)
    roles = ("system", "user", "assistant")
    short = [
        [(n, role, f"{n}!") for n, role in enumerate(sequence)]
        for k in range(5)
        for sequence in product(roles, repeat=k)
    ]
    malformed = [_random_turns(rng, size % 14) for size in range(100)]
    user_only = [(number, "user", f"Line {number}.") for number in range(61)]
    duplicated = [(0, "user", "z" * 70_000 + ".")] * 3 + [(2**40, "assistant", "Yes.")]
    return dict(
        enumerate([*short, *malformed, user_only, duplicated, _random_turns(rng, 300)])
    ) | {None: _random_turns(rng, 150)}


def _turns(spark, conversations: dict):
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    return with_conflicting_columns(
        make_dataframe(spark, rows[::-1], SCHEMA)
    ).selectExpr("*", "0 as block", "'x' as fault")


def _assert_matches_reference(
    spark, edits_df, conversations: dict, costs: EditCosts
) -> None:
    actual = collect_by_key(
        build_repair_report(
            edits_df, make_dataframe(spark, zip(conversations), "conv_id long")
        ),
        "conv_id",
    )
    assert {conv_id: row[1:] for conv_id, row in actual.items()} == {
        conv_id: compute_reference_report(turns, costs)
        for conv_id, turns in conversations.items()
    }


@pytest.mark.parametrize(
    "costs",
    [EditCosts(), UNIT_COSTS, CHEAP_INSERT_COSTS],
    ids=["usual", "level", "inserting"],
)
@pytest.mark.parametrize("block_rows", [25_000, 2])
def test_report_matches_brute_force_regardless_of_block_size(
    spark, conversations, costs, block_rows
):
    spark.conf.set(MIN_BLOCK_ROWS_SETTING, block_rows)
    try:
        edits_df = conversation_repair.repair_conversations(
            _turns(spark, conversations), costs
        )
    finally:
        spark.conf.unset(MIN_BLOCK_ROWS_SETTING)
    _assert_matches_reference(spark, edits_df, conversations, costs)
    max_block_size = (
        edits_df.groupBy("conv_id", "block").count().selectExpr("max(count)").first()[0]
    )
    assert (max_block_size < 150) == (block_rows == 2)


@pytest.mark.parametrize("order", ["step", "step div 3", "edit"])
def test_report_is_independent_of_edit_partitioning(spark, conversations, order):
    edits_df = conversation_repair.repair_conversations(
        _turns(spark, conversations), CHEAP_INSERT_COSTS
    )
    repartitioned_df = edits_df.selectExpr("*", f"{order} as lot").repartition(3, "lot")
    _assert_matches_reference(
        spark,
        repartitioned_df.sortWithinPartitions("conv_id", "block", "step"),
        conversations,
        CHEAP_INSERT_COSTS,
    )


def test_repair_is_unaffected_by_lost_shuffle_output(spark, conversations, tiny_blocks):
    with losing_shuffle_output(spark) as failure_observed:
        while not failure_observed():
            edits_df = conversation_repair.repair_conversations(
                _turns(spark, conversations), UNIT_COSTS
            )
            _assert_matches_reference(spark, edits_df, conversations, UNIT_COSTS)


def test_edits_contain_repaired_roles_and_text(spark):
    turns = [
        (0, "system", "Be brief."),
        *[(1, "user", "Hi!")] * 2,
        (3, "user", "Hello."),
        (4, "user", "So"),
    ]
    edits_df = conversation_repair.repair_conversations(
        _turns(spark, {7: turns})
    ).orderBy("block", "step")
    assert edits_df.select(
        "turn", "fault", "edit", "repaired_role", "repaired_text"
    ).collect() == [
        (0, None, "keep", "system", "Be brief."),
        (1, None, "keep", "user", "Hi!"),
        (1, "duplicate", "delete", None, None),
        (3, None, "rerole", "assistant", "Hello."),
        (4, "truncated", "delete", None, None),
    ]


def test_streaming_decoder_backlog_stays_bounded():
    rng = random.Random(1)
    decoder = conversation_repair._init_survivor_paths(0, EditCosts())
    backlog = []
    for role_initial in ["s", *"ua" * 10_000]:
        if rng.random() > 0.05:
            fault = rng.choice([None] * 17 + ["blank", "duplicate", "truncated"])
            decoder.advance(
                None,
                conversation_repair._turn_transitions(role_initial, fault, EditCosts()),
            )
            backlog.append(decoder.unresolved)
    assert max(backlog) < 40


def test_first_edit_breaks_tie_in_long_conversation(spark):
    user_only = {1: [(number, "user", f"Line {number}.") for number in range(20_001)]}
    turns_df = _turns(spark, user_only)
    assert (
        build_repair_report(
            conversation_repair.repair_conversations(turns_df), turns_df
        )
        .first()
        .audit
        == "D" + "KR" * 10_000
    )


def test_empty_input_returns_empty_edits_and_report(spark):
    edits_df = conversation_repair.repair_conversations(_turns(spark, {}))
    assert (
        edits_df.count()
        == build_repair_report(edits_df, _turns(spark, {})).count()
        == 0
    )
