"""A small workbook and model store covering edge cases. All data, including the corrupted text, is synthetic.

The register is skewed: one donor accounts for a third of the rows, and a third of those fall on one day. One
donation id and one donor master record are each duplicated many times.
"""

import json
import random
from datetime import date, datetime, timedelta

from donorkeep.settings import TARGETS

HOT_KEY_DONOR_ID = "it's ${everyone}\\"
START_DATE = date(2023, 1, 1)

_DONOR_IDS = [
    HOT_KEY_DONOR_ID,
    "",
    "é",
    "\U0001fa78",
    "\uffee",
    *[f"D{number:02d}" for number in range(40)],
]
_DUPLICATE_IDS = ["again", "again", "", "\U0001fa78", "\uffee"]
_EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "\u3000a\u00a0\u2028b\x85",
    'say "hi",\r\nthen \\ go\n',
    "null",
    "#x",
    "\\N",
    "\ufeffA",
]
_EDGE_CASE_DATES = [
    None,
    "",
    "2023-02-29",
    "0000-01-01",
    "14/07/2024",
    "2024-1-5",
    "2024-01-05 24:00:00",
    "2024-01-05T",
]
_EDGE_CASE_NUMBERS = [
    None,
    "",
    "NaN",
    "1,5",
    "1e999",
    "Infinity",
    "0x1p3",
    "1d",
    ".",
    "\u0661",
    " +.5\n",
    "2.",
    "-1E0",
]


def generate_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return {
        "donor_master": _generate_donor_master(rng),
        "donation_register": _generate_donation_register(rng),
        "patient_master": [
            {"patient_id": text, "remarks": text, "age": len(text or "")}
            for text in _EDGE_CASE_STRINGS * 2
        ],
        "monthly_inventory": [
            {"stock_month": date(1, 1, 1)},
            {"stock_month": date(9999, 12, 1)},
            {},
        ],
        "donor_scores": _generate_scores(rng),
        "past_predictions": _generate_predictions(rng),
        "metric_files": _generate_metric_files(),
        "saved_trees": saved_trees(),
    }


def _sample_with_edge_cases(rng: random.Random, typical_values: list, edge_cases: list):
    return rng.choice(edge_cases if rng.random() < 0.15 else typical_values)


def _random_date(rng: random.Random) -> date:
    """Sample a date from a grid that covers every window boundary."""
    return START_DATE + timedelta(
        rng.choice([0, 90, 180, 365, 455, 545, 730, 910]) + rng.choice([-1, 0, 0, 1])
    )


def _random_date_string(rng: random.Random, day: date) -> str | None:
    return _sample_with_edge_cases(
        rng,
        [f"{day}", f"{day}", f"\t{day}\u00a0", f"{day} 23:59:59", f"{day}T00:00:00"],
        _EDGE_CASE_DATES,
    )


def _generate_donor_master(rng: random.Random) -> list[dict]:
    return [
        {
            "sheet_row": 1000 - index,
            "donor_id": donor_id,
            "gender": _sample_with_edge_cases(
                rng, ["Male", "Female", " Female\n"], _EDGE_CASE_STRINGS
            ),
            "age": _sample_with_edge_cases(
                rng,
                ["0", "25", "25.5", "35", "45", "60", "120", "121", "-1"],
                _EDGE_CASE_NUMBERS,
            ),
            "blood_group": _sample_with_edge_cases(
                rng, ["A+", "O-"], _EDGE_CASE_STRINGS
            ),
            "registration_date": _random_date_string(rng, _random_date(rng)),
            "donation_frequency": _sample_with_edge_cases(
                rng, ["Rare", "Regular"], _EDGE_CASE_STRINGS
            ),
            "last_donation_date": _random_date_string(rng, _random_date(rng)),
            "donor_status": _sample_with_edge_cases(
                rng, ["Active", "Active ", "active", "Lapsed"], _EDGE_CASE_STRINGS
            ),
        }
        for index, donor_id in enumerate(
            [*_DONOR_IDS, "never gave", *["D03"] * 20, "D04"]
        )
    ]


def _generate_donation_register(rng: random.Random) -> list[dict]:
    records = []
    for sheet_row in rng.sample(range(5000), 420):
        is_hot_key = rng.random() < 1 / 3
        day = (
            START_DATE + timedelta(365)
            if is_hot_key and rng.random() < 1 / 3
            else _random_date(rng)
        )
        entered_at = datetime(2025, 7, 1) - timedelta(
            days=rng.choice([0, 3, 7, 8, 100, 600])
        )
        records.append(
            {
                "sheet_row": sheet_row,
                "donation_id": _sample_with_edge_cases(
                    rng, [f"B{rng.randrange(900)}"], _DUPLICATE_IDS
                ),
                "donation_date": _random_date_string(rng, day),
                "donor_id": (
                    HOT_KEY_DONOR_ID
                    if is_hot_key
                    else _sample_with_edge_cases(
                        rng, _DONOR_IDS, [None, "d01", " D01", "stranger"]
                    )
                ),
                "blood_group": _sample_with_edge_cases(rng, ["A+"], _EDGE_CASE_STRINGS),
                "units_collected": _sample_with_edge_cases(
                    rng, ["1", "1", "2", "0.5", None], _EDGE_CASE_NUMBERS
                ),
                "donation_type": _sample_with_edge_cases(
                    rng,
                    ["Whole Blood", "Whole\u2003 Blood", "Apheresis"],
                    _EDGE_CASE_STRINGS,
                ),
                "collection_source": _sample_with_edge_cases(
                    rng, ["Camp", " Camp", "camp", "Walk-in"], _EDGE_CASE_STRINGS
                ),
                "camp_id": rng.choice(_EDGE_CASE_STRINGS),
                "entered_at": _sample_with_edge_cases(rng, [entered_at], [None]),
            }
        )
    # Future dates that must not set the horizon: one from an unknown donor, one superseded in the last week.
    old_entered_at = datetime(2024, 1, 1)
    new_entered_at = datetime(2025, 6, 30)
    return [
        *records,
        {
            "sheet_row": 6000,
            "donation_id": "x",
            "donation_date": "2031-01-01",
            "donor_id": "stranger",
        },
        {
            "sheet_row": 6002,
            "donation_id": "y",
            "donation_date": "2030-01-01",
            "donor_id": "D01",
            "entered_at": old_entered_at,
        },
        {
            "sheet_row": 6001,
            "donation_id": "y",
            "donation_date": "2024-01-01",
            "donor_id": "D02",
            "entered_at": new_entered_at,
        },
    ]


def _generate_scores(rng: random.Random) -> list[dict]:
    scores = [
        {
            "score_id": score_id,
            "donor_id": _sample_with_edge_cases(
                rng, _DONOR_IDS[:35], [None, "stranger", HOT_KEY_DONOR_ID]
            ),
            "scored_on": _sample_with_edge_cases(rng, [_random_date(rng)], [None]),
            "probability": _sample_with_edge_cases(
                rng,
                [0.0, 0.0625, 0.0735, 0.499, 0.5, 0.7, 0.8, 1.0],
                [None, float("nan"), -1.0],
            ),
        }
        for score_id in range(160)
    ]
    return scores + scores[::7]


def _generate_predictions(rng: random.Random) -> list[dict]:
    rows = []
    for run_id, num_cases, outcomes in [(1, 90, [0, 1]), (2, 8, [0]), (3, 8, [1])]:
        for case_id in range(num_cases):
            case = {
                "run_id": run_id,
                "target_name": TARGETS[0],
                "case_id": case_id,
                "split_name": rng.choice(["train", "test"]),
                "fold_no": _sample_with_edge_cases(rng, [1, 2, 3], [None]),
                "outcome": _sample_with_edge_cases(rng, outcomes, [None, 2]),
            }
            for model, scores in {
                "tied": [0.0, 0.5, 0.5, 1.0],
                "smooth": [rng.random()],
                "Z": [0.4, 0.6],
            }.items():
                probability = _sample_with_edge_cases(
                    rng, scores, [None, float("nan"), 1.5]
                )
                rows.append(case | {"model_name": model, "probability": probability})
    return rows + rows[::5]


def _generate_metric_files() -> list[dict]:
    def make_metrics_json(roc_auc, **extra_fields) -> str:
        return json.dumps(
            {
                "metrics": {"roc_auc": roc_auc, "f1": 1, "recall": 2.5e-7},
                **extra_fields,
            },
            indent=2,
        )

    leaderboard = [
        {"model": "a", "roc_auc": None},
        {"model": "b", "roc_auc": 0.7},
        {"roc_auc": "0.9"},
        {"roc_auc": 0.7},
    ]
    file_contents = {
        "churn_365_b.json": make_metrics_json(
            0.7, cv_metrics={"roc_auc": {"mean": 0.6123456789012345, "std": "low"}}
        ),
        "churn_365_a.json": make_metrics_json(0.7, cv_metrics="none"),
        "churn_365_text.json": make_metrics_json("0.9"),
        "churn_365_true.json": make_metrics_json(True),
        "churn_365_bare.json": '{"metrics": {}}',
        "churn_365_list.json": f"[{make_metrics_json(0.9)}]",
        "churn_365_number.json": '{"metrics": 3}',
        "churn_365_upper.json": '{"Metrics": {"roc_auc": 0.9}}',
        "churn_365_cut.json": make_metrics_json(0.9)[:-1],
        "churn_365_twice.json": make_metrics_json(0.9) + make_metrics_json(0.9),
        "churn_365_trailing.json": make_metrics_json(0.9) + "]",
        "churn_365_quotes.json": "{'metrics': {'roc_auc': 0.9}}",
        "churn_365_null.json": None,
        "churn_365_empty.json": "",
        "churn_365_.json": make_metrics_json(0.9),
        "Churn_365_a.json": make_metrics_json(0.9),
        "churn_365_a.json.bak": make_metrics_json(0.9),
        "churn_365_old_leaderboard.json": make_metrics_json(0.9),
        "churn_365_leaderboard.json": json.dumps(leaderboard),
        "retained_180_leaderboard.json": json.dumps([*leaderboard, 3]),
    }
    return [
        *[
            {"folder": "one", "file_name": name, "file_text": text}
            for name, text in file_contents.items()
        ],
        {"folder": "two", "file_name": "churn_365_leaderboard.json", "file_text": "[]"},
        {
            "folder": "two",
            "file_name": "retained_180_leaderboard.json",
            "file_text": json.dumps(leaderboard[1]),
        },
    ]


def saved_trees() -> list[dict]:
    """Generate a single-leaf tree and three deeper trees per target, using few features so they repeat on a path."""
    rng = random.Random(11)
    splits = [
        *[
            {"feature": "total_donations", "threshold": threshold}
            for threshold in (1.0, 3.0, 5.0)
        ],
        *[
            {"feature": "avg_gap_days", "threshold": threshold}
            for threshold in (90.0, 180.0)
        ],
        *[
            {"feature": "gender", "category": category}
            for category in ("Female", "Male", "")
        ],
        {"feature": "age", "threshold": 35.0},
    ]

    def build_subtree(nodes: list[dict], depth: int) -> int:
        node_index = len(nodes)
        node = {"cover": rng.randint(1, 50), "probability": rng.random()}
        nodes.append(node)
        if depth > 0:
            left = build_subtree(nodes, depth - rng.randint(1, 2))
            right = build_subtree(nodes, depth - 1)
            node |= rng.choice(splits) | {
                "null_left": rng.random() < 0.5,
                "left_node": left,
                "right_node": right,
            }
            node |= {
                "cover": nodes[left]["cover"] + nodes[right]["cover"],
                "probability": None,
            }
        return node_index

    trees = []
    for target in TARGETS:
        for depth in (0, 2, 4, 5):
            trees.append({"tree_id": len(trees), "target_name": target, "nodes": []})
            build_subtree(trees[-1]["nodes"], depth)
    return trees
