"""End-to-end tests for the CLI jobs and their output files."""

import json
import shutil
from pathlib import Path

import numpy as np
import pytest

from donorkeep import Workbook, cli
from donorkeep.models import classifiers
from donorkeep.plans.exploration.queries import exploration_report

TWO_SMALL_MODELS = classifiers.with_tree_count(
    [classifiers.RANDOM_FOREST, classifiers.BOOSTED_LEAF_LIMITED], 2
)


def read_json(path: Path):
    return json.loads(path.read_text())


def test_csv_import_preserves_row_order(spark, tmp_path):
    register_dir = tmp_path / "export/Donation_Register.csv"
    register_dir.mkdir(parents=True)
    header = "Donor_ID,Donation_ID,Donation_Date\n"
    (register_dir / "2023 a.csv").write_text(
        header + "A,B1,2023-05-01\nA,B1,2023-05-02\n"
    )
    (register_dir / "2024.csv").write_text(
        header + "A,B1,2024-01-01\nA,B2,2024-01-01\n" * 9
    )
    donor_master_csv = '\ufeffDonor_ID,Notes,Age,Gender\r\nA,"two\r\nlines",30,"say ""F"""\r\nA,,31,Male\r\n'
    (tmp_path / "export/Donor_Master.csv").write_bytes(donor_master_csv.encode())

    cli.main(["import", str(tmp_path / "export"), str(tmp_path / "input")])
    workbook = Workbook.read(spark, str(tmp_path / "input"))
    assert [row[:3] for row in workbook.donors.collect()] == [("A", 'say "F"', 30.0)]
    assert {row[0]: str(row[1]) for row in workbook.aligned().collect()} == {
        "B1": "2023-05-01",
        "B2": "2024-01-01",
    }
