"""Test the queries that run the full training pipelines, using small ensembles."""

import json
import math
from datetime import date
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from donorkeep import Workbook, cli
from donorkeep.plans.runs import queries
from donorkeep.settings import AgeGroups, LabelWindows, RunSettings
from tests.support import to_pandas, read_csv_folder


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    return tmp_path_factory.mktemp("runs")


def test_cli_segments_donors_as_of_given_date(spark, sample_dir, tmp_path):
    cli.main(
        [
            "query",
            "rfm_recent_first_as_of",
            sample_dir,
            "--as-of",
            "2023-01-31",
            "--csv",
            str(tmp_path),
        ]
    )
    expected = to_pandas(
        Workbook.read(spark, sample_dir).segments(date(2023, 1, 31), recent_first=True)
    )
    assert sorted(read_csv_folder(tmp_path).recency_days) == sorted(
        expected.recency_days
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda: AgeGroups((0, 50, 50), ("a", "b")),
        lambda: LabelWindows(0),
        lambda: RunSettings(test_share=Fraction(1)),
    ],
)
def test_rejects_invalid_settings(build):
    with pytest.raises(ValueError):
        build()
