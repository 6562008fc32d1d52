from types import SimpleNamespace

import pytest

from donorkeep.models.binning import BinnedMatrix


@pytest.mark.parametrize(
    ("cores", "trials", "parts"),
    [(12, 12, 70), (8, 12, 70), (12, 1, 800), (12, 2, 4200)],
)
def test_blocks_are_balanced_across_cores(cores, trials, parts):
    stub_df = SimpleNamespace(
        sparkSession=SimpleNamespace(
            sparkContext=SimpleNamespace(defaultParallelism=cores)
        )
    )
    blocks_per_task = BinnedMatrix(stub_df, parts, [])._blocks_per_task(range(trials))
    max_blocks_per_core = blocks_per_task * len(
        range(0, trials * parts, blocks_per_task * cores)
    )
    assert blocks_per_task <= 64 and max_blocks_per_core < 1.05 * trials * parts / cores
