import pickle

import numpy as np
import pyarrow as pa

from donorkeep.models.encoding import Encoding, Indicators, Scaling
from donorkeep.models.held_rows import HeldRows

NUM_ROWS = 9000


def test_held_rows_reduce_size_and_preserve_training_data_for_each_trial():
    rng = np.random.default_rng(0)
    folds = rng.integers(3, size=NUM_ROWS)
    numeric_columns = ["place", "fine", "huge", "count", "unused"]
    table = pa.table(
        {
            "label": rng.integers(2, size=NUM_ROWS),
            "learns": (folds[:, None] != np.arange(3)).tolist(),
            "place": np.arange(NUM_ROWS),
            "fine": pa.array(rng.random(NUM_ROWS), mask=rng.random(NUM_ROWS) < 0.1),
            "huge": rng.choice([1e300, np.nan, 2.0**24 + 1], NUM_ROWS),
            "count": pa.array(
                rng.integers(9, size=NUM_ROWS), mask=rng.random(NUM_ROWS) < 0.1
            ),
            "unused": np.ones(NUM_ROWS),
            "kind": rng.choice(
                ["Regular", "Occasional", "Never seen", "", None], NUM_ROWS
            ).tolist(),
        }
    )
    chunks = list(HeldRows.pieces(table, numeric_columns, ["kind"]))
    assert len(pickle.dumps(chunks)) < table.nbytes * 0.6
    for trial in range(3):
        scalings = [
            Scaling(name, 0.3 + trial, 0.1, 1.7) for name in numeric_columns[:-1]
        ]
        encoding = Encoding(
            scalings, [Indicators("kind", "Regular", ["", "Occasional", "Regular"])]
        )
        train_chunks, expected = [
            chunk for chunk in chunks if chunk.learns[trial]
        ], table.filter(folds != trial)
        design_matrix = np.hstack([chunk.design(encoding) for chunk in train_chunks])
        order = design_matrix[0].argsort()
        np.testing.assert_array_equal(
            design_matrix[:, order],
            np.vstack([encoding.matrix(expected), np.ones(len(expected))]),
        )
        np.testing.assert_array_equal(
            np.hstack([chunk.labels for chunk in train_chunks])[order],
            expected["label"],
        )
