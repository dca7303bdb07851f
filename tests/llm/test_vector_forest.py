"""Near-duplicate vectors against all pairs."""

from __future__ import annotations

import numpy as np

from stationflow.llm.vector_forest import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


def links(rows: list[tuple], least: float) -> np.ndarray:
    units = np.array([row[1] for row in rows], np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = (units @ units.T >= least) & np.equal.outer([r[2] for r in rows], [r[2] for r in rows])
    np.fill_diagonal(near, False)
    return near


def test_small_leaves_find_the_links_of_all_pairs(spark):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((250, 32))
    points = np.concatenate([c + draw.standard_normal((draw.integers(1, 6), 32)) * 0.15 for c in centres])
    dense = centres[0] + draw.standard_normal((150, 32)) * 0.12  # more than a leaf holds, and no split divides them
    rows = [(i, v.astype(np.float32).tolist(), int(i % 2), "x") for i, v in enumerate(np.concatenate([points, dense]))]
    near = links(rows, 0.93)
    got = {r["vec_id"]: r for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), 0.93, leaf=40).collect()}
    found = np.array([got[i]["n_links"] for i in range(len(rows))])
    assert (found <= near.sum(axis=1)).all() and found.sum() >= 0.97 * near.sum()
    for i, row in got.items():
        assert row["kept"] == (row["component_id"] == i) and row["component_id"] <= i


def test_copies_and_odd_vectors(spark):
    same, turned = [1.0, 2.0, 0.0], [2.0, 4.1, 0.0]
    rows = [(i, same, 1, "x") for i in range(3, 30)] + [(2, turned, 1, "x"), (1, same, 2, "x"), (40, [1.0, 2.0], 1, "x")]
    rows += [(50, None, 1, "x"), (51, [0.0, 0.0, 0.0], 1, "x"), (52, [1.0, None, 0.0], 1, "x"), (53, same, None, "x")]
    rows += [(54, [float("nan"), 2.0, 0.0], 1, "x"), (55, [float("inf"), 2.0, 0.0], 1, "x"), (None, same, 1, "x"), (56, [], 1, "x")]
    got = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), 0.93, leaf=4).collect()
    found = {r["vec_id"]: tuple(r)[1:] for r in got}
    assert len(got) == len(rows)
    assert all(found[i] == (28, 2, i == 2) for i in range(2, 30)) and found[None] == (28, 2, False)
    assert all(found[i] == (0, i, True) for i in (1, 40, 50, 51, 52, 53, 54, 55, 56))
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA), 0.93).count() == 0
