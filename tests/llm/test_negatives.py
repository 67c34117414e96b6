"""Hard negatives against a plain ranking of all vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundflow.llm import negative_mining as mining

SCHEMA = "vec_id long, embedding array<float>, label int, anchor string"


def test_scores_are_inner_products():
    draw = np.random.default_rng(2)
    anchors, rows = draw.integers(-300, 300, (7, 24)), draw.integers(-300, 300, (2_500, 24))
    rows[0] = -256
    found = mining.scores(mining.subset_sums(anchors), mining.bit_planes(rows))
    assert (found == rows @ anchors.T).all()


def mined_by_hand(rows: list[tuple]) -> list[tuple]:
    known = [r for r in rows if r[1] is not None and r[2] is not None and all(x is not None and abs(x) < np.inf for x in r[1])]
    ids, labels = np.array([r[0] for r in known]), np.array([r[2] for r in known])
    whole = np.array([[*np.floor(np.array(r[1], float) * 256), 0, 0, 0][:6] for r in known], dtype=int)
    mined = []
    for a in np.flatnonzero(ids % 10 == 0):
        score = whole @ whole[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if labels[i] == labels[a] and ids[i] != ids[a]][:5]:
            near = [i for i in order if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            mined += [(ids[a], ids[p], rank, ids[n], score[p], score[n]) for rank, n in enumerate(near[:10], 1)]
    return sorted(mined)


@pytest.mark.parametrize("anchor_block", [4_096, 5])
def test_negatives_by_definition(spark, anchor_block):
    draw = np.random.default_rng(1)
    # Few different values, so that many scores tie; ids far above what a double holds exactly.
    vectors = draw.integers(-2, 4, (300, 6)) / 4
    rows = [((1 << 60) + i, [float(x) for x in v], int(draw.integers(3)), "x") for i, v in enumerate(vectors)]
    rows += [(20, None, 1, None), (30, [1.0] * 6, None, None), (40, [1.0, None] * 3, 1, None), (50, [float("nan")] * 6, 1, None)]
    rows += [(60, [float("inf")] * 6, 1, None), (70, [0.5, 0.75, 0.5], 1, None), (80, [0.0] * 6, 2, None), (90, [1.0] * 6, 9, None)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    mined = mining.hard_negatives(table, F.col("vec_id") % 10 == 0, anchor_block=anchor_block)
    expected = mined_by_hand(rows)
    assert len(expected) > 500
    assert sorted(tuple(r) for r in mined.collect()) == expected


def test_nothing_to_mine(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mining.hard_negatives(none, F.lit(True)).count() == 0
    alone = spark.createDataFrame([(1, [1.0], 1, None)], SCHEMA)
    assert mining.hard_negatives(alone, F.lit(True)).count() == 0
    assert mining.hard_negatives(alone, F.lit(False)).count() == 0
