from __future__ import annotations

import numpy as np

from pluvio.llm.nearest import nearest_neighbours, run_nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>"


def by_query(rows) -> dict:
    out: dict = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        assert r.rank == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.vec_id, r.score))
    return out


def test_recall_and_scores_over_stored_table(spark, odd_dir):
    table = {r.vec_id: r.embedding for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()}
    good = {i: np.array(v, float) for i, v in table.items() if v and None not in v and np.isfinite(v).all() and any(v)}
    ids = np.array(sorted(good))
    vectors = np.stack([good[i] for i in ids])
    found = by_query(run_nearest_neighbours(spark, odd_dir).collect())
    assert set(found) == {i for i in good if i % 20 == 0}
    hits = 0
    for q, got in found.items():
        scores = vectors @ good[q]
        best = [ids[k] for k in np.lexsort((ids, -scores)) if ids[k] != q][:20]
        hits += len(set(best) & {v for v, _ in got})
        assert len(got) == 20
        assert got == sorted(got, key=lambda x: (-x[1], x[0]))
        np.testing.assert_allclose([s for _, s in got], [good[q] @ good[v] for v, _ in got], atol=1e-12)
    assert hits >= 0.9 * 20 * len(found)


def test_ties_blocks_and_unusable_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.normal(size=16)]) for i in range(60)]
    rows += [(100 + i, rows[0][1]) for i in range(40)]  # copies of one vector
    odd = [(200, None), (201, [0.0] * 16), (202, [float("nan")] * 16), (203, [None] * 16), (204, [1.0] * 3), (None, rows[1][1]), (205, [float("inf")] * 16), (206, [])]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    found = by_query(nearest_neighbours(table, table.where("vec_id in (0, 5, 200, 201, 204)"), k=10, block_rows=16).collect())
    assert set(found) == {0, 5}
    assert [v for v, _ in found[0]] == list(range(100, 110))


def test_few_and_no_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 0.5]), (2, [0.5, 0.5]), (3, [-1.0, 0.0])], SCHEMA)
    assert [v for v, _ in by_query(nearest_neighbours(table, table.where("vec_id = 1")).collect())[1]] == [2, 3]
    assert nearest_neighbours(table.limit(0), table).count() == 0
