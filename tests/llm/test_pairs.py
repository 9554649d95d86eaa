"""Near-duplicates, sketches and nearest neighbours against brute force."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from rollkeeper.llm import neighbours, simhash, sketches


def _components(fingerprints, distance):
    """Smallest index reachable over links, by repeated relabelling."""
    fps = np.array(fingerprints, dtype=np.uint64)
    near = np.bitwise_count(fps[:, None] ^ fps[None, :]) <= distance
    label = np.arange(len(fps))
    while True:
        lower = np.where(near, label[None, :], len(fps)).min(axis=1)
        if (lower == label).all():
            return label
        label = lower


def test_simhash_is_the_majority_of_the_shingle_hashes():
    text = "A b\tC d  É e"
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in ("a b c", "b c d", "c d É", "d É e")]
    expected = sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > 4)
    assert simhash.simhash(text.encode()) == expected
    assert simhash.simhash(b" \n") == 0
    assert simhash.simhash(b"One") == xxhash.xxh64_intdigest(b"one", 42)


def test_links_match_brute_force_for_clustered_fingerprints(spark, work_dir):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(40)]
    fps = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(12)}
    fps = sorted(f - (1 << 64) if f >> 63 else f for f in fps)
    links = simhash.similar_fingerprints(spark.createDataFrame([(f,) for f in fps], "fp long"), 3, work_dir).collect()
    found = {tuple(sorted(r)) for r in links}
    assert found == {(a, b) for i, a in enumerate(fps) for b in fps[i + 1:] if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 3}


def test_radii_follow_the_pigeonhole_sum_and_avoid_common_values():
    costs = [np.array([[0.0], [1000.0], [9000.0], [9e9], [9e9]])] + [np.array([[0.0], [1.0], [20.0], [9e9], [9e9]])] * 3
    radii = simhash.allocate_radii(costs, 3)
    assert radii.sum() == 0 and radii[0, 0] == -1 and sorted(radii[1:, 0]) == [0, 0, 1]


def test_near_duplicate_groups(spark):
    base = [f"w{i}" for i in range(400)]
    texts = {10: " ".join(base), 4: " ".join(base), 7: " ".join(base[:399] + ["changed"]), 2: "something else entirely here",
             9: None, 8: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    ids = sorted(texts)
    label = _components([int(got[i].fingerprint, 16) for i in ids], 3)
    assert {i: got[i].component_id for i in ids} == {i: ids[label[k]] for k, i in enumerate(ids)}
    assert got[10].component_id == 4 and got[9].component_id == 8 and got[8].fingerprint == "0" * 16


def test_near_duplicates_of_odd_and_no_rows(spark, odd_docs):
    got = simhash.near_duplicates(odd_docs).groupBy("component_id").count().collect()
    assert {r[0]: r[1] for r in got} == {1: 3, 3: 3, 5: 1, 6: 1}
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


def test_sketches_estimate_and_merge(spark):
    rng = random.Random(1)
    words = [str(rng.random()) for _ in range(5000)]
    rows = [(1, " ".join(words[:4000]), " ".join(words[1000:])), (2, "a b c", "a b c"), (3, None, "a"), (4, "", None)]
    df = sketches.add_sketches(spark.createDataFrame(rows, "id int, a string, b string"), {"a": "sa", "b": "sb"})
    a, b = F.col("sa"), F.col("sb")
    got = {r.id: r for r in df.select("id", sketches.resemblance(a, b).alias("r"), sketches.containment(a, b).alias("c"),
                                      sketches.distinct_shingles(sketches.merge(a, b)).alias("n")).collect()}
    assert abs(got[1].r - 0.6) < 0.15 and abs(got[1].c - 0.75) < 0.2 and abs(got[1].n - 5000) < 1500
    assert (got[2].r, got[2].n) == (1.0, 1.0) and got[3].r == 0.0 and got[4].r == 1.0
    halves = [sketches.sketch(" ".join(words[:2504])), sketches.sketch(" ".join(words[2500:4000]))]
    assert (np.unique(np.concatenate(halves))[:128] == sketches.sketch(" ".join(words[:4000]))).all()


def test_neighbours_recall_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, size=(1500, 1))
    x[100:160] = x[100]  # one vector many times
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(x)]
    rows += [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [None] + [1.0] * 15), rows[100]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=10, shard_rows=600).toPandas()
    exact, hits = x.astype(np.float32).astype(float), 0
    assert set(got.query_id) == set(range(0, 1500, 20))
    for query, best in got.groupby("query_id"):
        score = exact @ exact[query]
        order = [i for i in np.lexsort((np.arange(1500), -score)) if i != query][:10]
        hits += len(set(order) & set(best.vec_id))
        assert list(best.sort_values("rank").vec_id) == [i for _, i in sorted(zip(-best.score, best.vec_id))]
        assert query not in set(best.vec_id) and len(best) == 10
    assert hits >= 0.9 * 10 * 75
    assert neighbours.nearest(vectors.limit(0), vectors).count() == 0
