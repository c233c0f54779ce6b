"""Groups of near copies against a comparison of all pairs.  All texts are made up for the tests."""

from __future__ import annotations

import random

from tidewater.llm import similar
from tidewater.llm.links import LEAST_TASKS, component_labels


def _variants(rng, words, edits):
    """The words with so many of them replaced by new ones."""
    words = list(words)
    for place in rng.sample(range(len(words)), edits):
        words[place] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 3]) for i in range(max(len(words) - 2, 1))} if words else set()


def _components(texts):
    """The smallest place that each text reaches over links, by comparing all pairs."""
    sets = [_shingles(t) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similar, "CHUNK", 3000)  # several chunks for one pivot
    rng = random.Random(5)
    base = [f"w{rng.randrange(500)}" for _ in range(120)]
    texts = [_variants(rng, base, rng.randrange(9)) for _ in range(150)]
    texts += [" ".join(base).upper(), " ".join(base), None, "", " \n", "one two", "One  two", "one", "a b c", "a b c d"]
    texts += [_variants(rng, [f"v{rng.randrange(900)}" for _ in range(60)], 0) for _ in range(20)]
    rng.shuffle(texts)
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, node string, digest int")
    got = {r.doc_id: r for r in similar.similar_groups(frame).collect()}
    assert [got[i].component_id for i in range(len(texts))] == _components(texts)
    assert [got[i].n_shingles for i in range(len(texts))] == [len(_shingles(t)) for t in texts]


def test_links_of_a_small_table_stay_in_few_tasks(spark):
    links = spark.range(200).selectExpr("id + 1 as a", "id as b")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        labels = component_labels(links)
        assert labels.rdd.getNumPartitions() <= LEAST_TASKS + 60
        assert {r.label for r in labels.collect()} == {0} and labels.count() == 201
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_repeated_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(7, text), (7, text), (7, "quite another text"), (None, text + " end"), (None, "alone here"), (3, "")]
    got = similar.similar_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(str, ((r.doc_id, r.n_shingles, r.component_id) for r in got))) == sorted(map(str, [
        (7, 38, 7), (7, 38, 7), (7, 1, 7), (None, 39, 7), (None, 1, None), (3, 0, 3)]))
    assert similar.similar_groups(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_signatures_estimate_similarity():
    rng = random.Random(1)
    base = [f"w{i}" for i in range(400)]
    shared = total = 0
    for _ in range(30):
        a, b = (similar.shingle_set(_variants(rng, base, 6).encode()) for _ in range(2))
        shared += len(set(similar.band_keys(a)) & set(similar.band_keys(b)))
        total += len(similar.band_keys(a))
    # Sets that share about 84% of their members agree in a band of five values in about 0.84 ** 5 of all cases.
    assert 0.3 < shared / total < 0.55
