"""Fill-in-the-middle examples: exact cuts and exact round trips.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from tidewater.llm import infill


def test_boundaries_of_mixed_scripts_are_exact():
    rng = random.Random(3)
    texts = ["", "a", "é", "plain " * 500, "a" * 3000 + "漢字" * 3000 + "b" * 3000,
             "".join(rng.choice("ab é漢🌊") for _ in range(20_000))]
    for text in texts:
        index = infill.BoundaryIndex(text.encode())
        assert index.characters == len(text)
        ranks = range(len(text) + 1) if len(text) < 10_000 else rng.sample(range(len(text) + 1), 2000)
        assert all(index.offset(k) == len(text[:k].encode()) for k in ranks)
    assert len(infill.BoundaryIndex(("ab漢" * 5000).encode()).starts) == 1


def _expected(doc_id, text):
    text = text or ""
    h = [int(hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_examples_and_the_texts_rebuilt_from_them(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choice("ab \n<PSM>é漢🌊") for _ in range(rng.randrange(60))) for _ in range(300)]
    texts += [None, "", "a <P> b", "<S>", "<M", "x" * 100_000]
    rows = [(i, t, 1, "f") for i, t in enumerate(texts)]
    out = infill.rearranged(spark.createDataFrame(rows, "doc_id bigint, text string, n int, form string"))
    got = out.withColumn("back", infill.restored(out.output, out.form)).collect()
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert tuple(r)[1:6] == _expected(r.doc_id, texts[r.doc_id])
        assert r.back == (texts[r.doc_id] or "")


def test_missing_and_repeated_ids(spark):
    frame = spark.createDataFrame([(None, "some text"), (1, "other"), (1, "other")], "doc_id bigint, text string")
    rows = infill.rearranged(frame).collect()
    assert len(rows) == 3 and len({tuple(r) for r in rows}) == 2
    assert infill.rearranged(frame.limit(0)).count() == 0
