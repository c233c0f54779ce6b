"""The corpus operators against brute force, exact round trips and held-out rows.

All texts, pages and vectors are made up for the tests.
"""

from __future__ import annotations

import gzip
import io
import os
import random
import re
import zipfile
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tidewater.llm import (archives, bpe, language, licences, links, main_text, mixing, near_copies, neighbours, quality,
                           repeats)

DOCS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, row STRING, label STRING, block INT"


def docs(spark, texts, lang="en", source="s"):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, source, len(t or ""), "r", "l", 1) for i, t in enumerate(texts)], DOCS)


def words(rng, n, vocabulary=3000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


# ------------------------------------------------------------------ page text

PAGE = """<html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header>Site name</header><nav><ul><li><a href="/">Home</a><li><a href="/b">More</a></ul></nav>
<div class="cookie-notice">We use cookies.</div><article><h1>A &amp; B</h1><p>One <b>bold</b>  word,
and &eacute;.<p>Yes.</p><aside>See also</aside><div class="ad">Buy</div><form>Name</form></article>
<section id="comments"><p>First comment, which is quite long and has many words in it.</p></section><footer>End</footer>"""


def test_main_text_is_the_article_alone():
    assert main_text.main_text(PAGE) == "A & B One bold word, and é. Yes."
    plain = "".join(f"<p>{'Running text of the story. ' * 8}</p>" for _ in range(3))
    found = main_text.main_text(f"<body><div><a>x</a><a>y</a></div><div><h2>Head</h2>{plain}<p>End.</p></div><div class=menu>m</div>")
    assert found.startswith("Head Running") and found.endswith("End.")
    assert [main_text.main_text(h) for h in (None, "", "   ", "<nav>x</nav>", "just text", "<p>cut<b")] == ["", "", "", "", "just text", "cut"]


def test_ratios_decide_where_markup_disagrees():
    story = "".join(f"<p>{'Running text of the story. ' * 8}</p>" for _ in range(4))
    links = "".join(f'<li><a href="/{i}">Link {i}</a></li>' for i in range(8))
    beside = main_text.main_text(f"<body><article><a href=x>Teaser</a></article><div><ul>{links}</ul></div><div>{story}</div>")
    assert beside.startswith("Running") and beside.endswith("story.")
    for unnamed in (f"<ul>{links}</ul>", f"<div><ul>{links}</ul></div>"):
        inside = main_text.main_text(f"<main><h1>Head</h1>{unnamed}<div>{story}</div><section><p>Short end.</p></section></main>")
        assert inside.startswith("Head Running") and inside.endswith("story. Short end.")


def test_names_of_layouts_do_not_cost_the_article():
    story = "<p>" + "The river rose slowly through the night and the town waited. " * 6 + "</p>"
    text = " ".join(["The river rose slowly through the night and the town waited."] * 18)
    for page in ('<div class="layout no-sidebar">{}</div>', '<main><div class="content has-sidebar">{}</div></main>',
                 '<div class="widget">{}</div><div class="sidebar">More links</div>'):
        assert main_text.main_text(page.format(story * 3)) == text
    head = '<article><div class="entry-header"><h1>Flood at the mill</h1></div>{}</article>'
    assert main_text.main_text(head.format(story * 3)) == f"Flood at the mill {text}"
    assert main_text.main_text(f'<article>{story}</article><div class="comments">{story * 9}</div>') == text[:len(text) // 3]


# ------------------------------------------------------------------- licences

def test_licences_in_lines_paragraphs_and_texts():
    mit = licences.TEMPLATES["MIT"][1].replace(". ", ".\n")
    assert [m["licence"] for m in licences.licences_in(f"intro words\n\n{mit}\n\nmore")] == ["MIT"]
    assert licences.licences_in("x y\nReleased under the MIT License.\nz")[0] == {"licence": "MIT", "score": 1.0}
    assert [licences.licences_in(t) for t in (None, "", "licence", "The licence fee went up again this year.")] == [[]] * 4


def test_licences_inside_longer_lines():
    found = lambda text: [m["licence"] for m in licences.licences_in(text)]
    assert found("This project is released under the MIT License.") == ["MIT"]
    assert found("Copyright 2019 Example Authors. Licensed under the Apache License, Version 2.0. See the file LICENSE "
                 "for details.") == ["Apache-2.0"]
    both = " and more words ".join(licences.TEMPLATES[name][-1] for name in ("MIT", "GPL-3.0"))
    assert found(f"Some words before {both} and some after") == ["GPL-3.0", "MIT"]


def test_each_notice_gets_its_own_licence():
    notice = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public "
              "License as published by the Free Software Foundation; either version {} of the License, or (at your option) any "
              "later version.")
    cases = {"GPL-2.0": ("program", "", "2"), "GPL-3.0": ("program", "", "3"), "LGPL-2.1": ("library", "Lesser ", "2.1"),
             "LGPL-3.0": ("library", "Lesser ", "3"), "AGPL-3.0": ("program", "Affero ", "3")}
    texts = [(name, notice.format(*parts)) for name, parts in cases.items()]
    texts += [(name, text) for name, several in licences.TEMPLATES.items() for text in several]
    texts += [("BSD-3-Clause", licences.TEMPLATES["BSD-3-Clause"][1].replace("the copyright holder nor", "Example Inc. nor"))]
    for name, text in texts:
        for whole in (text, f"Copyright 2019 Example Authors. {text} More words follow."):
            assert [m["licence"] for m in licences.licences_in(whole)] == [name], whole


def test_other_versions_and_conditions_are_other_licences():
    found = lambda text: [m["licence"] for m in licences.licences_in(text)]
    work = "This work is licensed under a Creative Commons Attribution{} {} License."
    for part, name in (("", "BY"), ("-NoDerivatives", "BY-ND"), ("-NonCommercial-NoDerivatives", "BY-NC-ND"),
                       ("-NonCommercial-ShareAlike", "BY-NC-SA"), ("-ShareAlike", "BY-SA"), ("-NonCommercial", "BY-NC")):
        assert found(work.format(part, "4.0 International")) == [f"CC-{name}-4.0"]
        assert found(f"Photos: 2.5 MB. Licensed under CC {name} 4.0. Enjoy 1.5 hours.") == [f"CC-{name}-4.0"]
        assert found(work.format(part, "3.0 Unported")) == []
    apache, gpl = licences.TEMPLATES["Apache-2.0"], licences.TEMPLATES["GPL-2.0"]
    assert [found(t.replace("2.0", "1.1")) for t in apache] == [[], []]
    assert [found(t.replace("version 2", "version 1")) for t in gpl] == [[], [], []]


def test_licences_equal_a_comparison_of_all_windows():
    rng = random.Random(6)
    notices = [t for texts in licences.TEMPLATES.values() for t in texts if len(t.split()) < 60]
    for _ in range(60):
        parts = [rng.choice(notices) if rng.random() < 0.4 else words(rng, rng.randrange(1, 12)) for _ in range(5)]
        text = " ".join(w for w in " ".join(parts).split() if rng.random() > 0.02)
        own = licences.WORD.findall(text.lower())
        want = set()
        for name, pairs, terms in licences._all_templates():
            for start in range(len(own)):
                window = own[start:start + pairs.total() + 1]
                if licences.dice(licences.bigrams(window), pairs) >= 0.8 and licences.agree(window, terms):
                    want.add(name)
        got = {m["licence"] for m in licences.licences_in(text)}
        # Of similar licences on the same words only the closest counts.
        assert got <= want and bool(got) == bool(want), text


# ------------------------------------------------------------------- language

def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    vocabulary = {"aa": "the of and water level river".split(), "bb": "der die und wasser stand fluss".split()}
    make = lambda lang: " ".join(rng.choice(vocabulary[lang]) for _ in range(30))
    labelled = spark.createDataFrame([(lang, make(lang)) for lang in vocabulary for _ in range(20)] + [(None, "x"), ("aa", None)], "lang STRING, text STRING")
    profiles = language.language_profiles(labelled)
    tests = [(lang, make(lang)) for lang in vocabulary for _ in range(10)] + [("und", None), ("und", ""), ("und", "12 ?!")]
    rows = spark.createDataFrame(tests, "want STRING, text STRING")
    found = rows.select("want", language.identify(F.col("text"), profiles).alias("f")).select("want", "f.*").collect()
    assert all(r.want == r.lang_pred and 0 <= r.score <= 1 for r in found)
    assert rows.select(language.identify(F.col("text"), {}).alias("f")).select("f.lang_pred").distinct().count() == 1


def test_text_vectors_are_sums_of_bound_letters():
    first, second, third = language._letter_vectors()
    codes = language.trigrams("ab")
    slots = [0, 1, 2, 0]
    want = sum(first[a] * second[b] * third[c] for a, b, c in zip(slots, slots[1:], slots[2:]))
    assert np.array_equal(language.text_vectors([codes])[0], want)


# ----------------------------------------------------------------- neighbours

def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [[float(x) for x in v] for v in rng.normal(size=(300, 16))]
    vectors[7] = vectors[50] = vectors[10]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id BIGINT, embedding ARRAY<DOUBLE>").withColumn("score", F.lit("x"))
    found = neighbours.nearest(table, F.col("vec_id") % 10 == 0).collect()
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    want = []
    for q in range(0, 300, 10):
        cosines = np.round(unit @ unit[q], 12)
        order = [i for i in np.lexsort((np.arange(300), -cosines)) if i != q][:5]
        want += [(q, rank, int(i)) for rank, i in enumerate(order, 1)]
    assert sorted((r.query_id, r.rank, r.vec_id) for r in found) == want
    assert neighbours.nearest(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_repeated_rows_take_no_neighbours_away(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(40, 8)))]
    once, often = (spark.createDataFrame(r, "vec_id BIGINT, embedding ARRAY<DOUBLE>").coalesce(1) for r in (rows, rows * 6))
    found = [sorted(map(tuple, neighbours.nearest(t, F.col("vec_id") % 10 == 0).collect())) for t in (once, often)]
    assert len(found[0]) == 20 and found[0] == found[1]


# ---------------------------------------------------------------- near copies

def test_every_pair_within_four_bits_shares_a_key():
    rng = np.random.default_rng(5)
    prints = rng.integers(-2**63, 2**63 - 1, 2000)
    near = prints.copy()
    for i in range(len(near)):
        for bit in rng.choice(64, i % 5, replace=False):
            near[i] ^= np.uint64(1 << int(bit)).astype(np.int64)
    published, sought = near_copies.match_keys(prints)[0], near_copies.match_keys(near)[1]
    assert all(np.isin(p, s).any() for p, s in zip(published, sought))


def test_near_copy_groups_and_components(spark):
    rng = random.Random(2)
    base = words(rng, 2000)
    texts = [base, base.replace(" w1 ", " w2 ", 1), words(rng, 500), None, "", "  ", base.upper(), "one"]
    rows = near_copies.near_copy_groups(docs(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == {0: 0, 1: 0, 2: 2, 3: 3, 4: 3, 5: 3, 6: 0, 7: 7}
    chain = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 101), (7, 7)], "a BIGINT, b BIGINT")
    labels = {r.node: r.label for r in links.component_labels(chain).collect()}
    assert labels == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
    assert near_copies.near_copy_groups(docs(spark, ["x"]).limit(0)).count() == 0


def test_fingerprints_and_groups_equal_brute_force(spark):
    rng = random.Random(12)
    signs = ["A", "b", "É", "é", " ", "\t", "\x0b", "\n", "\u00a0", "\x1c"]
    texts = [None, "", " \n"] + ["".join(rng.choices(signs, k=rng.randrange(1, 60))) for _ in range(60)]
    for _ in range(12):  # families whose texts drift apart word by word
        text = words(rng, 250).split()
        for _ in range(10):
            texts.append(" ".join(text))
            text[rng.randrange(250)] = "new"
    want = []
    for text in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(own[i:i + 4]) for i in range(max(len(own) - 3, min(len(own), 1)))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want.append(sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (want[a] ^ want[b]).bit_count() <= 4 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    rows = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in near_copies.near_copy_groups(docs(spark, texts)).collect()}
    assert rows == dict(enumerate(zip(want, group)))
    assert 20 < len(set(group)) < len(texts) - 20


# --------------------------------------------------------------------- tokens

def test_tokens_equal_the_tokenizer_library():
    own = bpe.encoder(bpe.read_definition())
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_VOCABULARY))
    rng = random.Random(4)
    signs = "abcXYZ éñßÜ 0123 .,!?'\"#$ \n\t ​日本語😀Σσς<|>\x1ć"
    texts = ["", " ", "don't <|endoftext|> we'LL", "a" * 5000] + ["".join(rng.choices(signs, k=60)) for _ in range(2000)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == ids
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)
    assert own.encode(None) == []


# ------------------------------------------------------------------- archives

def test_archives_return_every_page(spark, tmp_path):
    pages = spark.createDataFrame(
        [(3, "http://a/ b", b"same"), (1, None, b"same"), (2, "u", None), (4, "u", b""), (5, "u", b"x" * 100_000)],
        "page_id BIGINT, url STRING, payload BINARY")
    rows = {r.page_id: r for r in archives.read_archives(archives.write_archives(pages, str(tmp_path))).collect()}
    assert {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in rows.items()} == {
        1: ("response", None, 4), 3: ("revisit", 1, 4), 2: ("response", None, 0), 4: ("revisit", 2, 0), 5: ("response", None, 100_000)}
    assert bytes(rows[5].payload) == b"x" * 100_000 and rows[3].payload is None
    assert rows[1].payload_digest == rows[3].payload_digest == archives.payload_digest(b"same")


def test_archives_keep_every_payload_of_repeated_and_missing_ids(spark, tmp_path):
    pages = spark.createDataFrame(
        [(1, "a", b"same"), (2, "b", b"same"), (2, "b", b"own"), (None, "c", b"same"), (None, "d", b"alone"),
         (None, "e", b"pair"), (None, "f", b"pair")], "page_id BIGINT, url STRING, payload BINARY")
    rows = archives.read_archives(archives.write_archives(pages, str(tmp_path))).collect()
    found = {(r.url, r.page_id, r.refers_to, r.payload and bytes(r.payload)) for r in rows}
    assert len(rows) == 7 and found == {
        ("a", 1, None, b"same"), ("b", 2, 1, None), ("b", 2, None, b"own"), ("c", None, 1, None), ("d", None, None, b"alone"),
        ("e", None, None, b"pair"), ("f", None, None, b"pair")}


def test_directory_of_a_package_with_64_bit_entries():
    target = io.BytesIO()
    page = {"page_id": 1, "url": "u", "payload": b"text", "refers_to": None}
    assert archives.write_package(target, iter([page, page | {"page_id": 2}])) == 2
    file = pa.BufferReader(target.getvalue())
    places = list(archives.record_places(file))
    assert [archives.parsed(file.read_at(length, at))["page_id"] for at, length in places] == [1, 2]
    with zipfile.ZipFile(target) as package:
        assert gzip.decompress(package.read(archives.ARCHIVE)).count(b"WARC/1.1") == 2


# --------------------------------------------------------------------- mixing

def test_raking_meets_all_targets(spark):
    rng = random.Random(6)
    cells = [(s, lang, t, rng.randrange(50, 5000)) for s in "abc" for lang in ("x", "y") for t in ("p", "q")]
    table = spark.createDataFrame(cells, "source STRING, lang STRING, topic STRING, tokens BIGINT")
    targets = {"source": {"a": 1, "b": 1, "c": 2}, "lang": {"x": 3, "y": 1}, "topic": 0.5}
    factors = {(r.source, r.lang, r.topic): r.factor for r in mixing.raked(table, targets).collect()}
    totals: Counter = Counter()
    for *cell, tokens in cells:
        for name in cell:
            totals[name] += tokens * factors[tuple(cell)]
    assert totals["c"] / totals["a"] == pytest.approx(2, rel=1e-3) and totals["x"] / totals["y"] == pytest.approx(3, rel=1e-3)


def test_mix_keeps_documents_as_they_are(spark):
    table = docs(spark, ["some words here"] * 30 + [None, ""])
    kept = mixing.mixed(table).select("row.*")
    assert kept.columns == table.columns and kept.count() == 32  # one cell of words and one target: all stay
    assert mixing.mixed(table.limit(0)).count() == 0


def test_documents_are_sampled_by_their_cells_probability(spark):
    rng = random.Random(13)
    rows = [(None if i % 3 == 0 else i, words(rng, 20), "en", "big" if i % 10 else "small") for i in range(9000)]
    table = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING, source STRING")
    targets = {"source": {"big": 4, "small": 1}, "lang": 1.0, "topic": 1.0}
    found = mixing.mixed(table, targets).select("row.doc_id", "row.text", "source", "tokens", "probability").collect()
    chance = {r.source: r.probability for r in found}
    # 8,100 and 900 documents are to come out as 4 to 1, but at least 60% of the text stays: all of the small source, the rest of the big.
    assert chance == {"small": pytest.approx(1.0), "big": pytest.approx(4500 / 8100, rel=1e-3)}
    for with_id in (True, False):
        kept = Counter(r.source for r in found if (r.doc_id is not None) == with_id)
        all_of = Counter(source for i, _, _, source in rows if (i is not None) == with_id)
        assert kept["small"] == all_of["small"] and kept["big"] / all_of["big"] == pytest.approx(chance["big"], abs=0.04)
    assert sorted(r.text for r in found) == sorted(r["row"].text for r in mixing.mixed(table, targets).select("row").collect())


def test_a_tiny_source_does_not_shrink_the_mix(spark):
    cells = [("a", "x", "p", 600_000), ("a", "y", "p", 200_000), ("b", "x", "p", 150_000), ("b", "y", "p", 50_000), ("new", "x", "p", 10)]
    table = spark.createDataFrame(cells, "source STRING, lang STRING, topic STRING, tokens BIGINT")
    found = {(r.source, r.lang): r.probability for r in mixing.chances(table, mixing.DEFAULT_TARGETS).collect()}
    kept = Counter()
    for source, lang, _, tokens in cells:
        kept[source] += tokens * found[source, lang]
        kept[lang] += tokens * found[source, lang]
    assert found["new", "x"] == pytest.approx(1, rel=1e-3) and max(found.values()) <= 1
    assert kept["x"] + kept["y"] == pytest.approx(600_000, rel=1e-3)
    assert kept["a"] / kept["b"] == pytest.approx(4**0.7, rel=1e-3) and kept["x"] / kept["y"] == pytest.approx(3**0.8, rel=1e-3)


# -------------------------------------------------------------------- repeats

def test_repeats_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CHARS_PER_BLOCK", 3000)
    monkeypatch.setattr(repeats, "KEYS_PER_RANGE", 500)
    rng = random.Random(7)
    passage = words(rng, 60)
    texts = [f"{words(rng, 50)} {passage} {words(rng, 20)}" for _ in range(20)] + [words(rng, 300) for _ in range(20)]
    texts += [texts[-1], None, "", "a " * 100, words(rng, 34), passage[: len(passage) // 2]]
    split = [(t or "").split() for t in texts]
    seen = Counter(tuple(w[i:i + 35]) for w in split for i in range(len(w) - 34))
    want = {}
    for number, w in enumerate(split):
        gone = {i + k for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for k in range(35)}
        want[number] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    rows = repeats.remove_repeats(docs(spark, texts)).select("row.doc_id", "n_words", "n_removed", "kept_text").collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in rows} == want
    assert repeats.remove_repeats(docs(spark, ["x"]).limit(0)).count() == 0


# -------------------------------------------------------------------- quality

def test_text_counts():
    text = "a b c\nsame line\n\nsame line\n a b c # \u00e9 \u00e9"
    assert quality.text_counts(text.encode()) == (13, 25, 1, 1, 6)
    assert quality.text_counts(None) == quality.text_counts(b"") == quality.text_counts(b" \n") == (0, 0, 0, 0, 0)


def test_text_counts_equal_brute_force():
    rng = random.Random(14)
    for _ in range(400):
        text = "".join(rng.choices(["a", "b", "é", "#", "<", "|", " ", " ", "\n", "\t", "\r", "\x0c", "\u2003", "😀"], k=rng.randrange(90)))
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen = Counter(tuple(own[i:i + 3]) for i in range(len(own) - 2))
        repeated = {i + k for i in range(len(own) - 2) if seen[tuple(own[i:i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want = (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert quality.text_counts(text.encode()) == want, text


def test_bad_hosts_lose_their_good_documents(spark):
    rng = random.Random(8)
    rows = [(h, words(rng, 80 if good else 5)) for h, bad in (("good", 3), ("bad", 38)) for good in [False] * bad + [True] * (40 - bad)]
    rows += [("few", "too short"), ("few", words(rng, 80)), (None, words(rng, 80)), (None, None)] + [(f"h{i}", words(rng, 80)) for i in range(9) for _ in range(20)]
    table = spark.createDataFrame([(i, t, h, "x") for i, (h, t) in enumerate(rows)], "doc_id BIGINT, text STRING, source STRING, host STRING")
    kept = Counter(rows[r.doc_id][0] for r in quality.quality_verdicts(table).collect() if r.kept)
    assert (kept["good"], kept["bad"], kept["few"], kept[None]) == (37, 0, 1, 1)
    assert quality.quality_verdicts(table.limit(0)).count() == 0


# ------------------------------------------------------------------- pipeline

def test_languages_are_told_and_corrected_but_no_text_is_lost(spark):
    english, german = "the level of the water and the river", "der stand und die fluten des flusses"
    texts = [(english, "en")] * 9 + [(german, "de")] * 9 + [(german, "en"), (english, None), ("12 ?!", "en"), (None, "en")]
    table = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id BIGINT, text STRING, lang STRING")
    found = {r.doc_id: r.lang for r in corpus_pipeline.known_language(spark, table, "").collect()}
    assert found == {**{i: "en" if i < 9 else "de" for i in range(18)}, 18: "de", 19: "en"}
    unlabelled = table.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, unlabelled, "").count() == 20


def test_one_document_of_each_group_whatever_the_ids(spark):
    rng = random.Random(9)
    a, b, c, d, e = (words(rng, 300) for _ in range(5))
    rows = [(None, a), (None, b), (5, c), (5, d), (7, e), (6, e), (None, e), (6, e), (None, b)]
    table = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    found = corpus_pipeline.one_of_each_group(spark, table, "").collect()
    assert Counter(map(tuple, found)) == Counter([(None, a), (None, b), (5, c), (5, d), (6, e)])


def test_stages_keep_columns_with_names_of_their_own(spark):
    rng = random.Random(15)
    passage = words(rng, 60)
    texts = [f"{words(rng, 80)} {passage}", f"{passage} {words(rng, 80)}", words(rng, 90), passage]
    kind = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, found STRING, row STRING"
    table = spark.createDataFrame([(i, t, "en", "s", len(t), f"f{i}", f"r{i}") for i, t in enumerate(texts)], kind)
    for stage, left in ((corpus_pipeline.known_language, 4), (corpus_pipeline.one_of_each_group, 4), (corpus_pipeline.without_repeats, 3),
                        (corpus_pipeline.target_mix, 4)):
        rows = stage(spark, table, "").collect()
        assert len(rows) == left and all((r.found, r.row) == (f"f{r.doc_id}", f"r{r.doc_id}") for r in rows)
        assert all(r.n_chars == len(r.text) and (stage is corpus_pipeline.without_repeats) == (r.text != texts[r.doc_id])
                   for r in rows if r.doc_id < 2)


def test_the_whole_pipeline(spark, tmp_path):
    rng = random.Random(16)
    passage, copy = words(rng, 50), words(rng, 900)
    texts = [f"{words(rng, 70)} {passage} {words(rng, 70)}" for _ in range(30)] + [copy, copy, f"{copy} end", "12 345", None, ""]
    docs(spark, texts).select("doc_id", "text", "lang", "source", "n_chars").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    own = bpe.encoder(bpe.read_definition())
    assert set(found) == set(range(31))  # one cell, so the mix keeps all that the other stages keep
    for i, r in found.items():
        assert r.text == " ".join(texts[i].replace(passage, " ").split())
        assert own.encode(r.text) == r.ids and len(r.ids) == r.n_tokens and r.n_chars == len(r.text)
    docs(spark, ["x"]).limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
