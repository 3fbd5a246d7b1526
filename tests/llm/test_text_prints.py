"""Fingerprints against a plain version of signatures and sets."""

import re

import numpy as np
import pyarrow as pa

from panelcast.llm.text_prints import ANCHORS, compare_texts, likeness, signatures, written


def plain_set(text):
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    chains = []
    for i, word in enumerate(words):
        chains.append((word, *[w for w in words[i + 1:] if w not in ANCHORS][:3]))
    full = [c for c in chains if c[0] in ANCHORS and len(c) == 4]
    return set(full if len(full) >= 4 else chains) or ({text} if text else set())


def made_up_texts(seed, count):
    rng = np.random.default_rng(seed)
    pool = ANCHORS[:12] + [f"w{i}" for i in range(30)] + ["Über", "été", "THE"]
    return [" ".join(rng.choice(pool, rng.integers(0, 80))) for _ in range(count)]


def test_sets_and_likeness_match_plain_ones():
    left = [None, "", "!!", "!?", "", "one", "One!", *made_up_texts(1, 300)]
    right = ["", None, "!!", "??", "a", "one", "two", *made_up_texts(2, 100), *left[107:]]
    # Made up for the test: the last hundred keep two thirds of their words.
    right[-100:] = [" ".join(t.split()[:2 * len(t.split()) // 3]) + " of new ends" for t in left[-100:]]
    a, b = signatures(pa.array(left)), signatures(pa.array(right))
    sets = [(plain_set(x), plain_set(y)) for x, y in zip(left, right)]
    assert a.lengths.tolist() == [len(x) for x, _ in sets]
    want = [len(x & y) / len(x | y) if x | y else 1.0 for x, y in sets]
    assert np.allclose(likeness(a, b, least=1e-9), want)
    assert np.allclose(likeness(a, b, least=0.5), [w if w >= 0.5 else 0 for w in want])
    prints = dict(zip(map(frozenset, map(plain_set, left)), written(a)))
    assert len(set(prints.values())) == len(prints)


def test_rows_keep_their_columns_and_lose_their_texts(spark):
    rows = [(1, "The cat sat on the mat", "the cat sat on the mat!", "x"), (1, None, "", "x"), (None, "long " * 9000, "short", None)]
    docs = spark.createDataFrame(rows * 2, "doc_id bigint, text string, edited string, Fingerprint string")
    got = compare_texts(docs, others=("edited",))
    assert got.columns == ["doc_id", "fingerprint", "edited_fingerprint", "near_edited"]
    assert sorted((r["near_edited"] for r in got.collect())) == [0, 0, 1, 1, 1, 1]
    assert all((r["fingerprint"] == r["edited_fingerprint"]) == (r["near_edited"] == 1) for r in got.collect())
    assert compare_texts(docs.limit(0)).isEmpty()
