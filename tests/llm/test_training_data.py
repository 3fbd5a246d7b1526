"""Each operator against a plain version, on small rows that include odd ones."""

import base64
import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelcast.llm import queries
from panelcast.llm.exact_text import exact_duplicate_texts, without_exact_duplicates
from panelcast.llm.mixing import mix_sources, mixed_documents
from panelcast.llm.near_text import near_duplicate_texts, without_near_duplicates
from panelcast.llm.near_vectors import near_duplicate_vectors
from panelcast.llm.packing import pack_documents, packing_plan
from panelcast.llm.personal_data import BASE_KINDS, find_personal_data, find_spans
from panelcast.llm.sharding import communication_matrix, shuffle_into_shards
from panelcast.llm.warc import read_archives, write_archives

DOCS = "doc_id bigint, text string, source string, kept string, slot int, size string"
WORDS = [f"w{i}" for i in range(400)]
LONG = " ".join(WORDS)

# Made up for the tests: nulls, empty and long texts, repeated rows and ids.
ROWS = [(1, LONG, "a"), (2, LONG.upper(), "a"), (3, LONG.replace("w7 ", "x "), "b"), (3, LONG, "a"), (4, None, None),
        (5, "", "b"), (5, "", "b"), (6, "One two  three", "c"), (7, "one two three", "c"), (None, "one two three", None),
        (8, " \n\t", "a"), (9, "é" * 9000 + " end", "a"), (10, "É" * 9000 + " end", "a"), (11, "x" * 20_000, "b")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, s, "k", 1, "z") for i, t, s in ROWS], DOCS)


def lower(text):
    return (text or "").encode().lower()


def test_exact_duplicates_match_equal_bytes(docs):
    for block_bytes in (16, 4096):
        got = sorted(exact_duplicate_texts(docs, block_bytes=block_bytes).collect(), key=repr)
        want = []
        for i, text, _ in ROWS:
            ids = [j for j, other, _ in ROWS if lower(other) == lower(text)]
            want.append((i, max((j for j in ids if j is not None), default=None), len(ids),
                         hashlib.sha256(lower(text)).hexdigest()))
        assert sorted(((r[0], r[1], r[2], r[4]) for r in got), key=repr) == sorted(want, key=repr)
        assert sum(r["kept"] for r in got) == len({lower(t) for _, t, _ in ROWS})
    left = without_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(lower(r["text"]) for r in left.collect()) == sorted({lower(t) for _, t, _ in ROWS})


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(docs):
    sets = [shingles(t) for _, t, _ in ROWS]
    group = list(range(len(ROWS)))
    for _ in ROWS:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    want = []
    for k, (i, _, _) in enumerate(ROWS):
        ids = [ROWS[j][0] for j in range(len(ROWS)) if group[j] == group[k] and ROWS[j][0] is not None]
        want.append((i, len(sets[k]), min(ids, default=None)))
    got = near_duplicate_texts(docs).collect()
    assert sorted((tuple(r)[:3] for r in got), key=repr) == sorted(want, key=repr)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)
    assert without_near_duplicates(docs).columns == docs.columns


def test_different_texts_stay_whatever_their_ids(spark):
    # Made up for the test: null and repeated ids, one copy with a larger id and one near copy with the same id.
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in "abcdef"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[3]),
            (9, texts[4]), (9, texts[4] + " end"), (None, texts[5]), (3, texts[5]), (None, ""), (None, " "), (None, None)]
    left = without_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r["text"] or "").removesuffix(" end") for r in left) == ["", "", " ", *texts]
    assert {r["doc_id"] for r in left if r["text"] == texts[5]} == {3}


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 16))
    # The second third repeats the first, the last third is close to it.
    vectors = [*base, *base[:30], *(base[:30] + rng.normal(size=(30, 16)) * 0.2)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows = [(i, v if v is None else [None if x is None else float(x) for x in v]) for i, v in enumerate([*vectors, *odd])]
    got = {r["vec_id"]: r for r in near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    assert [got[i]["n_links"] for i in range(len(rows))] == [*(linked.sum(axis=1) - 1).tolist(), *[0] * len(odd)]
    assert all(got[i]["component_id"] <= int(np.flatnonzero(linked[i])[0]) for i in range(len(vectors)))
    assert all(got[i]["kept"] for i in range(len(vectors), len(rows)))


def test_vectors_of_other_sizes_do_not_hide_links(spark):
    rng = np.random.default_rng(2)
    short, long = rng.normal(size=16), rng.normal(size=4112)
    rows = [(1, short), (2, short * 1.5), (3, short + 0.01), (4, long), (5, long + 0.01)]
    got = near_duplicate_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in rows], "vec_id bigint, embedding array<double>"))
    assert {tuple(r)[:3] for r in got.collect()} == {(1, 2, 1), (2, 2, 1), (3, 2, 1), (4, 1, 4), (5, 1, 4)}


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a", "<p>same</p>"), (2, "http://b\r\nX: y", "<p>same</p>"), (3, None, None), (4, "u", ""),
             (2, "http://b", "other"), (None, "n", "<p>same</p>"), (5, "big", "é\r\n\r\n" * 200_000)]
    path = str(tmp_path / "archives")
    write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), path, records_per_archive=2)
    got = read_archives(spark, path).collect()
    assert sorted((r["page_id"] or 0, r["payload_bytes"]) for r in got) == sorted(
        (i or 0, len((h or "").encode())) for i, _, h in pages)
    texts = {base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode(): (h or "").encode() for _, _, h in pages}
    assert all(r["payload"] == texts[r["payload_digest"]] for r in got if r["record_type"] == "response")
    assert {(r["page_id"], r["refers_to"]) for r in got if r["record_type"] == "revisit"} == {(2, 1), (None, 1), (4, 3)}


def test_large_pages_fill_archives_by_bytes(spark, tmp_path):
    rng = np.random.default_rng(3)
    pages = [(i, f"http://{i}", rng.bytes(150_000).hex()) for i in range(40)]
    path = tmp_path / "archives"
    rows = spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(1)
    write_archives(rows, str(path), records_per_archive=300, bytes_per_archive=1 << 20)
    sizes = [f.stat().st_size for f in path.glob("part-*")]
    # The first pages, here 16 MB at most, always share an archive.
    assert sum(sizes) > 40 * 150_000
    got = {r["page_id"]: r["payload"] for r in read_archives(spark, str(path)).collect()}
    assert got == {i: html.encode() for i, _, html in pages}


def test_whole_documents_move_to_their_shards(spark, data_root, monkeypatch):
    dealt = []
    monkeypatch.setattr(queries, "shuffle_into_shards", lambda *args: dealt.append(shuffle_into_shards(*args)) or dealt[0])
    queries.document_shards(spark, f"{data_root}/sf0.001")
    documents = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    assert dealt[0].drop("shard", "slot").exceptAll(documents).isEmpty() and dealt[0].count() == documents.count()
    places = dealt[0].select("shard", F.spark_partition_id().alias("at")).distinct().collect()
    assert len(places) == len({r["shard"] for r in places})


def test_shards_have_exact_sizes_and_gapless_slots(spark, docs):
    matrix = communication_matrix([5, 0, 9, 3], [6, 6, 5], seed=2)
    assert matrix.sum(axis=0).tolist() == [6, 6, 5] and matrix.sum(axis=1).tolist() == [5, 0, 9, 3]
    slots = {}
    for r in shuffle_into_shards(docs, 4).collect():
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(map(len, slots.values())) == [3, 3, 4, 4]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shuffle_into_shards(docs.limit(0), 4).isEmpty()


def test_packed_ids_rebuild_every_document(docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = pack_documents(docs.where("doc_id not in (3, 5)"), capacity=256, keep_ids=True).collect()
    built, filled = {}, {}
    for r in sorted(rows, key=lambda r: r["start"]):
        built.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], np.uint32).tolist())
    assert built == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0]
                     for i, t, _ in ROWS if i not in (None, 3, 5)}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 256


def test_packing_tries_every_number_of_pieces():
    # 400 + 400 + 212 as long as there are 400s, then four times 212.
    plan = packing_plan({400: 1000, 212: 1000}, 1024)
    assert sum(times for times, _ in plan) == 625
    assert all(sum(length * n for length, n in chosen.items()) <= 1024 for _, chosen in plan)


# Made-up addresses and numbers.
PERSONAL = ("mail a.b@c.example.org, a@b@c.d or x@y; 10.0.0.256 1.2.3.4.5.6.7.8 card 4111 1111-1111 1111 "
            "+49 (30) 1234-567 é@é.é +1 2 https://example.org/a?b=1. account no. 1234 5678 9012")


def test_personal_data_matches_plain_patterns(spark, docs):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}"}
    found = find_spans(PERSONAL)
    assert found["email"] == [m.span() for m in re.finditer(patterns["email"], PERSONAL)]
    assert found["ip"] == [m.span() for m in re.finditer(patterns["ip"], PERSONAL)
                           if all(int(p) < 256 for p in m.group().split("."))]
    assert [PERSONAL[a:b] for k in ("card", "phone", "url", "account") for a, b in found[k]] == [
        "4111 1111-1111 1111", "+49 (30) 1234-567", "https://example.org/a?b=1", "1234 5678 9012"]
    rows = find_personal_data(docs).collect()
    assert len(rows) == len(ROWS) and {r["base_sha256"] for r in rows} == {hashlib.sha256(b"").hexdigest()}
    assert BASE_KINDS == ("email", "ip", "card", "phone")


def test_mix_reaches_targets(spark, docs):
    rows = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.lit("one two three").alias("text"),
        F.when(F.col("id") < 4000, "a").when(F.col("id") < 5990, "b").alias("source"))
    mixed = mix_sources(rows)
    sources = {r["source"]: r for r in mixed.groupBy("source").agg(
        F.first("target").alias("target"), F.sum("taken").alias("taken"), F.max("copies").alias("most")).collect()}
    # Weights 5, 2 and 1; the last source is too small for its share and stops at three times its size.
    assert sources[None]["target"] == 90 and math.isclose(sources["a"]["target"], (18_000 - 90) * 5 / 7)
    assert all(abs(r["taken"] / r["target"] - 1) < 0.05 and r["most"] <= 3 for r in sources.values())
    assert mixed_documents(docs).columns == docs.columns


def test_mix_spreads_long_documents(spark):
    rng = np.random.default_rng(8)
    sizes = np.minimum(3000, 20 * rng.pareto(1.1, 2400) + 1).astype(int).tolist()
    rows = spark.createDataFrame([(i, "w " * n, "abc"[i % 3]) for i, n in enumerate(sizes)],
                                 "doc_id bigint, text string, source string")
    further = np.zeros(len(sizes))
    for seed in range(3):
        got = mix_sources(rows, seed=seed).collect()
        for source in "abc":
            of = [r for r in got if r["source"] == source]
            rate = of[0]["target"] / of[0]["source_size"]
            # Rounding leaves at most one copy too many or too few at any length, so at most the longest document.
            assert abs(sum(r["taken"] for r in of) - of[0]["target"]) <= max(r["size"] for r in of)
            assert all(r["copies"] in (math.floor(rate), math.ceil(rate)) for r in of)
            for r in of:
                further[r["doc_id"]] += (r["copies"] - rate) / 3
    # Long documents are taken as often as short ones.
    longest = np.argsort(sizes)[::-1]
    assert abs(further[longest[:300]].mean()) < 0.03 and abs(further[longest[300:]].mean()) < 0.03


def test_mix_draws_for_each_text_without_ids(spark):
    rows = spark.range(6000).select(
        F.lit(None).cast("bigint").alias("doc_id"), F.concat(F.lit("word"), "id").alias("text"),
        F.when(F.col("id") < 3000, "a").otherwise("b").alias("source"))
    for r in mix_sources(rows).groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken")).collect():
        assert abs(r["taken"] / r["target"] - 1) < 0.1


def plain_odds(vocabulary, word):
    """Log odds of a word by plain dictionaries: shared counts of word kinds, then each class's own."""
    def counted(size, number):
        n, total, free = Counter(), Counter(), Counter()
        for w, *counts in vocabulary:
            for i in range(len(w)):
                context = w[max(0, i + 1 - size):i]
                n[context, w[i]] += number(counts)
                total[context] += number(counts)
        for (context, _), value in n.items():
            free[context] += min(value, 0.75)
        return n, total, free

    tables = [counted(size, lambda _: 1) for size in range(1, 7)] + [counted(7, lambda c: c[0]), counted(7, lambda c: c[1])]

    def likely(i, at, backoff=0.0):
        if at < 0:
            return 1 / 256
        context = word[max(0, i + 1 - min(at + 1, 7)):i]
        n, total, free = tables[at]
        shorter = likely(i, min(at, 6) - 1)
        if total[context] + backoff == 0:
            return shorter
        return (max(n[context, word[i]] - 0.75, 0) + (free[context] + backoff) * shorter) / (total[context] + backoff)

    return sum(math.log(likely(i, 6, 20.0) / likely(i, 7, 20.0)) for i in range(len(word)))


def test_empty_tables_give_no_rows(spark, docs):
    none = docs.limit(0)
    for operator in (exact_duplicate_texts, near_duplicate_texts, pack_documents, find_personal_data, mix_sources,
                     without_exact_duplicates, without_near_duplicates):
        assert operator(none).isEmpty()
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).isEmpty()
