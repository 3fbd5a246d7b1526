"""Rearranged texts against a plain version, and the round trip."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from panelcast.llm.fill_in_middle import assembled, fill_in_middle, restored

# Made up for the tests: marks inside texts, runs of letters over piece borders, long and repeated texts.
TEXTS = [None, "", "a", "é", "Fill in the middle, 3 times!\n", "has <P> inside", "<S", "<", "P> x <M", "word " * 3000,
         "x" * 20_000, "日本語 text ünd émojis 🙂🙂 end"]
ROWS = [(i * 7 + k, text) for k in range(12) for i, text in enumerate(TEXTS, 20 * k)] + [(1, "a b"), (1, "a b"), (None, "a b c")]


def plain_version(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    n = len(units)
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    if h[3] % 100 < 20:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("piece_units", [3, 4096])
def test_rearranged_texts_match_a_plain_version_and_are_restored(spark, piece_units):
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in ROWS], "doc_id bigint, text string, piece string, row int")
    pieces = fill_in_middle(docs.repartition(5), piece_units=piece_units)
    want = [plain_version(*row) for row in ROWS]
    got = assembled(pieces, keep_text=True).collect()
    assert sorted((tuple(r)[:5] + (r["text"],) for r in got), key=repr) == sorted(want, key=repr)
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}
    back = assembled(restored(pieces), keep_text=True).collect()
    assert sorted(((r["doc_id"], r["text"]) for r in back), key=repr) == sorted(((i, t or "") for i, t in ROWS), key=repr)
    assert (sorted((r["output_sha256"] for r in back)) == sorted(r["sha256"] for r in got)
            == sorted(hashlib.sha256(w[5].encode()).hexdigest() for w in want))


def test_no_documents_give_no_rows(spark):
    pieces = fill_in_middle(spark.range(0).select(F.col("id").alias("doc_id"), F.lit("x").alias("text")))
    assert assembled(restored(pieces)).isEmpty()
