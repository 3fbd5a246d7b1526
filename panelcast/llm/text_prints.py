"""Document fingerprints from the words that follow common words (SpotSigs).

Articles, prepositions and the like stand all over running text, but hardly in
menus, tables and other page furniture.  Each such anchor and the next content
words after it form a signature.  A fingerprint is the set of a text's
signatures, so it changes only where the text does.

Fingerprints are compared by the share of signatures they have in common.  They
are partitioned by set length first: sets from partitions that are not
neighbours cannot reach the least likeness of interest and are never compared.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.llm.words import LETTERS, hash_words, mix, slices

# Common words of English, German, French and Spanish.
ANCHORS = """
the of and to a in is that it for was on with as be by this are at from an or not have but
der die und in den von zu das mit sich des für auf im ist nicht dem ein eine als auch es an aus
de la le et les des en un du une que est pour qui dans par sur au pas avec ce il plus ne se
el y los se del las por con no una su para es al lo como más o pero sus
""".split()
CHAIN_WORDS = 3
# In a text with fewer anchors than this, every word is one.
FEWEST_ANCHORS = 4
LEAST = 0.05

_HALF = np.uint64(32)


@dataclass
class Prints:
    """Sorted signatures of a batch of texts: ``keys`` hold the text's place above 32 bits of signature."""

    keys: np.ndarray
    lengths: np.ndarray


def _anchor_hashes() -> np.ndarray:
    return np.unique(hash_words(pa.array([" ".join(ANCHORS)]), LETTERS).hashes)


def signatures(texts: pa.Array, chain: int = CHAIN_WORDS) -> Prints:
    """The set of signatures of each text; see ``compare_texts`` for short and odd ones."""
    words = hash_words(texts, LETTERS)
    h, first = words.hashes, words.first
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    common = np.isin(h, _anchor_hashes())
    content = np.flatnonzero(~common)
    after = np.searchsorted(content, np.arange(len(h)), side="right")
    end = np.searchsorted(content, first[1:])[text]
    weights = mix(np.arange(1, chain + 2, dtype=np.uint64)) | np.uint64(1)
    signature = h * weights[0]
    for i in range(chain):
        at = np.flatnonzero(after + i < end)
        signature[at] += h[content[after[at] + i]] * weights[i + 1]
    anchors = common & (after + chain <= end)
    few = np.bincount(text[anchors], minlength=len(first) - 1) < FEWEST_ANCHORS
    anchors |= few[text]
    keys = (text[anchors].astype(np.uint64) << _HALF) | (mix(signature[anchors]) >> _HALF)
    wordless = [(i << 32) | zlib.crc32(value.encode()) for i in np.flatnonzero(np.diff(first) == 0).tolist()
                if (value := texts[i].as_py())]
    keys = np.unique(np.r_[keys, np.array(wordless, np.uint64)])
    return Prints(keys, np.bincount((keys >> _HALF).astype(np.int64), minlength=len(first) - 1))


def written(prints: Prints) -> list[str]:
    """Each set as text: its signatures in ascending order, eight hexadecimal digits each."""
    digits = prints.keys.astype(np.uint32).astype(">u4").tobytes().hex()
    ends = np.cumsum(prints.lengths) * 8
    return [digits[a:b] for a, b in zip(np.r_[0, ends[:-1]].tolist(), ends.tolist())]


def likeness(a: Prints, b: Prints, least: float = LEAST) -> np.ndarray:
    """Share of common signatures of each pair of sets; 0 where it is below ``least``, 1 for two empty sets.

    Partitions grow by a factor of ``1 / least``, so sets that are alike enough
    lie in the same or in neighbouring ones.
    """
    low, high = np.minimum(a.lengths, b.lengths), np.maximum(a.lengths, b.lengths)
    partition = [np.floor(np.log(np.maximum(n, 1)) / -np.log(least)) for n in (low, high)]
    compared = (partition[1] - partition[0] <= 1) & (low >= least * high)
    mine, theirs = (p.keys[compared[(p.keys >> _HALF).astype(np.int64)]] for p in (a, b))
    common = np.bincount((np.intersect1d(mine, theirs, assume_unique=True) >> _HALF).astype(np.int64), minlength=len(low))
    share = common / np.maximum(a.lengths + b.lengths - common, 1)
    return np.where(high == 0, 1.0, np.where(share >= least, share, 0.0))


def compare_texts(rows: DataFrame, text_column: str = "text", others: tuple[str, ...] = (),
                  least: float = LEAST) -> DataFrame:
    """Fingerprint a text column, and compare it with other text columns of the same row.

    Adds ``fingerprint`` and, for each of ``others``, ``<column>_fingerprint``
    and ``near_<column>``, the likeness of both fingerprints (0 below
    ``least``).  The text columns themselves are dropped; added columns replace
    input columns of the same names.

    Case and punctuation don't count.  A text with few anchors has every word
    as one; a text without words has a checksum as its only signature, and an
    empty or null text has none.  Two empty texts are alike.  Repeated rows are
    treated each for itself, and an empty table gives no rows.
    """
    texts = [text_column, *others]
    added = "fingerprint string" + "".join(f", {c}_fingerprint string, near_{c} double" for c in others)
    new = StructType.fromDDL(added)
    dropped = {c.lower() for c in [*texts, *new.names]}
    kept = [F.col(f"`{c}`") for c in rows.columns if c.lower() not in dropped]
    packed = rows.select(F.struct(F.lit(0).alias("_"), *kept).alias("row"),
                         *[F.col(f"`{c}`").alias(f"text{i}") for i, c in enumerate(texts)])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text0"):
                first, *rest = (signatures(part.column(f"text{i}")) for i in range(len(texts)))
                out = [part.column("row"), pa.array(written(first), pa.string())]
                for other in rest:
                    out += [pa.array(written(other), pa.string()), pa.array(likeness(first, other, least))]
                yield pa.RecordBatch.from_arrays(out, ["row", *new.names])

    done = packed.mapInArrow(compare, StructType(packed.select("row").schema.fields + new.fields))
    return done.select("row.*", *new.names).drop("_")
