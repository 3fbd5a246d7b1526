"""Pack tokenized documents into fixed-length training sequences with little padding.

Each document is cut into full sequences and one remainder.  Only the counts of
the remainders' lengths reach the driver, at most one number per length.  There
a subset-sum search over a bitset picks, for each sequence, the set of lengths
that comes closest to its capacity; a pattern found is used as often as the
counts allow.  The pieces then find their places by their rank among the pieces
of equal length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.ordinals import with_positions
from panelcast.session import ensure_checkpoint_dir

CAPACITY = 1024
END_OF_DOCUMENT = 0
# How the vocabulary splits text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_CACHED_WORDS = 1_000_000
_CHUNK = 1 << 20
_SPACES = re.compile(r"\s ")
_BREAK = re.compile(r"\S (?=\S)")


class WordEncoder(dict):
    """Token ids of text, as little-endian 32-bit bytes, remembered by word.

    No token spans a space that follows a visible character, so a text splits
    there into words that encode on their own.
    """

    def __init__(self, ranks: bytes):
        super().__init__()
        pairs = (line.split() for line in ranks.splitlines() if line)
        self._encode = tiktoken.Encoding("words", pat_str=SPLIT, special_tokens={}, mergeable_ranks={
            base64.b64decode(token): int(rank) for token, rank in pairs}).encode_ordinary

    def _ids(self, text: str) -> bytes:
        return array("I", self._encode(text)).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        self[word] = ids = self._ids(" " + word)
        return ids

    def encode(self, text: str) -> bytes:
        out, start = [], 0
        while start < len(text):
            cut = _BREAK.search(text, start + _CHUNK) if len(text) - start > _CHUNK else None
            end = cut.end() - 1 if cut else len(text)
            part = text[start:end]
            if part.endswith(" ") or _SPACES.search(part):
                out.append(self._ids(part))
            else:
                first, *words = part.split(" ")
                out.append(self._ids(first))
                out += map(self.__getitem__, words)
            start = end
        return b"".join(out)


_encoders: dict[int, WordEncoder] = {}


def _cut(ranks: bytes, capacity: int, keep_ids: bool):
    """Tokenize documents and cut each into pieces of at most ``capacity`` tokens."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = zlib.crc32(ranks)
        encoder = _encoders.get(key) or _encoders.setdefault(key, WordEncoder(ranks))
        end = array("I", [END_OF_DOCUMENT]).tobytes()
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * keep_ids
        kinds = [pa.int64()] * 5 + [pa.binary()] * keep_ids
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                ids = encoder.encode(text.as_py() or "") + end
                for at in range(0, len(ids), 4 * capacity):
                    piece = ids[at:at + 4 * capacity]
                    rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4)
                                + (piece,) * keep_ids)
                held += len(ids) * keep_ids
                if held > 8 << 20 or len(rows) > 20_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
    return cut


def _fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length to put in a sequence so that least of it stays empty.

    Bit s of a bitset says that some pieces add up to s.  One bitset is kept
    per length tried, to trace the best sum back.  The longest piece is always
    in, so that long pieces do not pile up.
    """
    longest = max(counts)
    room = capacity - longest
    sums, steps = 1, []
    for length in sorted(counts, reverse=True):
        number = min(counts[length] - (length == longest), room // length)
        # Steps of 1, 2, 4, ... and a rest reach every number of pieces up to all.
        step = 1
        while number > 0 and not sums >> room & 1:
            taken = min(number, step)
            step *= 2
            steps.append((length, taken, sums))
            sums |= sums << length * taken & (1 << room + 1) - 1
            number -= taken
        if sums >> room & 1:
            break
    left, chosen = sums.bit_length() - 1, {longest: 1}
    for length, taken, before in reversed(steps):
        if not before >> left & 1:
            left -= length * taken
            chosen[length] = chosen.get(length, 0) + taken
    return chosen


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """Patterns that place every piece: how often each is used, and its pieces by length."""
    counts, plan = {k: n for k, n in counts.items() if n}, []
    while counts:
        chosen = _fullest(counts, capacity)
        times = min(counts[length] // number for length, number in chosen.items())
        plan.append((times, chosen))
        for length, number in chosen.items():
            counts[length] -= times * number
            if not counts[length]:
                del counts[length]
    return plan


def _place(plan: list[tuple[int, dict[int, int]]]):
    """Turn a piece's rank among equal lengths into its sequence and offset."""
    runs: dict[int, list[tuple[int, int, int, int]]] = {}
    upto: dict[int, int] = {}
    first = 0
    for times, chosen in plan:
        offset = 0
        for length, number in chosen.items():
            runs.setdefault(length, []).append((upto.get(length, 0), first, number, offset))
            upto[length] = upto.get(length, 0) + times * number
            offset += length * number
        first += times
    tables = {length: np.array(rows, np.int64).T for length, rows in runs.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            ranks = batch.column("rank").to_numpy()
            sequence, offset = np.empty_like(ranks), np.empty_like(ranks)
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                begins, firsts, numbers, offsets = tables[length]
                run = np.searchsorted(begins, ranks[rows], side="right") - 1
                copy, within = np.divmod(ranks[rows] - begins[run], numbers[run])
                sequence[rows], offset[rows] = firsts[run] + copy, offsets[run] + within * length
            kept = batch.drop_columns(["rank"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sequence), pa.array(offset)],
                                             [*kept.schema.names, "sequence_id", "offset"])
    return place


def pack_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   ranks_path: str | None = None, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Tokenize all documents, end each with id 0 and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (the document's tokens
    before it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence,
    and with ``keep_ids`` the ids themselves.  A null or empty text is a piece
    of one token.  Repeated rows are packed each for itself, other columns are
    ignored, and an empty table gives no rows.  ``ranks_path`` names the rank
    file of a byte-level vocabulary, by default in the folder TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    schema = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
    schema += ", ids binary" * keep_ids
    pieces = (docs.select(docs[id_column].cast("bigint").alias("id"), docs[text_column].alias("text"))
              .mapInArrow(_cut(ranks, capacity, keep_ids), schema)
              .withColumn("number", F.monotonically_increasing_id()).checkpoint())
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    parts = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // 8)
    ranked = with_positions(pieces, "length", parts, F.col("number"), "rank").drop("number")
    placed = ranked.mapInArrow(_place(packing_plan(counts, capacity)),
                               schema + ", sequence_id bigint, offset bigint")
    return placed.withColumnRenamed("doc_id", id_column)
