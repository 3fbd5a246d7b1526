"""Fill in the middle: rearrange texts so that a model learns to write what stands between two given ends.

A text is cut at two places into prefix, middle and suffix, which are then put
in another order behind marks.  The text travels as pieces of a bounded number
of units, keyed by document and place.  One shuffle brings a document's pieces
together in the order of the rearranged text; a sort inside each task brings
them back to that of the original.  Texts of any length thus pass through tasks
piece by piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.words import slices, text_buffer

MARKS = {"prefix": b"<P>", "suffix": b"<S>", "middle": b"<M>"}
ORDERS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
# Of 100 documents, how many are rearranged, and how many of those begin with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20
PIECE_UNITS = 4096

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[b for b in range(128) if chr(b).isalpha()]] = True
_SECTION = {mark: place for place, mark in enumerate((MARKS["prefix"], MARKS["middle"], MARKS["suffix"]))}
# Original places count up section by section.
_SECTION_STEP = 1 << 40

_HEADING = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint"
_PIECES = f"row bigint, place bigint, piece binary, {_HEADING}"


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _schema(*added: str) -> pa.Schema:
    """Arrow types of a table of pieces, with string columns added."""
    kinds = {"piece": pa.binary(), "form": pa.string()}
    names = [column.split()[0] for column in _PIECES.split(", ")]
    return pa.schema([(n, kinds.get(n, pa.int64())) for n in names] + [(n, pa.string()) for n in added])


def _unit_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where each unit begins: a run of letters A to Z in either case, or any other code point."""
    starts = data & 0xC0 != 0x80
    letters = _LETTER[data]
    starts[1:] &= ~(letters[1:] & letters[:-1])
    starts[bounds[:-1][np.diff(bounds) > 0]] = True
    return np.flatnonzero(starts)


def _cut(seed: int, piece_units: int):
    """Cut texts in three and emit their pieces with their places in the rearranged text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = _schema()
        for batch in batches:
            for part in slices(batch, "text"):
                data, bounds = text_buffer(part.column("text"))
                starts = _unit_starts(data, bounds)
                first = np.searchsorted(starts, bounds).tolist()
                edges = np.r_[starts, len(data)]
                rows = []
                for i, (row, doc_id) in enumerate(zip(part.column("row").to_pylist(), part.column("id").to_pylist())):
                    a, n = first[i], first[i + 1] - first[i]
                    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
                    h1, h2, h3, h4 = (int(digest[at:at + 8], 16) for at in (0, 8, 16, 24))
                    low, high = sorted((a + h1 % (n + 1), a + h2 % (n + 1)))
                    text = data[bounds[i]:bounds[i + 1]].tobytes()
                    if not text or h3 % 100 >= REARRANGED or any(mark in text for mark in MARKS.values()):
                        form, heading = "plain", (None, None)
                        runs = [(None, a, a + n)]
                    else:
                        form = "spm" if h4 % 100 < SUFFIX_FIRST else "psm"
                        sections = {"prefix": (a, low), "middle": (low, high), "suffix": (high, a + n)}
                        heading = tuple(int(np.count_nonzero(data[edges[b]:edges[e]] & 0xC0 != 0x80))
                                        for b, e in (sections["prefix"], sections["middle"]))
                        runs = [(MARKS[name], *sections[name]) for name in ORDERS[form]]
                    pieces = []
                    for mark, begin, end in runs:
                        pieces += [mark] if mark else []
                        pieces += [data[edges[at]:edges[min(at + piece_units, end)]].tobytes()
                                   for at in range(begin, end, piece_units)]
                    rows.append((row, 0, pieces[0] if pieces else b"", doc_id, n, form, *heading))
                    rows += [(row, place, piece, *[None] * 5) for place, piece in enumerate(pieces[1:], 1)]
                yield _batch(rows, schema)
    return cut


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 1,
                   piece_units: int = PIECE_UNITS) -> DataFrame:
    """Rearrange texts as prefix, suffix, middle (form ``psm``) or suffix, prefix, middle (``spm``).

    The cuts and the form follow from a hash of ``seed`` and the id.  A text
    that is empty or holds a mark stays as it is (``plain``), as does one in
    ten of the others.

    Returns the rearranged texts as pieces: ``row`` (a number per input row),
    ``place``, ``piece`` (UTF-8) and, on the first piece of each document only,
    its ``doc_id``, ``n`` (units), ``form``, ``prefix_chars`` and
    ``middle_chars``.  A document's pieces follow each other in one partition;
    ``assembled`` makes whole texts of them.  Marks are pieces of their own.
    Null counts as an empty text, and all null ids hash alike.  Repeated rows
    are rearranged each for itself, other columns are ignored, and an empty
    table gives no rows.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), docs[id_column].cast("bigint").alias("id"),
                       docs[text_column].alias("text"))
    return (rows.mapInArrow(_cut(seed, piece_units), _PIECES)
            .repartition("row").sortWithinPartitions("row", "place"))


def _put_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read rearranged texts and give each piece its place in the original text.

    A heading row comes before the text: what is known of the document, and the
    digest of the rearranged text, which is complete only after its last piece.
    """
    schema = _schema("output_sha256")
    number, heading, digest, section = None, None, hashlib.sha256(), 0
    for batch in batches:
        rows = []
        for row, place, piece, *about in zip(*(column.to_pylist() for column in batch.columns)):
            if row != number:
                if heading:
                    rows.append((number, -1, b"", *heading, digest.hexdigest()))
                number, heading, digest, section = row, about, hashlib.sha256(), 0
            digest.update(piece)
            if heading[2] != "plain" and piece in _SECTION:
                section = _SECTION[piece]
            else:
                rows.append((row, section * _SECTION_STEP + place, piece, *[None] * 6))
        if rows:
            yield _batch(rows, schema)
    if heading:
        yield _batch([(number, -1, b"", *heading, digest.hexdigest())], schema)


def restored(pieces: DataFrame) -> DataFrame:
    """Rebuild the original texts from the pieces that ``fill_in_middle`` returns, by their marks and form alone.

    Returns pieces again, now in the order of the original text.  The first one
    of each document is empty and has one more column, ``output_sha256``, the
    digest of the rearranged text.
    """
    return pieces.mapInArrow(_put_back, f"{_PIECES}, output_sha256 string").sortWithinPartitions("row", "place")


def assembled(pieces: DataFrame, keep_text: bool = False) -> DataFrame:
    """One row per document of a table of pieces: what its first piece says, ``sha256`` and, on request, its ``text``.

    The digest takes a text piece by piece; only with ``keep_text`` does a task
    hold a whole text.
    """
    about = [c for c in pieces.columns if c not in ("row", "place", "piece")]
    schema = (pieces.limit(0).select(*about, F.lit("").alias("sha256"), *[F.lit("").alias("text")] * keep_text)).schema

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, number, heading, digest, held = None, None, None, hashlib.sha256(), []

        def finished() -> tuple:
            return (*heading, digest.hexdigest(), *[b"".join(held).decode()] * keep_text)

        for batch in batches:
            kinds = kinds or pa.schema([*(batch.schema.field(c) for c in about), pa.field("sha256", pa.string()),
                                        *[pa.field("text", pa.string())] * keep_text])
            rows = []
            for row, _, piece, *values in zip(*(column.to_pylist() for column in batch.columns)):
                if row != number:
                    if heading:
                        rows.append(finished())
                    number, heading, digest, held = row, values, hashlib.sha256(), []
                digest.update(piece)
                if keep_text:
                    held.append(piece)
            if rows:
                yield _batch(rows, kinds)
        if heading:
            yield _batch([finished()], kinds)
    return pieces.mapInArrow(assemble, schema)
