"""Personal data in text, by anchor expansion.

One pass of an Aho-Corasick automaton finds the anchors: at-signs, plus signs,
digits, address schemes and words that announce an account.  Small parsers then
expand each anchor to the left and right and check what they find.  Text
without anchors costs only the pass.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

# In the order in which spans are listed; the last two add to the base kinds.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "account")

SCHEMES = ("http://", "https://", "ftp://")
ACCOUNT_CUES = ("account", "acct", "iban")

_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")
_URL_REST = re.compile(r"[^\s<>\"']*[^\s<>\"'.,;:!?)]")
_ACCOUNT_NUMBER = re.compile(r"(?i:\s*(?:no\.?|number|nr\.?))?[\s:#]{0,3}([A-Z]{0,4}[0-9][A-Z0-9 -]{4,40}[0-9])(?![A-Za-z0-9])")

_anchors = ahocorasick.Automaton()
for _kind, _texts in (("email", "@"), ("phone", "+"), ("number", "0123456789"),
                      ("url", SCHEMES), ("account", [f(c) for c in ACCOUNT_CUES for f in (str, str.upper, str.title)])):
    for _text in _texts:
        _anchors.add_word(_text, (_kind, len(_text)))
_anchors.make_automaton()


def _luhn(digits: str) -> bool:
    """The check sum of card numbers: every second digit from the right is doubled."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _local_start(text: str, at: int, least: int) -> int:
    """Where the run of characters allowed before an at-sign begins."""
    size = 64
    while True:
        low = max(least, at - size)
        stops = [m.end() for m in _NOT_LOCAL.finditer(text, low, at)]
        if stops:
            return stops[-1]
        if low == least:
            return least
        size *= 8


def find_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Start and end of all personal data in a text, by kind, in code points.

    Within a kind spans don't overlap, and the leftmost wins.  A candidate that
    fails its check is passed over as a whole.
    """
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    done = dict.fromkeys((*KINDS, "ip"), 0)
    for last, (anchor, size) in _anchors.iter(text):
        at = last + 1 - size
        if anchor == "number":
            if at >= done["ip"]:
                run = _DOTTED.match(text, at)
                done["ip"] = run.end()
                parts = run.group().split(".")
                start = at
                for i in range(0, len(parts) - 3, 4):
                    address = parts[i:i + 4]
                    end = start + sum(map(len, address)) + 3
                    if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in address):
                        found["ip"].append((start, end))
                    start = end + 1
            if at >= done["card"]:
                card = _CARD.match(text, at)
                done["card"] = card.end() if card else at + 1
                if card:
                    digits = _NOT_DIGIT.sub("", card.group())
                    if 13 <= len(digits) <= 19 and _luhn(digits):
                        found["card"].append(card.span())
        elif at < done[anchor]:
            continue
        elif anchor == "email":
            start = _local_start(text, at, done["email"])
            domain = _DOMAIN.match(text, at + 1) if start < at else None
            if domain:
                found["email"].append((start, domain.end()))
                done["email"] = domain.end()
            else:
                done["email"] = at + 1
        elif anchor == "phone":
            phone = _PHONE.match(text, at)
            if phone:
                done["phone"] = phone.end()
                if 9 <= len(_NOT_DIGIT.sub("", phone.group())) <= 15:
                    found["phone"].append(phone.span())
        elif anchor == "url":
            rest = _URL_REST.match(text, last + 1)
            if rest:
                found["url"].append((at, rest.end()))
                done["url"] = rest.end()
        else:
            number = _ACCOUNT_NUMBER.match(text, last + 1)
            if number and len(_NOT_DIGIT.sub("", number.group(1))) >= 6:
                found["account"].append(number.span(1))
                done["account"] = number.end()
    return found


def _listed(found: dict[str, list[tuple[int, int]]], kinds: tuple[str, ...]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind in kinds for start, end in found[kind])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [find_spans(text.as_py() or "") for text in batch.column("text")]
        base = [hashlib.sha256(_listed(s, BASE_KINDS).encode()).hexdigest() for s in spans]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), *(pa.array([len(s[kind]) for s in spans], pa.int64()) for kind in KINDS),
             pa.array(base, pa.string()), pa.array([_listed(s, KINDS) for s in spans], pa.string())],
            ["id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find e-mail addresses, IP addresses, card and phone numbers, web addresses and account numbers.

    Returns one row per input row: the id, the number of spans of each kind,
    ``spans`` (``kind:start:end`` in code points, by kind and start) and
    ``base_sha256``, a digest of the first four kinds' spans.  Null and empty
    texts have none.  Other columns are ignored; an empty table gives no rows.
    """
    schema = ", ".join(["id bigint", *(f"n_{kind} bigint" for kind in KINDS), "base_sha256 string, spans string"])
    return (docs.select(docs[id_column].cast("bigint").alias("id"), docs[text_column].alias("text"))
            .mapInArrow(_search, schema).withColumnRenamed("id", id_column))
