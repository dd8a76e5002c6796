"""Find secrets in text by reading assignments.

Source code and configuration give secrets away by the names they are assigned
to.  The scan reads ``name = value`` pairs in the common notations, follows
constants from one name to the next, and reports literals that end up under a
sensitive name.  Key formats that need no name are found as well.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Span(NamedTuple):
    start: int
    end: int
    kind: str


#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "literal")

#: A sensitive name followed directly by its value; values of six characters or more count.
_DIRECT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_SENSITIVE = re.compile(r"passw(?:or)?d|secret|token|api_?key", re.IGNORECASE | re.ASCII)
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

#: ``name = value``, ``name: value``, ``"name": "value"``, ``name := value`` or ``name => value``.
_ASSIGNMENT = re.compile(r"""(?<![\w.$-])(?P<name>[A-Za-z_][\w.-]*+)["']?\]?[ \t]*+(?:=>|:=|=(?!=)|:(?![:/]))[ \t]*+
    (?P<value>"(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'|\$\{[A-Za-z_][\w.-]*+\}|[^\s"',;(){}\[\]<>]++)""", re.VERBOSE | re.ASCII)
#: ``$NAME`` or ``${NAME}``.
_REFERENCE = re.compile(r"\$(?:([A-Za-z_]\w*)|\{([A-Za-z_][\w.-]*)\})", re.ASCII)
#: An unquoted name, also of an attribute; without a digit it is code rather than a key.
_NAME = re.compile(r"[A-Za-z_]+(?:\.\w+)*|[A-Za-z_]\w*(?:\.[A-Za-z_]\w*)+", re.ASCII)
#: An address without a user, a password or parameters.
_ADDRESS = re.compile(r"[a-z][a-z0-9+.-]*://[^\s@?]*", re.IGNORECASE | re.ASCII)
_NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+")
#: How strongly each part of a name suggests a secret.
NAME_SCORES = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 0.8, "apikey": 1.0,
    "credential": 0.8, "credentials": 0.8, "private": 0.5, "access": 0.3, "auth": 0.4, "api": 0.4, "key": 0.4,
}
#: Parts that say the value is about a secret rather than a secret.
HARMLESS_PARTS = {"length", "size", "count", "name", "type", "url", "path", "file", "policy", "expiry", "limit"}
_PLACEHOLDER = re.compile(r"^(?:x+|\*+|\.+|your.*|change.?me|example.*|none|null|true|false|test)$", re.IGNORECASE)
THRESHOLD = 1.2


def name_score(name: str) -> float:
    """How likely a name holds a secret, from 0 to 1."""
    parts = [part.lower() for part in _NAME_PARTS.findall(name)]
    if not parts or parts[-1] in HARMLESS_PARTS:
        return 0.0
    return min(1.0, sum(NAME_SCORES.get(part, 0.0) for part in set(parts)))


def literal_score(literal: str) -> float:
    """How much a literal looks like a generated value, from 0 to 1: its bits of entropy over 40."""
    if len(literal) < 6 or _PLACEHOLDER.match(literal) or any(c.isspace() for c in literal):
        return 0.0
    counts = Counter(literal)
    bits = -sum(n * math.log2(n / len(literal)) for n in counts.values())
    return min(1.0, bits / 40)


def _is_code(text: str, start: int, end: int) -> bool:
    """Whether an unquoted value is a name, a call or an element of something, and no literal."""
    return text[end:end + 1] in ("(", "[") or _NAME.fullmatch(text, start, end) is not None


def _follow_constants(text: str) -> Iterator[Span]:
    """Literals whose name, or a name they are passed on to, is sensitive.

    A name stands for its last value before the place of use or, if it has none there, for all its later ones.
    """
    assignments = list(_ASSIGNMENT.finditer(text))
    scores = [name_score(match["name"]) for match in assignments]
    if not any(scores):
        return
    named: dict[str, list[int]] = defaultdict(list)
    for number, match in enumerate(assignments):
        named[match["name"]].append(number)
    last: dict[str, int] = {}
    literals: dict[int, tuple[int, int]] = {}
    sources: dict[int | str, list[int | str]] = dict(named)
    for number, match in enumerate(assignments):
        start, end = match.span("value")
        quoted = text[start] in "\"'"
        if quoted:
            start, end = start + 1, end - 1
        reference = _REFERENCE.fullmatch(text, start, end)
        name = reference[1] or reference[2] if reference else None if quoted else match["value"]
        if name in last:
            sources[number] = [last[name]]
        elif name in named:
            sources[number] = [name]
        is_plain = not quoted and _is_code(text, start, end) or _ADDRESS.fullmatch(text, start, end)
        if (number not in sources or not reference and name not in last) and not is_plain:
            literals[number] = (start, end)
        last[match["name"]] = number
    reached: set[int | str] = set()
    for first in sorted(range(len(scores)), key=lambda number: -scores[number]):
        open_ends: list[int | str] = [first] if scores[first] else []
        while open_ends:
            at = open_ends.pop()
            if at in reached:
                continue
            reached.add(at)
            open_ends += sources.get(at, ())
            if at in literals:
                start, end = literals[at]
                if scores[first] + literal_score(text[start:end]) >= THRESHOLD:
                    yield Span(start, end, "literal")


def find_secrets(text: str | None) -> list[Span]:
    """All secrets in a text, by start and kind; positions count characters.

    ``assign`` spans cover name and value, the others the secret alone.
    """
    if not text:
        return []
    spans = [Span(*m.span(), "access") for m in _ACCESS_KEY.finditer(text)]
    spans += [Span(*m.span(), "hex") for m in _HEX.finditer(text)]
    if "=" in text or ":" in text:
        if _SENSITIVE.search(text):
            spans += [Span(*m.span(), "assign") for m in _DIRECT.finditer(text) if len(m[2]) >= 6]
        spans += _follow_constants(text)
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def _join(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def scan_documents(documents: DataFrame) -> DataFrame:
    """``doc_id``, spans of each kind counted, all ``spans`` as text, and a digest of the spans without ``literal``.

    Every document has a row; null and empty texts have no spans.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_secrets(text.as_py()) for text in batch.column("text")]
            plain = [[s for s in spans if s.kind != "literal"] for spans in found]
            counts = {f"n_{kind}": pa.array([sum(s.kind == kind for s in spans) for spans in found], pa.int64())
                      for kind in KINDS}
            followed = counts.pop("n_literal")
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), **counts,
                "base_sha256": pa.array([hashlib.sha256(_join(s).encode()).hexdigest() for s in plain], pa.string()),
                "spans": pa.array([_join(s) for s in found], pa.string()), "n_literal": followed})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_literal long")


def redact(text: str, mark: str = "[SECRET]") -> str:
    """The text with each secret, or run of overlapping ones, replaced by ``mark``."""
    pieces, done = [], 0
    for span in find_secrets(text):
        if span.start >= done:
            pieces += [text[done:span.start], mark]
        done = max(done, span.end)
    return "".join(pieces) + text[done:]


def redact_documents(documents: DataFrame) -> DataFrame:
    """All documents and columns, with the secrets in ``text`` replaced; a null text stays null."""
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(redact, na_action="ignore")

    return documents.withColumn("text", clean("text"))
