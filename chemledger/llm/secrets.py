"""Find credentials written into texts.

Three fixed shapes are always reported: values assigned to password-like words, access key
ids and long hexadecimal runs. On top, source and configuration syntax is read as
name-literal pairs. A name that is assigned another name takes over its literal, however far
back it was set, and a literal is reported when the names it reaches are sensitive and it
looks like a credential rather than a placeholder.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("assign", "access", "hex", "named")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

# name = "literal", name: literal, "name": 'literal', name := other_name, --name=literal, name = """literal"""
_PAIR = re.compile(r"""(?<![\w$])(?<![A-Za-z_][.-])["']?([A-Za-z_][\w.-]*+)["']?[ \t]*(?::=|=>|=|:)[ \t]*"""
                   r"""(?:\"{3}((?:(?!\"{3})[\s\S])*+)\"{3}|'{3}((?:(?!'{3})[\s\S])*+)'{3}|"""
                   r""""([^"\n]*)"|'([^'\n]*)'|([^\s"',;#(){}\[\]]+))""", re.ASCII)
_BARE = 6  # the group of values without quotes
_JOINED = re.compile(r"""\s*\+\s*(?:"([^"\n]*)"|'([^'\n]*)')""")
# <name>literal</name>, key="name" value="literal"
_ELEMENT = re.compile(r"""<([A-Za-z_][\w.-]*)>([^<>\n]*)</|\b(?:key|name)="([\w.-]+)"[ \t]+value="([^"\n]*)\"""", re.ASCII)
_ATTRIBUTE = re.compile(r"[A-Za-z_]+(?:\.[A-Za-z_]+)+")
_NAME = re.compile(r"[A-Za-z_][\w.]*", re.ASCII)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+")
# How strongly a part of a name speaks for a secret; 1 is enough.
NAME_WEIGHTS = {"password": 1, "passwd": 1, "pwd": 1, "pass": 1, "passphrase": 1, "secret": 1, "token": 1, "credential": 1,
                "credentials": 1, "apikey": 1, "key": 0.5, "api": 0.5, "private": 0.5, "access": 0.5, "auth": 0.5,
                "client": 0.5, "signing": 0.5, "encryption": 0.5, "public": -1, "id": -0.5, "name": -1, "url": -1}
# A whole literal that is filled in later, or made of placeholder words only.
_PLACEHOLDER = re.compile(
    r"(?i)<.*>|\$\{.*\}|%\(.*\)[a-z]?|(?:your|my|example|change|dummy|placeholder|xxx|test)"
    r"(?:[-_.]?(?:your|my|example|change|dummy|placeholder|x|test|passphrase|password|passwd|pass|pwd|secret|token|"
    r"credentials?|api|key|private|access|auth|client|user|name|value|string|here|this|me|it|in|production))*+"
    r"[-_.]?\d{0,3}[-_.!]?")


def name_score(name: str) -> float:
    """Sum of the weights of a name's parts, as in ``dbPassword`` or ``API_KEY``."""
    return sum(NAME_WEIGHTS.get(part.lower(), 0) for part in _PART.findall(name))


def looks_secret(literal: str) -> bool:
    """At least 8 characters without spaces, mixed enough, and no placeholder."""
    if len(literal) < 8 or re.search(r"\s", literal) or _PLACEHOLDER.fullmatch(literal):
        return False
    counts = Counter(literal).values()
    bits = -sum(c / len(literal) * math.log2(c / len(literal)) for c in counts)
    return bits >= 2.5 and bool(re.search(r"[\d\W_]", literal))


def _assignments(text: str):
    """``(name, start, end, literal)`` of every name that is given a literal, in order.

    A name takes over the literal of a constant set earlier, and joined strings are one literal.
    A call, an item or an attribute of something is no literal; its name is forgotten.
    """
    known: dict[str, tuple[int, int, str]] = {}
    for m in _PAIR.finditer(text):
        name, value, (start, end) = m[1], m[m.lastindex], m.span(m.lastindex)
        if m.lastindex == _BARE:
            if value in known and _NAME.fullmatch(value):
                start, end, value = known[value]
            elif text[end:end + 1] in ("(", "[") or _ATTRIBUTE.fullmatch(value):
                known.pop(name, None)
                continue
        else:
            more = _JOINED.match(text, m.end())
            parts = [value]
            while more:
                parts.append(more[more.lastindex])
                end = more.end(more.lastindex)
                more = _JOINED.match(text, more.end())
            value = "".join(parts)
        known[name] = start, end, value
        yield name, start, end, value
    for m in _ELEMENT.finditer(text):
        yield m[m.lastindex - 1], *m.span(m.lastindex), m[m.lastindex]


def named_literals(text: str) -> list[tuple[int, int]]:
    """Spans of literals that sensitive names are given, directly or through other names."""
    return sorted({(start, end) for name, start, end, literal in _assignments(text)
                   if name_score(name) >= 1 and looks_secret(literal)})


def secret_spans(text: str | None) -> list[tuple[int, int, str]]:
    """All ``(start, end, kind)`` in code points, by start and then by kind."""
    text = text or ""
    spans = [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    spans += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    if "=" in text or ":" in text or "</" in text:
        spans += [(*span, "named") for span in named_literals(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, an array of ``(start, end, kind)``.

    Offsets are code points, the end exclusive. A null text has no spans; other columns are
    ignored and repeated rows give repeated results.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    def scan(batches):
        for batch in batches:
            spans = [[dict(zip(("start", "end", "kind"), s)) for s in secret_spans(t)]
                     for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(span))],
                                             names=["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {id_type}, spans array<struct<start: long, end: long, kind: string>>")
