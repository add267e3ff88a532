"""Find secrets in texts by reading assignments.

Three plain patterns (named assignments, access keys and long hexadecimal runs)
give base spans.  A small lexer then reads source and configuration syntax into
name-literal pairs, follows constants from name to name, and scores each literal
by the names it is assigned to.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from tickgrid.llm.textscan import slices

# Kinds in the order that breaks ties between spans with one start.
KINDS = ("assign", "access", "hex", "literal")

# Base patterns: a sensitive word with its value, an access key, a hexadecimal run.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ASSIGN_WORDS = (b"password", b"passwd", b"secret", b"token", b"api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

# One statement: a name, an assignment mark, then literals and names joined by +, or a bare value.
# Names and values have any length: a run of name characters is read from its start only, and
# possessive matching reads each value once.  Quoted text may hold escapes.
QUOTED = r"""(?:"(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+')"""
PATH = r"[A-Za-z_][A-Za-z0-9_.]*+"
BARE = r"""[^\s"',;(){}\[\]]"""
MORE = rf"(?:[ \t]*+\+[ \t]*+(?:{QUOTED}|{PATH}))"
STATEMENT = re.compile(
    r"""(?<![A-Za-z0-9_.\-])[0-9.\-]*+(?P<name>[A-Za-z_][A-Za-z0-9_.\-]*+)["']?\]?[ \t]*+(?::=|=>|[:=])[ \t]*+"""
    rf"""(?:(?P<joined>{QUOTED}{MORE}*+|{PATH}{MORE}++(?!{BARE}))|(?P<bare>{BARE}++))""",
    re.A,
)
PART = re.compile(rf""""((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|({PATH})""", re.A)
# A bare value made of plain words is the name of something; a secret without quotes has digits between its letters.
REFERENCE = re.compile(r"[A-Za-z_]++[0-9]{0,2}(?:\.[A-Za-z_]++[0-9]{0,2})*+", re.A)

# Weights of the words within a name: how strongly each says that the value is a secret.
NAME_WEIGHTS = {
    "password": 3.0, "passwd": 3.0, "pwd": 3.0, "passphrase": 3.0, "secret": 3.0, "credential": 3.0, "credentials": 3.0,
    "token": 2.5, "apikey": 3.0, "bearer": 2.5, "auth": 1.5, "private": 1.5, "access": 1.0, "api": 1.0, "key": 1.5,
    "signing": 1.0, "encryption": 1.0, "salt": 1.5, "license": 0.5,
}
# Words that mark a value as a sample or a template.  Short ones count as whole words only, as long keys hold them by chance.
SAMPLE = re.compile(r"(?i:example|changeme|placeholder)|(?<![A-Za-z])(?i:your|none|null|true|false)(?![a-z])|x{4}|X{4}|\*{4}|<|\$\{|\{\{")
NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", re.A)
LIMIT = 4.0


def entropy(value: str) -> float:
    """Bits per character of a value's own character frequencies."""
    n = len(value)
    return -sum(c / n * math.log2(c / n) for c in Counter(value).values()) if n else 0.0


def name_score(name: str) -> float:
    """Sum of the weights of a name's words, however they are joined."""
    return sum(NAME_WEIGHTS.get(w.lower(), 0.0) for w in NAME_WORD.findall(name))


def literal_score(value: str) -> float:
    """How much a value looks like a secret: 0 for short or sample values, up to 3."""
    if len(value) < 8 or " " in value or SAMPLE.search(value):
        return 0.0
    kinds = sum(bool(re.search(p, value)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return min(3.0, entropy(value) / 2 + (kinds >= 3) * 0.5)


@dataclass
class Statement:
    """An assignment: its name, the spans of its own literals, and the names that its value refers to."""

    name: str
    literals: list[tuple[int, int]]
    names: list[str]


def statements(text: str) -> list[Statement]:
    """All assignments of a text in order.  Calls, attribute paths and plain names are references, not literals."""
    found = []
    for m in STATEMENT.finditer(text):
        literals, names = [], []
        if m["bare"]:
            start, end = m.span("bare")
            if REFERENCE.fullmatch(m["bare"]) or text[end : end + 1] in ("(", "["):
                names.append(m["bare"])
            else:
                literals.append((start, end))
        else:
            for p in PART.finditer(text, *m.span("joined")):
                if p.lastindex == 3:
                    names.append(p[3])
                elif p[p.lastindex]:
                    literals.append(p.span(p.lastindex))
        found.append(Statement(m["name"], literals, names))
    return found


def links(found: list[Statement]) -> list[list[int]]:
    """Statements that each one refers to: the last one before it that sets the name, else the first after it."""
    first: dict[str, int] = {}
    for i, s in enumerate(found):
        first.setdefault(s.name, i)
    last: dict[str, int] = {}
    out = []
    for i, s in enumerate(found):
        out.append([last.get(n, first.get(n, i)) for n in s.names])
        last[s.name] = i
    return out


def assigned_literals(text: str) -> list[tuple[int, int, float]]:
    """Spans of literals with the best score of the names they reach, wherever these stand.

    ``password = k`` scores the literal of ``k`` by ``password``, also if ``k`` is set
    further down.  Statements are visited from the most telling name on and once each, so
    that time grows with the text.  Literals joined to one value are scored as a whole,
    or each for itself if the whole doesn't look like a secret.
    """
    found = statements(text)
    scores = [name_score(s.name) for s in found]
    linked = links(found)
    seen, best = [False] * len(found), []
    for root in sorted((i for i, score in enumerate(scores) if score), key=lambda i: (-scores[i], -i)):
        ahead, reached = [root], []
        while ahead:
            i = ahead.pop()
            if not seen[i]:
                seen[i] = True
                reached += found[i].literals
                ahead += linked[i]
        reached.sort()
        whole = literal_score("".join(text[s:e] for s, e in reached))
        for s, e in reached:
            value = whole or literal_score(text[s:e])
            if value:
                best.append((s, e, scores[root] + value))
    return best


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """All spans of a text as (start, kind number, end), sorted; ends are exclusive code points."""
    spans = [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    if "=" in text or ":" in text:
        low = text.encode("utf-8", "surrogatepass").lower()
        if any(w in low for w in ASSIGN_WORDS):
            spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
        if any(w.encode() in low for w in NAME_WEIGHTS):
            spans += [(s, 3, e) for s, e, score in assigned_literals(text) if score >= LIMIT]
    return sorted(spans)


def secret_spans(docs: DataFrame) -> DataFrame:
    """Spans of likely secrets in the whole text of every row of ``docs`` (doc_id, text).

    Returns doc_id and ``spans``, an array of (kind, start_at, end_at) in text order.
    Rows stay one to one; a null or empty text has no spans, and columns other
    than doc_id and text are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item = pa.struct([("kind", pa.string()), ("start_at", pa.int64()), ("end_at", pa.int64())])
        for batch in slices(batches):
            found = [[{"kind": KINDS[k], "start_at": s, "end_at": e} for s, k, e in find_spans(t)] if t else []
                     for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(item))], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans array<struct<kind: string, start_at: bigint, end_at: bigint>>")
