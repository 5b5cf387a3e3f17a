"""Secrets in text: fixed token shapes, and literals assigned to sensitive names.

Two scans run over each whole text. The first finds three fixed shapes. The
second reads the text as source or configuration: it cuts lines into
name-literal pairs (`name = "literal"`, `name: literal`, `"name": "literal"`,
`export NAME=literal`), follows constants (`key = BASE` takes the literal last
given to `BASE`, also through joins such as `BASE + "x"`), and scores each
literal by how sensitive its target's name is and how random it looks. Under a
name such as `password` any literal counts, under `key` or `access` a random one.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "literal")

_either = lambda word: "".join(f"[{c.upper()}{c}]" for c in word)
_NAMES = "|".join([_either("password"), _either("passwd"), _either("secret"), _either("token"), _either("api") + "_?" + _either("key")])
_ASSIGN = re.compile(rf"""(?:{_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

_NAME = r"[A-Za-z_][A-Za-z0-9_.-]*+"
#: A name, its sign, and the start of an expression up to the end of the line.
_PAIR = re.compile(rf"""(?<![A-Za-z0-9_.-])(["']?)({_NAME})\1[ \t]*(?::=|=>|[:=])(?![=/])[ \t]*(?=[^\s])""")
_TERM = re.compile(rf""""([^"\n]*)"|'([^'\n]*)'|({_NAME})(?![A-Za-z0-9+/=_.-])|([^\s"',;(){{}}\[\]]+)""")
_PLUS = re.compile(r"[ \t]*\+[ \t]*")

#: How much the parts of a name say about a secret in its value.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "pwd": 0.9, "passphrase": 1.0, "secret": 1.0, "token": 0.8, "apikey": 1.0, "credential": 0.9, "credentials": 0.9, "private": 0.6, "auth": 0.6, "key": 0.5, "access": 0.3, "signature": 0.4, "dsn": 0.5}
#: A name must be so sensitive, and with the randomness of its literal reach this score.
LEAST_SENSITIVITY = 0.3
LEAST_SCORE = 1.0
LEAST_LENGTH = 6
#: Shorter literals look less random, in proportion.
FULL_LENGTH = 16

_DIGITS, _HEX_DIGITS = re.compile(r"[0-9]+"), re.compile(r"[0-9a-f]+|[0-9A-F]+")
_WORD = re.compile(r"[A-Z]?[a-z]{3,}|[A-Z]{4,}")


@dataclass(frozen=True)
class Span:
    kind: str
    start: int
    end: int
    score: float


def base_spans(text: str) -> list[Span]:
    """The three fixed shapes, leftmost and without overlaps within a kind."""
    found = [Span("assign", m.start(), m.end(), 1.0) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    found += [Span("access", m.start(), m.end(), 1.0) for m in _ACCESS.finditer(text)]
    return found + [Span("hex", m.start(), m.end(), 1.0) for m in _HEX.finditer(text)]


def sensitivity(name: str) -> float:
    """Sum of what a name's parts say; `dbPassword`, `DB_PASSWORD` and `db.password` are alike."""
    parts = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name).lower()
    parts = re.split(r"[_.-]+", parts.replace("api_key", "apikey").replace("api-key", "apikey"))
    return min(1.0, sum(SENSITIVE.get(p, 0.0) for p in parts))


@lru_cache(maxsize=1024)
def expected_entropy(length: int, letters: int) -> float:
    """Mean entropy, in bits a character, of random strings of `length` over an alphabet of `letters`."""
    log = lambda k: math.lgamma(length + 1) - math.lgamma(k + 1) - math.lgamma(length - k + 1) - k * math.log(letters) + (length - k) * math.log1p(-1 / letters)
    return -letters * math.fsum(math.exp(log(k)) * k / length * math.log2(k / length) for k in range(1, length))


def randomness(literal: str) -> float:
    """From 0 to 1: entropy of the characters over that of random ones, less for words and short literals.

    Digits and hex digits are measured against their own alphabets, all else against 64 characters.
    """
    n = len(literal)
    if n < 2:
        return 0.0
    bits = -sum(k / n * math.log2(k / n) for k in Counter(literal).values())
    letters = 10 if _DIGITS.fullmatch(literal) else 16 if _HEX_DIGITS.fullmatch(literal) else 64
    in_words = sum(m.end() - m.start() for m in _WORD.finditer(literal)) / n
    return min(1.0, bits / expected_entropy(min(n, 256), letters)) * (1 - 0.7 * in_words**2) * min(1.0, n / FULL_LENGTH)


def is_literal(text: str, start: int, end: int) -> bool:
    """Whether a value is a literal, and no placeholder or name of something else.

    Without quotes, a value of letters only is one where it fills the line after `=`, as in `NAME=value`.
    """
    literal = text[start:end]
    if end - start < LEAST_LENGTH or len(set(literal)) < 4 or literal[0] in "$<{":
        return False
    return text[start - 1] in "\"'" or bool(re.search(r"[0-9+/=_-]", literal)) or (text[start - 1] == "=" and text[end : end + 1] in ("", "\n", "\r"))


def literal_spans(text: str) -> list[Span]:
    """Literals that reach a sensitive name, directly or through constants.

    The span is that of the literal where it stands in the text. A name keeps
    the literals it was last given. Placeholders (`${...}`, `<...>`, `xxx`,
    words of one repeated character) and literals of under six characters don't count.
    """
    known: dict[str, int] = {}
    # For each pair the parts of its value: spans, and the numbers of earlier pairs whose values it takes.
    values: list[list[tuple[int, int] | int]] = []
    weights: list[float] = []
    for pair in _PAIR.finditer(text):
        parts: list[tuple[int, int] | int] = []
        at = pair.end()
        while term := _TERM.match(text, at):
            kind = term.lastindex
            parts.append(known[term[3]] if kind == 3 and term[3] in known else term.span(kind))
            joined = _PLUS.match(text, term.end())
            if not joined:
                break
            at = joined.end()
        if parts:
            known[pair[2]] = len(values)
            values.append(parts)
            weights.append(sensitivity(pair[2]))

    # From the last pair back, each value passes its name's weight on to what it takes.
    strongest: dict[tuple[int, int], float] = {}
    for parts, k in zip(reversed(values), reversed(range(len(values)))):
        if weights[k] >= LEAST_SENSITIVITY:
            for part in parts:
                if isinstance(part, int):
                    weights[part] = max(weights[part], weights[k])
                else:
                    strongest[part] = max(strongest.get(part, 0.0), weights[k])
    scores = {span: weight + randomness(text[slice(*span)]) for span, weight in strongest.items() if is_literal(text, *span)}
    return [Span("literal", *span, round(score, 3)) for span, score in scores.items() if score >= LEAST_SCORE]


def find_secrets(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """`id_column` and `spans`: array of (kind, start, end, score), by start, then kind as in `KINDS`.

    Positions are code points, the end exclusive. Null and empty texts have no
    spans; rows with equal ids stay apart; other columns are left out.
    """
    rows = documents.select(F.col(id_column), F.col(text).alias("text"))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
    place = {kind: k for k, kind in enumerate(KINDS)}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in batch.column(1):
                whole = value.as_py() or ""
                spans = base_spans(whole) + literal_spans(whole)
                found.append([vars(s) for s in sorted(spans, key=lambda s: (s.start, place[s.kind], s.end))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], names=[id_column, "spans"])

    kind = rows.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(scan, f"`{id_column}` {kind}, spans array<struct<kind: string, start: bigint, end: bigint, score: double>>")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by shape, all spans as text, and a digest of the fixed shapes'."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    fixed = F.filter("spans", lambda s: s["kind"] != "literal")
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(text(fixed), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"), count("literal"))
