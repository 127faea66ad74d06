"""Finding secrets in texts, among them credentials that only their parts together give away.

Strong patterns are reported wherever they occur. A short password, a
random-looking string, a login name or an endpoint means little by itself:
such weak candidates are reported only where complementary parts, of which
one is a secret, lie within one scope.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import read_table

NAMES = r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
ASSIGN = re.compile(NAMES + r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ASSIGN_LENGTH = 12
#: Strong kinds besides assignments, with their least length written into the pattern.
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "password", "random", "login", "endpoint")
#: Weak candidates: kind, the part of a credential that it would be, pattern (its first group is the span).
WEAK = (
    ("password", "secret", re.compile(r"\b(?:password|passwd|pwd|pass|secret)[\"']?\x20*[:=]\x20*[\"']?([^\s\"',;]{4,})", re.I | re.A)),
    ("random", "secret", re.compile(r"(?<![A-Za-z0-9+/])([A-Za-z0-9+/]{32,}={0,2})(?![A-Za-z0-9+/])")),
    ("login", "identifier", re.compile(r"\b(?:user(?:_?name)?|login|client_?id|account)[\"']?\x20*[:=]\x20*[\"']?([^\s\"',;]{3,})", re.I | re.A)),
    ("endpoint", "endpoint", re.compile(r"\b((?:https?|ftp|ssh|jdbc|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)(?::[a-z]+)?://[^\s\"'<>]+|(?:\d{1,3}\.){3}\d{1,3}:\d{2,5})", re.I | re.A)),
)
PART = {"assign": "secret", "hex": "secret", "access": "identifier"} | {kind: part for kind, part, _ in WEAK}
#: What a run of letters and digits must have to look random.
DIGIT, CAPITAL = re.compile(r"[0-9]"), re.compile(r"[A-Z]")
#: Characters between the starts of parts that can belong together.
SCOPE = 300
#: What a text must contain to have any span: a strong pattern or a weak secret. RE2 looks for it in whole columns.
ANY_SECRET = (
    r"AKIA[A-Z0-9]{14}|[0-9a-f]{16}|(?i:" + NAMES + r"[A-Za-z0-9+/_.=-]{12})"
    r"|(?i:\b(password|passwd|pwd|pass|secret)[\"']?\x20*[:=])|[A-Za-z0-9+/]{32}"
)

Span = tuple[int, int, str]


def linked(parts: list[Span]) -> list[Span]:
    """The parts that have a complement within the scope: a secret beside an identifier or an endpoint."""
    starts = {p: sorted(s for s, _, kind in parts if PART[kind] == p) for p in ("secret", "identifier", "endpoint")}

    def near(start: int, part: str) -> bool:
        found = starts[part]
        return bisect_left(found, start - SCOPE) < bisect_right(found, start + SCOPE)

    return [
        x
        for x in parts
        if (near(x[0], "identifier") or near(x[0], "endpoint") if PART[x[2]] == "secret" else near(x[0], "secret"))
    ]


def find_secrets(text: str) -> list[Span]:
    """Start, end and kind of every secret, by start and kind; positions are code points.

    Strong spans of one kind don't overlap. A weak candidate inside a strong
    span is left out.
    """
    strong = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LENGTH]
    strong += [(*m.span(), kind) for kind, pattern in (("access", ACCESS), ("hex", HEX)) for m in pattern.finditer(text)]
    taken = sorted(strong)
    weak = []
    for kind, _, pattern in WEAK:
        for start, end in (m.span(1) for m in pattern.finditer(text)):
            if kind == "random" and not (DIGIT.search(text, start, end) and CAPITAL.search(text, start, end)):
                continue
            at = bisect_right(taken, (end,))
            if not any(s < end and start < e for s, e, _ in taken[max(0, at - len(KINDS)) : at]):
                weak.append((start, end, kind))
    kept = set(linked(strong + weak)) if weak else set()
    return sorted({*strong, *(x for x in weak if x in kept)}, key=lambda x: (x[0], KINDS.index(x[2]), x[1]))


SPAN = T.StructType().add("start", T.IntegerType()).add("end", T.IntegerType()).add("kind", T.StringType())
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))


def secrets_of(texts: pa.Array) -> list[list[tuple[int, int, str]]]:
    hit = pc.match_substring_regex(texts, ANY_SECRET)
    return [find_secrets(text.as_py()) if is_hit.as_py() else [] for text, is_hit in zip(texts, hit, strict=True)]


@F.arrow_udf(T.ArrayType(SPAN))
def secret_spans(texts: pa.Array) -> pa.Array:
    return pa.array([[dict(zip(("start", "end", "kind"), x, strict=True)) for x in spans] for spans in secrets_of(texts)], SPANS)


def with_secrets(docs: DataFrame, name: str = "secrets") -> DataFrame:
    """``docs`` plus a column ``name`` with the spans in each text, in place of one that has that name. A null text has none."""
    return docs.withColumn(name, secret_spans(F.coalesce("text", F.lit(""))))


def blanked(text: str, spans: list[tuple[int, int, str]]) -> str:
    """``text`` with every span replaced by its kind in square brackets; of overlapping spans the first names the kind."""
    out, at = [], 0
    for start, end, kind in spans:
        if end > at:
            out += [text[at : max(at, start)], f"[{kind}]"] if start >= at else []
            at = end
    return "".join([*out, text[at:]])


@F.arrow_udf(T.StringType())
def without_secrets(texts: pa.Array) -> pa.Array:
    found = secrets_of(texts)
    return pa.array([blanked(text.as_py(), spans) if spans else text.as_py() for text, spans in zip(texts, found, strict=True)], pa.string())


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret replaced by its kind in square brackets; nothing else changes, and null texts stay null."""
    return docs.withColumn("text", without_secrets("text"))


def joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in all documents. No rows are shuffled."""
    found = with_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    of = lambda *kinds: F.filter("secrets", lambda x: x["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(joined(of(*KINDS[:3])), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )
