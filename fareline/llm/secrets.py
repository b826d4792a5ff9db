"""Finding and redacting secrets in texts.

One Aho-Corasick pass over a text finds the keywords that credentials carry;
regular expressions run only anchored at such a hit.  Tokens whose last six
characters hold a checksum of the rest count only when it agrees, so a
look-alike is not reported.  Long hexadecimal runs carry no keyword and are
found by their own expression.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "github", "npm")
BASE_KINDS = KINDS[:3]
SPANS_TYPE = "array<struct<kind:string,start:long,end:long>>"

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{32,}")
CHECKED_TOKEN = re.compile(r"(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def checksum62(body: str) -> str:
    """The six base-62 digits of a token body's CRC-32."""
    n, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        n, d = divmod(n, 62)
        digits = BASE62[d] + digits
    return digits


def _is_secret(kind: str, m: re.Match) -> bool:
    if kind == "assign":
        return len(m[2]) >= 8
    if kind == "access":
        return len(m[0]) >= 16
    return checksum62(m[1]) == m[2]


def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    words = [(w, "assign", ASSIGNMENT) for w in ("password", "passwd", "secret", "token", "apikey", "api_key")]
    words += [("akia", "access", ACCESS_KEY), ("npm_", "npm", CHECKED_TOKEN)]
    words += [(f"gh{c}_", "github", CHECKED_TOKEN) for c in "pousr"]
    for word, kind, pattern in words:
        automaton.add_word(word, (len(word), kind, pattern))
    automaton.make_automaton()
    return automaton


def spans_of(text: str, keywords: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """(start, index of kind, end) of each secret in a text, in order; ends are exclusive."""
    lowered = text.lower()
    if len(lowered) != len(text):  # a few letters lower to two characters, which would shift positions
        lowered = text.translate(ASCII_LOWER)
    found = [(m.start(), KINDS.index("hex"), m.end()) for m in HEX_RUN.finditer(text)]
    free = dict.fromkeys(KINDS, 0)  # where the next match of a kind may start
    for last, (length, kind, pattern) in keywords.iter(lowered):
        start = last - length + 1
        if start >= free[kind] and (m := pattern.match(text, start)):
            free[kind] = m.end()
            if _is_secret(kind, m):
                found.append((start, KINDS.index(kind), m.end()))
    return sorted(found)


def secret_spans(text: Column | str) -> Column:
    """The secrets of a text as an array of (kind, start, end), ordered by start and kind.

    Positions count code points and ends are exclusive.  Matches of one kind
    never overlap and are taken from the left.  A null or empty text gives an
    empty array.
    """
    @F.arrow_udf(SPANS_TYPE)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        keywords = _keywords()
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        for texts in batches:
            yield pa.array(
                [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in spans_of(t, keywords)] if t else []
                 for t in (x.as_py() for x in texts)], pa.list_(kind))

    return spans(text)


def redact_secrets(documents: DataFrame, text: str = "text", mark: str = "<redacted>") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mark``.

    Overlapping secrets are replaced as one.  All rows and all other columns
    stay as they are, and so do texts without a secret and null texts.
    """
    @F.arrow_udf("string")
    def redacted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        keywords = _keywords()
        for texts in batches:
            out = []
            for t in (x.as_py() for x in texts):
                parts, at = [], 0
                for start, _, end in spans_of(t, keywords) if t else ():
                    if start >= at:
                        parts += [t[at:start], mark]
                    at = max(at, end)
                out.append("".join([*parts, t[at:]]) if parts else t)
            yield pa.array(out, pa.string())

    return documents.withColumn(text, redacted(text))


def span_digest(documents: DataFrame) -> DataFrame:
    """Per document: counts by kind, all spans as text and a digest of the keyword and hex spans.

    ``documents`` holds doc_id and text; every row gives one row.
    """
    written = lambda spans: F.concat_ws(",", F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    of_kind = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    return documents.select("doc_id", secret_spans("text").alias("found")).select(
        "doc_id",
        *[F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(written(of_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"),
    )
