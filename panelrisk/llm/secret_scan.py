"""Secret scan over whole texts through a trigram inverted index.

Every rule's regular expression is reduced to a Boolean query over trigrams that
any match must contain. Each block of texts gets posting lists (trigram -> rows)
for the trigrams that the rules ask for; a rule's query intersects and unites
them, and only the candidate rows are scanned with the expression. A rule without
mandatory trigrams scans every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as sre
from re import _parser as sre_parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.llm.store import read
from panelrisk.llm.words import utf8


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``shortest`` characters."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)
RULES = BASE_RULES + (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
SPANS = "array<struct<kind:string,start:int,end:int>>"
BLOCK_BYTES = 4 << 20
MOST_STRINGS = 64
FOLD = np.arange(256, dtype=np.uint32)
FOLD[ord("A"):ord("Z") + 1] += 32

# A query is None (any text), a trigram, or ("all" | "any", queries).
Query = None | bytes | tuple


def _all(queries: list[Query]) -> Query:
    queries = [q for q in queries if q is not None]
    return ("all", queries) if queries else None


def _any(queries: list[Query]) -> Query:
    return None if any(q is None for q in queries) else ("any", queries)


def _of_strings(strings: set[str]) -> Query:
    """At least one of the strings occurs; case is folded for A-Z."""
    raws = [s.encode().lower() for s in strings]
    return _any([_all([r[i:i + 3] for i in range(len(r) - 2)]) for r in raws])


def trigram_query(pattern: str) -> Query:
    """The trigrams that any text with a match of ``pattern`` must contain."""
    strings, queries = _needs(sre_parser.parse(pattern))
    return _all([*queries, _of_strings(strings)])


def _needs(nodes) -> tuple[set[str], list[Query]]:
    """What a sequence needs: the strings that may end it, and queries for what stands before."""
    strings, queries = {""}, []

    def then(options: set[str] | None) -> None:
        nonlocal strings
        if options is None or len(strings) * len(options) > MOST_STRINGS:
            queries.append(_of_strings(strings))
            strings = options if options is not None and len(options) <= MOST_STRINGS else {""}
        else:
            strings = {a + b for a, b in product(strings, options)}

    for kind, value in nodes:
        if kind is sre.LITERAL:
            then({chr(value)})
        elif kind is sre.IN and all(k is sre.LITERAL for k, _ in value):
            then({chr(v) for _, v in value})
        elif kind in (sre.SUBPATTERN, sre.BRANCH):
            parts = [_needs(x) for x in (value[1] if kind is sre.BRANCH else [value[-1]])]
            if all(not q for _, q in parts):
                then(set().union(*(s for s, _ in parts)))
            else:
                then(None)
                queries.append(_any([_all([*q, _of_strings(s)]) for s, q in parts]))
        elif kind in (sre.MAX_REPEAT, sre.MIN_REPEAT):
            least, most, inner = value
            inner_strings, inner_queries = _needs(inner)
            if (least, most) == (0, 1) and not inner_queries:
                then(inner_strings | {""})
            else:
                then(None)
                if least:
                    queries.append(_all([*inner_queries, _of_strings(inner_strings)]))
        elif kind is not sre.AT:
            then(None)
    return strings, queries


def _trigrams(query: Query) -> set[bytes]:
    if isinstance(query, bytes):
        return {query}
    return set().union(*map(_trigrams, query[1])) if query else set()


def _code(trigram: bytes) -> int:
    return int.from_bytes(trigram, "big")


def postings(raws: list[bytes], wanted: np.ndarray) -> dict[int, np.ndarray]:
    """Rows that contain each wanted trigram; a text may be listed for one that straddles its end."""
    data = FOLD[np.frombuffer(b"\n".join(raws) + b"\n\n", np.uint8)]
    codes = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    at = np.flatnonzero(wanted[codes])
    ends = np.cumsum([len(r) + 1 for r in raws])
    pairs = np.unique((codes[at].astype(np.uint64) << np.uint64(32)) | np.searchsorted(ends, at, "right").astype(np.uint64))
    trigrams, first = np.unique(pairs >> np.uint64(32), return_index=True)
    rows = (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return dict(zip(trigrams.tolist(), np.split(rows, first[1:]), strict=True)) if len(pairs) else {}


def candidates(query: Query, lists: dict[int, np.ndarray], n: int) -> np.ndarray:
    """Rows of a block of ``n`` texts that satisfy the query."""
    if query is None:
        return np.arange(n)
    if isinstance(query, bytes):
        return lists.get(_code(query), np.empty(0, np.int64))
    combine = np.intersect1d if query[0] == "all" else np.union1d
    return reduce(combine, (candidates(q, lists, n) for q in query[1]))


def _blocks(raws: list[bytes]) -> Iterator[tuple[int, int]]:
    start = size = 0
    for i, raw in enumerate(raws):
        size += len(raw)
        if size >= BLOCK_BYTES:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(raws):
        yield start, len(raws)


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and ``spans`` of every row: kind, start and end (code points, end exclusive).

    Matches of one rule don't overlap; those of different rules may. Spans are in
    order of start, then of the rules. Null and empty texts have none, repeated rows
    are scanned alike, other columns are ignored.
    """
    queries = [trigram_query(r.pattern) for r in rules]
    wanted = np.zeros(1 << 24, bool)
    needed = sorted(map(_code, set().union(*map(_trigrams, queries))))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted[needed] = True
        patterns = [re.compile(r.pattern, re.ASCII) for r in rules]
        for batch in batches:
            raws = utf8(batch.column(1))
            found: list[list[tuple]] = [[] for _ in raws]
            for start, end in _blocks(raws):
                block = raws[start:end]
                lists = postings(block, wanted)
                for k, rule in enumerate(rules):
                    for row in candidates(queries[k], lists, len(block)).tolist():
                        for m in patterns[k].finditer(block[row].decode()):
                            if len(m[rule.group]) >= rule.shortest:
                                found[start + row].append((m.start(), k, m.end()))
            spans = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(x)] for x in found]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=[key, "spans"])

    rows = docs.select(key, text)
    return rows.mapInArrow(scan, f"`{key}` {rows.schema[key].dataType.simpleString()}, spans {SPANS}")


def _listed(spans) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, a digest of their spans, and all spans."""
    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["kind"].isin([r.kind for r in BASE_RULES]))
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [(F.size(spans) - F.size(F.array_remove(kinds, r.kind))).cast("long").alias(f"n_{r.kind}") for r in BASE_RULES]
    return scan_secrets(read(spark, folder, "documents")).select(
        "doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans"))
