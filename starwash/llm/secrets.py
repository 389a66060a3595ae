"""Secret scanning with a trigram inverted index.

From each rule's regular expression a Boolean query over trigrams is derived: every text
that the expression can match satisfies it. The texts of a batch form an index segment with
a posting list for each trigram that some query names; lists are intersected and united as
the query says, and only the candidates are searched with the expression itself. A rule
whose expression has no mandatory trigram is searched in every text. Segments are built
where the rows lie, so the scan moves no text between executors and knows no hot key.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import product
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwash.llm.words import pieces, sha256_of

# kind -> (expression, length of the whole match at least, (group, its length at least))
RULES: dict[str, tuple[str, int, tuple[int, int]]] = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 0, (2, 6)),
    "access": (r"AKIA[A-Z0-9]+", 20, (0, 0)),
    "hex": (r"[0-9a-f]{24,}", 0, (0, 0)),
    "code_host": (r"gh[opsur]_[A-Za-z0-9]{36,}", 0, (0, 0)),
    "chat_token": (r"xox[abeprs]-[A-Za-z0-9-]{10,}", 0, (0, 0)),
    "maps_key": (r"AIza[A-Za-z0-9_-]{35}", 0, (0, 0)),
    "web_token": (r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, (0, 0)),
    "private_key": (r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----", 0, (0, 0)),
}
BASE_KINDS = ("assign", "access", "hex")
SPANS = "array<struct<kind:string,start:int,end:int>>"
_MOST_STRINGS = 64

Query = list[list[frozenset[str]]]
"""All of: one of: every trigram of a set. An empty list holds for every text."""


def trigram_query(pattern: str) -> Query:
    """The trigrams, lower-cased, that any match of ``pattern`` must contain."""
    return _query_of(_parser.parse(pattern))


def _strings(node) -> set[str] | None:
    """The strings that a piece of a pattern matches, or ``None`` if they are not few."""
    kind, arg = node
    if kind is op.LITERAL:
        return {chr(arg).lower()}
    if kind is op.IN and all(k is op.LITERAL for k, _ in arg):
        return {chr(c).lower() for _, c in arg}
    if kind is op.SUBPATTERN:
        return _joined(arg[-1])
    if kind is op.BRANCH:
        found = [_joined(x) for x in arg[1]]
        return None if None in found else set().union(*found)
    if kind is op.MAX_REPEAT and arg[1] <= 8:
        one = _joined(arg[2])
        runs = one and [{"".join(x) for x in product(one, repeat=n)} for n in range(arg[0], arg[1] + 1)
                        if len(one) ** n <= _MOST_STRINGS]
        return set().union(*runs) if runs and len(runs) == arg[1] - arg[0] + 1 else None
    return None


def _joined(nodes) -> set[str] | None:
    out = {""}
    for node in nodes:
        found = _strings(node)
        if found is None or len(out) * len(found) > _MOST_STRINGS:
            return None
        out = {a + b for a in out for b in found}
    return out


def _query_of(nodes) -> Query:
    query: Query = []
    run = {""}

    def close() -> None:
        sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in run}
        if frozenset() not in sets:
            query.append([s for s in sets if not any(t < s for t in sets)])

    for node in nodes:
        found = _strings(node)
        if found is not None and len(run) * len(found) <= _MOST_STRINGS:
            run = {a + b for a in run for b in found}
            continue
        close()
        run = found or {""}
        kind, arg = node
        if kind is op.SUBPATTERN:
            query += _query_of(arg[-1])
        elif kind is op.MAX_REPEAT and arg[0]:
            query += _query_of(arg[2])
    close()
    return query


class Scanner:
    """The compiled rules, with the trigrams that their queries name."""

    def __init__(self, rules: dict[str, tuple[str, int, tuple[int, int]]]):
        self.rules = [(kind, re.compile(p, re.ASCII), whole, group, trigram_query(p))
                      for kind, (p, whole, group) in rules.items()]
        named = sorted({t for *_, query in self.rules for any_of in query for s in any_of for t in s if t.isascii()})
        self.number = {t: i + 1 for i, t in enumerate(named)}
        self.slot = np.zeros(1 << 24, np.uint8 if len(named) < 256 else np.uint16)
        for t, i in self.number.items():
            self.slot[int.from_bytes(t.encode(), "big")] = i
        self.lower = np.arange(256, dtype=np.uint32)
        self.lower[65:91] += 32

    def postings(self, texts) -> dict[int, np.ndarray]:
        """Sorted positions of the texts that hold each named trigram."""
        b = self.lower[texts.data]
        if len(b) < 3:
            return {}
        found = self.slot[(b[:-2] << 16) | (b[1:-1] << 8) | b[2:]]
        at = np.flatnonzero(found)
        owner = texts.owners(at)
        inside = at + 3 <= texts.bounds[owner + 1]
        pairs = np.unique(found[at[inside]].astype(np.int64) * len(texts) + owner[inside])
        names, cut = np.unique(pairs // len(texts), return_index=True)
        return dict(zip(names.tolist(), np.split(pairs % len(texts), cut[1:])))

    def candidates(self, query: Query, lists: dict[int, np.ndarray], n: int) -> np.ndarray:
        left = np.arange(n)
        none = np.zeros(0, np.int64)
        for any_of in query:
            union = none
            for trigrams in any_of:
                both = left
                for t in trigrams:
                    if t in self.number:
                        both = np.intersect1d(both, lists.get(self.number[t], none), assume_unique=True)
                union = np.union1d(union, both)
            left = union
        return left

    def spans(self, column: pa.Array) -> list[list[dict]]:
        """The matches in each text by start, then in the order of the rules; offsets count code points."""
        out: list[list[tuple]] = [[] for _ in range(len(column))]
        for texts in pieces(column):
            lists, strings = self.postings(texts), {}
            for order, (kind, pattern, whole, (group, least), query) in enumerate(self.rules):
                for i in map(int, self.candidates(query, lists, len(texts))):
                    if i not in strings:
                        strings[i] = texts.data[texts.bounds[i]: texts.bounds[i + 1]].tobytes().decode()
                    for m in pattern.finditer(strings[i]):
                        if m.end() - m.start() >= whole and m.end(group) - m.start(group) >= least:
                            out[texts.first + i].append((m.start(), order, m.end(), kind))
        return [[{"kind": k, "start": a, "end": b} for a, _, b, k in sorted(found)] for found in out]


@lru_cache(maxsize=2)
def _scanner(rules: tuple) -> Scanner:
    return Scanner(dict(rules))


def find_secrets(docs: DataFrame, rules: dict = RULES, text: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with the column ``into``: every span of a secret in ``text``, in order.

    Offsets count code points, ends are exclusive; spans of different kinds may overlap.
    NULL and empty texts have none. All rows and other columns stay as they are; a column
    already named ``into`` is replaced.
    """
    rest = docs.drop(into)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema] + [f"`{into}` {SPANS}"])
    key = tuple(rules.items())
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches):
        for batch in batches:
            found = _scanner(key).spans(batch.column(batch.schema.get_field_index(text)))
            yield pa.RecordBatch.from_arrays(batch.columns + [pa.array(found, kind)], names=batch.schema.names + [into])

    return rest.mapInArrow(run, schema)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the basic kinds, and all spans."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")).drop("text")
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))

    def label(s):
        return F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(k).alias(f"n_{k}") for k in BASE_KINDS]
    return found.select("doc_id", *counts, sha256_of(F.transform(base, label)).alias("base_sha256"),
                        F.array_join(F.transform("secrets", label), ",").alias("spans"))
