"""Language identification of web pages by Bayesian evidence fusion.

For each language the log-odds of four kinds of evidence are added: the words of the page
text, the language declared in the markup, the suffix of the address, and a prior for the
host. All tables of counts come from the pages by grouped aggregation, in two passes:

1. Declared languages label the pages for the text model (naive Bayes on hashed words) and
   the suffix counts. A wrong label here and there does not matter to a count.
2. Text, declaration and suffix give a first posterior; summed by host, domain and suffix it
   becomes the prior. A host with few pages leans on its domain, that on its suffix, that on
   all pages.

The text model has a fixed number of buckets for words and characters. It holds a weight only
where a language has a bucket, so that any number of languages can be declared.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwash.llm.storage import stored
from starwash.llm.words import LOWER_CODES, SPACE, Texts, pieces

BUCKETS = 1 << 14
DECLARED_RIGHT = 0.9
TEXT_TRUST = 0.5
STRENGTH = 8.0
SALTS = 16
_STEP = 1 << 22
_HIDDEN = re.compile(rb"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.S | re.I)


def page_parts(html: Column, url: Column) -> dict[str, Column]:
    """Declared language (first subtag, lower case, or NULL), host, domain and address suffix."""
    declared = F.lower(F.regexp_extract(html, r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([a-z]{2,3})\b""", 1))
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    labels = F.split(host, r"\.")
    return {"declared": F.when(declared != "", declared), "host": host,
            "domain": F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), F.lit(2)), "."),
            "suffix": F.element_at(labels, -1)}


def _characters(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each character outside ASCII, and of each two that stand side by side.

    They tell languages apart that are written without spaces.
    """
    starts = np.flatnonzero(texts.data >= 0xC0)
    lead = texts.data[starts]
    ends = starts + 2 + (lead >= 0xE0) + (lead >= 0xF0)
    of = texts.owners(starts)
    pair = np.flatnonzero((ends[:-1] == starts[1:]) & (of[:-1] == of[1:]))
    return np.concatenate((starts, starts[pair])), np.concatenate((ends, ends[pair + 1]))


def _word_buckets(column: pa.Array):
    """For groups of pages: the bucket of each visible word and character, and the page it is on."""
    for html in pieces(column):
        raw = html.data.tobytes()
        visible = [_HIDDEN.sub(b" ", raw[a:b]).decode("utf-8", "ignore") for a, b in zip(html.bounds[:-1].tolist(), html.bounds[1:].tolist())]
        for texts in pieces(pa.array(visible, pa.large_string()), 1 << 62):
            starts, ends = map(np.concatenate, zip(texts.runs(~SPACE[texts.data]), _characters(texts)))
            yield html.first, len(html), (texts.hashes(starts, ends, LOWER_CODES) % BUCKETS).astype(np.int64), texts.owners(starts)


def word_counts(pages: DataFrame) -> DataFrame:
    """Pages per (``declared``, ``bucket``), summed on each executor before the shuffle."""
    def run(batches):
        for batch in batches:
            labels = np.array(batch.column("declared").to_pylist(), object)
            for first, n, bucket, owner in _word_buckets(batch.column("html")):
                pairs = np.unique(owner * BUCKETS + bucket)
                for label in set(labels[first:first + n]):
                    mine = labels[first + pairs // BUCKETS] == label
                    found, times = np.unique(pairs[mine] % BUCKETS, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([label] * len(found), pa.string()), pa.array(found), pa.array(times)],
                                                     names=["declared", "bucket", "pages"])

    labelled = pages.where(F.col("declared").isNotNull()).select("declared", "html")
    return (labelled.mapInArrow(run, "declared string, bucket long, pages long")
                    .groupBy("declared", "bucket").agg(F.sum("pages").alias("pages")))


class TextModel:
    """Log-likelihoods of buckets by language: ``base`` for any bucket, and more where a language has it."""

    def __init__(self, counts: DataFrame, total: dict[str, int]):
        self.languages = sorted(total)
        at = {x: i for i, x in enumerate(self.languages)}
        base = -np.log(np.array([total[x] for x in self.languages]) + 1.0)
        self.base = TEXT_TRUST * (base - base.mean())
        lists = counts.groupBy("declared").agg(F.collect_list(F.struct("bucket", "pages")).alias("of"))
        bucket, language, more = [], [], []
        for r in lists.select("declared", "of.bucket", "of.pages").toLocalIterator():
            bucket.append(np.array(r["bucket"], np.int32))
            language.append(np.full(len(r["bucket"]), at[r["declared"]], np.int32))
            more.append((TEXT_TRUST * np.log(2.0 * np.array(r["pages"]) + 1)).astype(np.float32))
        bucket = np.concatenate(bucket or [np.zeros(0, np.int32)])
        order = np.argsort(bucket, kind="stable")
        self.first = np.searchsorted(bucket[order], np.arange(BUCKETS + 1))
        self.language = np.concatenate(language or [np.zeros(0, np.int32)])[order]
        self.more = np.concatenate(more or [np.zeros(0, np.float32)])[order]

    def scores(self, owner: np.ndarray, bucket: np.ndarray, n: int) -> np.ndarray:
        """A row per page and a column per language, for distinct pairs sorted by page.

        Scores are a mean over the distinct words times the square root of their number: words of
        one text are not independent, and a plain sum would drown all other evidence.
        """
        count, width = np.bincount(owner, minlength=n), len(self.languages)
        out = np.outer(count, self.base)
        times = self.first[bucket + 1] - self.first[bucket]
        step = np.cumsum(times) // _STEP
        for part in np.split(np.arange(len(owner)), np.flatnonzero(np.diff(step)) + 1) if len(owner) else []:
            k, low, high = times[part], owner[part[0]], owner[part[-1]] + 1
            at = np.repeat(self.first[bucket[part]] - np.cumsum(k) + k, k) + np.arange(k.sum())
            cell = np.repeat(owner[part] - low, k) * width + self.language[at]
            out[low:high] += np.bincount(cell, self.more[at], (high - low) * width).reshape(-1, width)
        return out / np.sqrt(np.maximum(count, 1))[:, None]


def with_evidence(pages: DataFrame, model: TextModel) -> DataFrame:
    """``pages`` without ``html`` but with ``evidence`` (text and declaration) and ``first``, its posterior, by language."""
    rest = [f for f in pages.schema if f.name != "html"]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rest] + ["`evidence` array<double>", "`first` array<double>"])
    table = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = table.value
        width, place = len(model.languages), {x: i for i, x in enumerate(model.languages)}
        other = np.log(max((1 - DECLARED_RIGHT) / max(1, width - 1), 1e-9))
        for batch in batches:
            declared = np.array([place.get(x, -1) for x in batch.column("declared").to_pylist()], np.int64)
            for first, n, bucket, owner in _word_buckets(batch.column("html")):
                pairs = np.unique(owner * BUCKETS + bucket)
                evidence = model.scores(pairs // BUCKETS, pairs % BUCKETS, n)
                told = np.flatnonzero(declared[first:first + n] >= 0)
                evidence[told] += other
                evidence[told, declared[first + told]] += np.log(DECLARED_RIGHT) - other
                posterior = np.exp(evidence - evidence.max(axis=1, keepdims=True))
                posterior /= posterior.sum(axis=1, keepdims=True)
                rows = batch.slice(first, n).select([f.name for f in rest])
                bounds = pa.array(np.arange(n + 1, dtype=np.int32) * width, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    rows.columns + [pa.ListArray.from_arrays(bounds, pa.array(x.ravel())) for x in (evidence, posterior)],
                    names=rows.schema.names + ["evidence", "first"])

    return pages.mapInArrow(run, schema)


def _added_up(pages: DataFrame, keys: list[str], column: str) -> DataFrame:
    """For each group, the arrays of ``column`` added up by position (``sums``), and the sum of that (``all``)."""
    cells = pages.select(*keys, F.posexplode(column).alias("at", "x")).groupBy(*keys, "at").agg(F.sum("x").alias("x"))
    return cells.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("at", "x")))["x"].alias("sums"), F.sum("x").alias("all"))


def smoothed_priors(pages: DataFrame, n: int, strength: float = STRENGTH) -> DataFrame:
    """Shares of ``n`` languages by ``host``, each level smoothed towards the one above it.

    ``pages`` has ``host``, ``domain``, ``suffix`` and ``first`` (a posterior per page).
    """
    by_host = stored(_added_up(pages, ["host", "domain", "suffix"], "first").withColumnRenamed("sums", "first").drop("all"), "language-hosts")
    level = by_host.select("host", "domain", "suffix", F.array_repeat(F.lit(1.0 / n), n).alias("prior"))
    for keys in ([], ["suffix"], ["suffix", "domain"], ["suffix", "domain", "host"]):
        sums = _added_up(by_host, keys, "first")
        level = level.join(sums, keys) if keys else level.crossJoin(F.broadcast(sums))  # one row of totals
        prior = F.zip_with("sums", "prior", lambda s, p: (s + strength * p) / (F.col("all") + strength))
        level = level.withColumn("prior", prior).drop("sums", "all")
    return level.select("host", "prior")


def _best(scores: Column) -> Column:
    """Position (from 1) and posterior probability of the highest log-score; the first of equals."""
    def found(s: Column, top: Column) -> Column:
        return F.struct(F.array_position(s, top).cast("int").alias("at"),
                        (1 / F.aggregate(s, F.lit(0.0), lambda a, x: a + F.exp(x - top))).alias("probability"))

    return F.transform(F.array(scores), lambda s: F.transform(F.array(F.array_max(s)), lambda top: found(s, top))[0])[0]


def identify_languages(pages: DataFrame) -> DataFrame:
    """The language of every page: ``page_id``, ``host``, ``declared``, ``language``, ``probability``.

    ``pages`` has ``page_id``, ``url`` and ``html``; NULLs count as empty, other columns are
    ignored, repeated rows are kept. Languages are all those that pages declare. If no page
    declares one, ``language`` is NULL. Evidence that a page lacks adds nothing; equal posteriors
    go to the first code.
    """
    html = F.coalesce("html", F.lit(""))
    parts = page_parts(html, F.col("url"))
    known = pages.select("page_id", html.alias("html"), *[c.alias(k) for k, c in parts.items()])
    counts = stored(word_counts(known), "language-words")
    labels = known.where(F.col("declared").isNotNull()).groupBy("declared").count()
    total = {r["declared"]: r["count"] for r in labels.collect()}  # codes of two or three letters
    if not total:
        return known.select("page_id", "host", "declared", F.lit(None).cast("string").alias("language"),
                            F.lit(None).cast("double").alias("probability"))

    model = TextModel(counts, total)
    scored = stored(with_evidence(known, model), "language-scores")

    # A host may have a large share of all pages, so the join to its prior is salted.
    priors = smoothed_priors(scored, len(total)).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = scored.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int"))
    best = _best(F.zip_with("evidence", "prior", lambda e, p: e + F.log(p)))
    names = F.split(F.lit(" ".join(model.languages)), " ")
    return (salted.join(priors, ["host", "salt"]).withColumn("best", best)
                  .select("page_id", "host", "declared", F.element_at(names, F.col("best.at")).alias("language"), "best.probability"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every row of the ``pages`` table."""
    return identify_languages(spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html"))
