"""Personal data: broad candidate spans, judged by boosted trees.

Strict patterns with checks (address parts, Luhn digits, digit counts) find e-mail addresses,
IP addresses, card numbers and international phone numbers. Besides these, a loose pattern
proposes every longer run of digits and separators, and within it every shorter span that is
left when the run is cut at spaces and strict matches, as numbers may stand side by side.
Gradient-boosted trees judge those by format and context; of spans that overlap the best stays. They are trained on the candidates
of all documents, counted by their features, so that the training rows stay few. Those that
a strict match covers are positive, and so are its phone numbers without their country code. Numbers
that may be national phone numbers have no known label and are left out; other numbers are negative,
as are harmless ones made from the digits of positive ones. The threshold is the lowest that keeps
the wanted precision on candidates held out from training.

The trees are written out as a Spark expression: scoring needs no Python and no shuffle.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwash.llm.storage import stored
from starwash.llm.words import sha256_of

# Possessive quantifiers keep the match the same and Java's matcher from recursing on long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?=[0-9](?:[\x20-]?[0-9]){15})[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = r"(?<![0-9A-Za-z])\(?[0-9](?:[\x20().0-9-]*[0-9])?"
PART = r"\(?[0-9](?:[().0-9-]*[0-9])?"
CUES = r"(?i)\b(?:tel|phone|call|fax|mobile|card|account|contact|ssn|visa)"
COUNTRY_CODE = r"^[0-9]{1,3}[\x20.-]+(?=[(0-9])"
DATE = r"^(?:[0-9]{4}([\x20.-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([\x20.-])[0-9]{1,2}\2[0-9]{4})$"
FEATURES = ("digits", "separators", "groups", "luhn", "brackets", "dots", "length", "cue")
PRECISION = 0.98
SHORTEST, LONGEST = 7, 40
_CONTEXT = 24
_BLOCK = 128


def spans(text: Column, pattern: str) -> Column:
    """Every match of ``pattern``: ``start``, ``end`` (code points, end exclusive) and ``found``.

    The texts between the matches give the offsets.
    """
    gaps = F.split(text, pattern, -1)
    kind = "array<struct<start:int,end:int,found:string>>"
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("spans"))

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["found"])
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(
            F.struct(start.alias("start"), end.alias("end"), x["found"].alias("found")))).alias("spans"))

    def moved(block: Column, by: Column) -> Column:
        return F.transform(block["spans"], lambda s: F.struct((s["start"] + by).alias("start"), (s["end"] + by).alias("end"), s["found"].alias("found")))

    def joined(blocks: Column) -> Column:
        ends = F.aggregate(blocks, F.array(F.lit(0)), lambda at, b: F.concat(at, F.array(F.element_at(at, -1) + b["at"])))
        return F.flatten(F.zip_with(blocks, F.slice(ends, 1, F.size(blocks)), moved))

    # Each step copies the list so far, so lists are built in blocks.
    def located(matches: Column) -> Column:
        pairs = F.zip_with(F.slice(gaps, 1, F.size(matches)), matches, lambda g, m: F.struct(g.alias("gap"), m.alias("found")))
        return F.transform(F.array(pairs), lambda every: joined(F.transform(
            F.sequence(F.lit(1), F.size(every), F.lit(_BLOCK)), lambda at: F.aggregate(F.slice(every, at, F.lit(_BLOCK)), begin, add))))[0]

    return F.transform(F.array(F.regexp_extract_all(text, F.lit(pattern), F.lit(0))),
                       lambda m: F.when(F.size(m) > 0, located(m)).otherwise(begin["spans"]))[0]


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _value(digits: Column) -> Column:
    """The number that the digits spell, 999 if it has more than three digits."""
    short = F.ltrim(digits, F.lit("0"))
    return F.when(F.length(short) > 3, 999).otherwise(F.coalesce(short.try_cast("int"), F.lit(0)))


CHECKS = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: F.forall(F.split(m, r"\."), lambda part: _value(part) <= 255),
    "card": lambda m: F.length(_digits(m)).between(16, 19) & _luhn(_digits(m)),
    "phone": lambda m: F.length(_digits(m)).between(8, 15),
}


def strict_spans(text: Column) -> Column:
    """Spans of the four strict kinds, in the order of the kinds and then of the text."""
    def one(kind: str) -> Column:
        return F.transform(F.filter(spans(text, PATTERNS[kind]), lambda s: CHECKS[kind](s["found"])),
                           lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    return F.concat(*[one(kind) for kind in PATTERNS])


def features(found: Column, before: Column) -> Column:
    """Format of a span and cues in the text ``before`` it, as a struct of doubles."""
    digits = _digits(found)
    values = {
        "digits": F.length(digits), "separators": F.length(found) - F.length(digits),
        "groups": F.size(F.split(found, "[^0-9]+")), "luhn": _luhn(digits),
        "brackets": F.contains(found, F.lit("(")), "dots": F.length(F.regexp_replace(found, r"[^.]", "")),
        "length": F.length(found), "cue": before.rlike(CUES),
    }
    return F.struct(*[values[f].cast("double").alias(f) for f in FEATURES])


def candidates(text: Column) -> Column:
    """Loose spans: ``start``, ``end``, ``found`` and the text ``before`` them."""
    def with_context(s: Column) -> Column:
        from_ = F.greatest(s["start"] - _CONTEXT, F.lit(0))
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), s["found"].alias("found"),
                        F.substring(text, from_ + 1, s["start"] - from_).alias("before"))

    return F.transform(spans(text, LOOSE), with_context)


def sub_spans(run: Column, strict: Column) -> Column:
    """Spans (``start``, ``end``, ``found``) of one or more parts of a loose ``run`` that touch no strict span.

    Parts end at spaces and at strict spans. Spans have ``SHORTEST`` to ``LONGEST`` characters.
    """
    def cut(found: Column, s: Column) -> Column:
        start, end = F.greatest(s["start"] - run["start"], F.lit(0)), F.least(s["end"], run["end"]) - run["start"]
        return F.concat(F.substring(found, F.lit(1), start), F.repeat(F.lit(","), end - start), F.substring(found, end + 1, F.length(found)))

    def joined(text: Column, parts: Column) -> Column:
        def from_part(p: Column, i: Column) -> Column:
            return F.transform(F.slice(parts, i + 1, F.lit(LONGEST // 2)), lambda q: F.struct(
                (run["start"] + p["start"]).alias("start"), (run["start"] + q["end"]).alias("end"),
                F.substring(text, p["start"] + 1, q["end"] - p["start"]).alias("found")))

        return F.filter(F.flatten(F.transform(parts, from_part)), lambda s: F.length(s["found"]).between(
            SHORTEST, LONGEST) & ~F.contains(s["found"], F.lit(",")))

    touching = F.filter(strict, lambda s: (s["start"] < run["end"]) & (run["start"] < s["end"]))
    return F.transform(F.array(F.aggregate(touching, run["found"], cut)), lambda text: F.transform(
        F.array(spans(text, PART)), lambda parts: joined(text, parts))[0])[0]


def decoys(found: Column) -> Column:
    """Strings made from a span that are not one number: a wrong check digit, a date, and the span twice.

    They are negative examples that keep the trees from accepting every long number, and
    neighbouring numbers as one.
    """
    digits = _digits(found)
    wrong = F.concat(F.substring(digits, F.lit(1), F.length(digits) - 1), ((F.right(digits, F.lit(1)).cast("int") + 1) % 10).cast("string"))
    date = F.concat_ws("-", F.substring(digits, 1, 4), F.substring(digits, 5, 2), F.substring(digits, 7, 2))
    return F.array(F.when(_luhn(wrong), F.lit("0")).otherwise(wrong), date, F.concat_ws(" ", found, found))


def maybe_national(found: Column, before: Column) -> Column:
    """Whether a number may be a phone number without country code: 7 to 12 digits in three groups or after a cue, and no date."""
    grouped = F.size(F.regexp_extract_all(found, F.lit("[0-9]+"), F.lit(0))) >= 3
    return F.length(_digits(found)).between(7, 12) & (grouped | before.rlike(CUES)) & ~found.rlike(DATE)


def _inside(span: Column, strict: Column) -> Column:
    return F.exists(strict, lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))


def tree_expression(lines: list[str], features: Column) -> Column:
    """One tree of ``toDebugString`` as a Spark expression over the feature struct."""
    line = lines.pop(0)
    if m := re.match(r"\s*Predict: (\S+)", line):
        return F.lit(float(m[1]))
    m = re.match(r"\s*If \(feature (\d+) <= (\S+)\)", line)
    yes = tree_expression(lines, features)
    lines.pop(0)  # the matching Else
    return F.when(features[FEATURES[int(m[1])]] <= float(m[2]), yes).otherwise(tree_expression(lines, features))


class Judge:
    """Boosted trees and a threshold; without both classes in the documents nothing is accepted."""

    def __init__(self, trees: list[tuple[float, list[str]]], threshold: float):
        self.trees, self.threshold = trees, threshold

    def probability(self, features: Column) -> Column:
        margin = F.lit(0.0)
        for weight, lines in self.trees:
            margin = margin + weight * tree_expression(list(lines), features)
        return 1 / (1 + F.exp(-2 * margin))


def train_judge(docs: DataFrame, precision: float = PRECISION) -> Judge:
    """Fit the trees on the candidates of all ``docs``. Examples with equal features are one row that weighs their number."""
    found = (docs.select("doc_id", strict_spans(F.col("text")).alias("strict"), candidates(F.col("text")).alias("all"))
                 .select("doc_id", "strict", F.explode("all").alias("c"))
                 .select("doc_id", "c", _inside(F.col("c"), F.col("strict")).cast("double").alias("label"),
                         _inside(F.col("c"), F.filter("strict", lambda s: s["kind"] == "phone")).alias("phone"))
                 .where((F.col("label") == 1) | ~maybe_national(F.col("c.found"), F.col("c.before"))))

    def labelled(text: Column, label: float) -> Column:
        return F.struct(text.alias("found"), F.lit(label).alias("label"))

    whole = F.col("c.found")
    national = F.regexp_replace(whole, COUNTRY_CODE, "")
    shortened = F.col("phone") & (national != whole) & (F.length(_digits(national)) >= SHORTEST)
    examples = F.when(F.col("label") == 0, F.array(labelled(whole, 0.0))).otherwise(F.concat(
        F.array(labelled(whole, 1.0)), F.when(shortened, F.array(labelled(national, 1.0))).otherwise(F.array()),
        F.transform(decoys(whole), lambda d: labelled(d, 0.0))))
    rows = (found.select("doc_id", "c.before", F.explode(examples).alias("e"))
                 .select("e.label", features(F.col("e.found"), F.col("before")).alias("f"),
                         (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) == 0).alias("held_out"))
                 .select("label", "held_out", "f.*")
                 .groupBy("label", "held_out", *FEATURES).agg(F.count(F.lit(1)).cast("double").alias("copies")))
    # in a fixed order, so that the trees do not depend on how the rows were dealt
    rows = stored(rows, "personal").coalesce(1).sortWithinPartitions("label", "held_out", *FEATURES)
    counts = {(r["held_out"], r["label"]): r["n"] for r in rows.groupBy("held_out", "label").agg(F.sum("copies").alias("n")).collect()}
    if min(counts.get((h, y), 0) for h in (False, True) for y in (0.0, 1.0)) == 0:
        return Judge([], 1.0)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows.where(~F.col("held_out")))
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=1, weightCol="copies").fit(vectors)
    trees = [(w, [x for x in t.toDebugString.split("\n")[1:] if x.strip()]) for w, t in zip(model.treeWeights, model.trees)]
    judge = Judge(trees, 1.0)
    score = F.floor(judge.probability(F.struct(*FEATURES)) * 100)
    bins = (rows.where("held_out").groupBy(score.alias("bin")).agg(F.sum(F.col("label") * F.col("copies")).alias("right"), F.sum("copies").alias("all"))
                .orderBy(F.desc("bin")).collect())
    right = every = 0
    judge.threshold = 1.01
    for b in bins:
        right, every = right + b["right"], every + b["all"]
        if right >= precision * every:
            judge.threshold = b["bin"] / 100
    return judge


def find_personal_data(docs: DataFrame, judge: Judge | None = None, into: str = "personal") -> DataFrame:
    """``docs`` with the column ``into``: spans (``kind``, ``start``, ``end``) of personal data.

    Strict kinds come first, then numbers that only the trees accepted (kind ``number``);
    those never overlap a strict span. NULL and empty texts have none; every row and all
    other columns stay. Without ``judge`` one is trained on ``docs``.
    """
    judge = judge or train_judge(docs)
    text = F.coalesce(F.col("text"), F.lit(""))

    def numbers(run: Column, strict: Column) -> Column:
        """The accepted spans of a run, none overlapping: whole brackets go first, then the most probable, then the longest."""
        def torn(found: Column) -> Column:
            return F.length(F.regexp_replace(found, "[^(]", "")) != F.length(F.regexp_replace(found, "[^)]", ""))

        scored = F.transform(sub_spans(run, strict), lambda s: F.transform(F.array(features(s["found"], run["before"])), lambda f: F.struct(
            torn(s["found"]).alias("torn"), (-judge.probability(f)).alias("odds"), (s["start"] - s["end"]).alias("size"), s["start"].alias("start"), s["end"].alias("end")))[0])
        ranked = F.array_sort(F.filter(scored, lambda s: -s["odds"] >= judge.threshold))
        none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
        best = F.aggregate(ranked, none, lambda kept, s: F.when(_inside(s, kept), kept).otherwise(F.concat(kept, F.array(
            F.struct(F.lit("number").alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))))
        return F.array_sort(best)

    def with_numbers(strict: Column) -> Column:
        if not judge.trees:
            return strict
        long = F.filter(candidates(text), lambda c: F.length(c["found"]) >= SHORTEST)
        return F.concat(strict, F.flatten(F.transform(long, lambda c: numbers(c, strict))))

    return docs.withColumn(into, F.transform(F.array(strict_spans(text)), with_numbers)[0])


def redact(docs: DataFrame, found: str = "personal") -> DataFrame:
    """``docs`` with every span of ``found`` replaced in ``text`` by its kind in brackets.

    Where spans overlap, the one that starts first (then the longer one) is replaced.
    """
    order = F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("end"), s["kind"].alias("kind"))))
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(F.col("text"), state["at"] + 1, s["start"] - state["at"])
        put = F.struct((-s["end"]).alias("at"), F.concat(state["out"], gap, F.lit("["), s["kind"], F.lit("]")).alias("out"))
        return F.when(s["start"] >= state["at"], put).otherwise(state)

    text = F.aggregate(order, begin, step, lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    return docs.withColumn("text", F.when(F.size(found) > 0, text).otherwise(F.col("text")))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the strict kinds, and all spans."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs).drop("text")

    def label(s: Column) -> Column:
        return F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))

    def count(kind: str) -> Column:
        return F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    strict = F.filter("personal", lambda s: s["kind"].isin(*PATTERNS))
    return found.select("doc_id", *[count(k) for k in PATTERNS], sha256_of(F.transform(strict, label)).alias("base_sha256"),
                        F.array_join(F.transform("personal", label), ",").alias("spans"))
