"""Document quality by weak supervision.

Each rule looks at one measure of a document and votes good, bad or abstains. How far a
rule can be trusted is not set by hand: expectation-maximisation over the counts of vote
patterns estimates each rule's accuracy, and a document is kept when its posterior probability of being good is at least one half. The number of
patterns is bounded by the rules (three to their number), never by the documents.
"""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwash.llm.storage import stored
from starwash.llm.words import SPACE, mix, pieces, windows

WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters")
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_LETTER = _UPPER | np.isin(np.arange(256), np.arange(97, 123))
_CHAR = (np.arange(256) & 0xC0) != 0x80


@cache
def _letter_table() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: whether it belongs to a written word (letter or mark), and whether it is a capital."""
    kinds = np.array([unicodedata.category(chr(c)) for c in range(0x110000)])
    return np.isin(kinds, ["Lu", "Ll", "Lt", "Lm", "Lo", "Mn", "Mc"]), np.isin(kinds, ["Lu", "Lt"])


def letters_and_capitals(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks the first byte of each letter, and of each capital, in UTF-8 ``data`` of any script."""
    letter, upper = _LETTER[data], _UPPER[data]
    at = np.flatnonzero(data >= 0xC0)
    if len(at):
        lead = data[at].astype(np.int64)
        size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
        code = lead & (0x7F >> size)
        for k in (1, 2, 3):
            more = size > k
            code[more] = code[more] << 6 | data[at[more] + k] & 0x3F
        letters, capitals = _letter_table()
        letter[at], upper[at] = letters[code], capitals[code]
    return letter, upper


def measure(texts) -> dict[str, np.ndarray]:
    """The ``MEASURES`` of each text of a :class:`~starwash.llm.words.Texts`."""
    data, inside = texts.data, ~SPACE[texts.data]
    letter, upper = letters_and_capitals(data)
    starts, ends = texts.runs(inside)
    owner = texts.owners(starts)
    counts = np.bincount(owner, minlength=len(texts))

    found, at = windows(texts.hashes(starts, ends), counts, WINDOW)
    _, same, times = np.unique(mix(found + owner[at].astype(np.uint64)), return_inverse=True, return_counts=True)
    again = at[times[same] > 1]
    step = np.zeros(len(starts) + 1, np.int64)
    np.add.at(step, again, 1)
    np.add.at(step, again + WINDOW, -1)
    repeated = np.bincount(owner[np.cumsum(step[:-1]) > 0], minlength=len(texts))

    line, line_end = texts.runs(data != 10)
    filled = np.concatenate(([0], np.cumsum(inside)))
    with_word = filled[line_end] > filled[line]
    line, line_end = line[with_word], line_end[with_word]
    of = texts.owners(line)
    _, first = np.unique(mix(texts.hashes(line, line_end) + of.astype(np.uint64)), return_index=True)
    lines = np.bincount(of, minlength=len(texts))
    return {
        "n_words": counts, "word_chars": texts.sums(inside & _CHAR[data]), "n_symbols": texts.sums(_SYMBOL[data]),
        "n_dup_lines": lines - np.bincount(of[first], minlength=len(texts)), "n_repeat_words": repeated,
        "n_lines": lines, "n_upper": texts.sums(upper), "n_letters": texts.sums(letter),
    }


def with_measures(docs: DataFrame, text: str = "text", prefix: str = "") -> DataFrame:
    """``docs`` with one long column per measure, named ``prefix`` plus its name.

    NULL text counts as empty: every measure is 0. A column of ``docs`` that has the name
    of a measure is replaced.
    """
    names = [prefix + m for m in MEASURES]
    rest = docs.drop(*names)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema] + [f"`{n}` long" for n in names])

    def run(batches):
        for batch in batches:
            for some in pieces(batch.column(batch.schema.get_field_index(text))):
                rows = batch.slice(some.first, len(some))
                yield pa.RecordBatch.from_arrays(
                    rows.columns + [pa.array(v.astype(np.int64)) for v in measure(some).values()],
                    names=rows.schema.names + names)

    return rest.mapInArrow(run, schema)


def rule_votes(prefix: str = "") -> dict[str, Column]:
    """The rules: 1 votes good, -1 bad, 0 abstains.

    A rule that looks for a defect votes bad where it finds it and abstains elsewhere: the
    lack of one defect says little about a document. One rule looks for the marks of plain prose.
    """
    n = {m: F.col(prefix + m).cast("double") for m in MEASURES}
    one = F.lit(1.0)
    words, chars = F.greatest(n["n_words"], one), F.greatest(n["word_chars"], one)
    letters = F.greatest(n["n_letters"], one)

    def defect(found: Column) -> Column:
        return F.when(found, -1).otherwise(0)

    return {
        "symbols": defect(n["n_symbols"] / words > 0.1),
        "capitals": defect(n["n_upper"] / letters > 0.4),
        "repeated_words": defect(n["n_repeat_words"] / words > 0.3),
        "repeated_lines": defect(n["n_dup_lines"] / F.greatest(n["n_lines"], one) > 0.3),
        "word_length": defect((chars / words < 2.5) | (chars / words > 14)),
        "letters": defect(n["n_letters"] / chars < 0.5),
        "few_words": defect(n["n_words"] < 5),
        "prose": F.when((n["n_letters"] / chars >= 0.7) & (n["n_symbols"] / words <= 0.02)
                        & (n["n_upper"] / letters <= 0.15), 1).otherwise(0),
    }


def fit_votes(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> list[float]:
    """The log-odds that each rule's vote carries, from its estimated accuracy.

    ``patterns`` are vote tuples with their document counts. A rule has one accuracy: the
    chance that its vote is right when it votes. Both classes are held equally likely
    beforehand: with a learnt share, the many good documents would outvote a defect that
    only one rule can see. The accuracy stays between 0.6 and 0.98, as a rule is better
    than a coin and never certain; that also keeps the classes from changing places.
    Without documents every rule has the starting accuracy.
    """
    n_rules = len(patterns[0][0]) if patterns else len(rule_votes())
    votes = np.array([p for p, _ in patterns], float).reshape(-1, n_rules)
    count = np.array([c for _, c in patterns], float)
    accuracy = np.full(n_rules, 0.8)
    for _ in range(rounds):
        good = 1 / (1 + np.exp(-(votes @ np.log(accuracy / (1 - accuracy)))))
        right = count @ ((votes > 0) * good[:, None] + (votes < 0) * (1 - good[:, None]))
        accuracy = np.clip((right + 8) / (count @ (votes != 0) + 10), 0.6, 0.98)
    return [float(x) for x in np.log(accuracy / (1 - accuracy))]


def good_probability(measured: DataFrame, prefix: str = "") -> Column:
    """Posterior probability that a document is good, as an expression over the measures."""
    votes = rule_votes(prefix)
    counts = measured.groupBy(*[v.alias(k) for k, v in votes.items()]).count().collect()
    weights = fit_votes(sorted((tuple(r)[:-1], r["count"]) for r in counts))
    odds = F.lit(0.0)
    for vote, weight in zip(votes.values(), weights):
        odds = odds + vote * F.lit(weight)
    return 1 / (1 + F.exp(-odds))


def base_failed(prefix: str = "") -> Column:
    """Too short (under 20 words), or more than 30 % of its words in repeated windows."""
    words, repeated = F.col(prefix + "n_words"), F.col(prefix + "n_repeat_words")
    return (words < 20) | (100 * repeated > 30 * words)


def judge_documents(docs: DataFrame) -> DataFrame:
    """Measures, ``base_failed``, ``quality`` (posterior) and ``kept`` for every row.

    Returns ``doc_id`` and the results without the texts, one row per input row, repeated
    rows included. NULL text has no words and fails. An empty table gives an empty result.
    """
    measured = stored(with_measures(docs.select("doc_id", "text")).drop("text"), "quality")
    return (measured.withColumn("quality", good_probability(measured))
                    .withColumn("base_failed", base_failed())
                    .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged.

    The measures are computed again for the filter instead of being joined to the texts:
    that needs no shuffle, and repeated or NULL ids cannot mix rows up.
    """
    prefix = "_quality_"
    measured = with_measures(docs, prefix=prefix)
    narrow = with_measures(docs.select("text"), prefix=prefix).drop("text")
    keep = ~base_failed(prefix) & (good_probability(narrow, prefix) >= 0.5)
    return measured.where(keep).select(*docs.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document of the ``documents`` table."""
    judged = judge_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "quality")
