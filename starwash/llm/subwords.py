"""Byte-pair encoding with a sentencepiece vocabulary, in vectorised merge rounds.

Distinct words of a batch are laid end to end as one flat numpy array of symbols. In each
round every word finds the best-ranked pair that it holds, all words merge theirs at once
from the left, and the array is compacted; words without a pair left are done. Words can be
treated apart because no piece of the vocabulary has a space mark after another character
(the constructor checks this).
"""

from __future__ import annotations

import codecs
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwash.llm.words import pieces

MARK = "▁"
MODEL = "piece_bpe_32k.model"
KNOWN_WORDS = 300_000
_NEVER = np.iinfo(np.int64).max


def _each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("starwash_each_byte", _each_byte)


class Vocabulary:
    """Pieces, ids and merge ranks; encodes words and decodes ids."""

    def __init__(self, names: list[str], scores: list[float], kinds: list[str], end: int, unknown: int):
        self.end, self.unknown = end, unknown
        usual = {p: i for i, (p, k) in enumerate(zip(names, kinds)) if k == "usual"}
        if any(MARK in p.lstrip(MARK) for p in usual):
            raise ValueError("a piece of the vocabulary goes across words")
        self.symbols = dict(usual)
        for p in usual:  # characters that occur only in longer pieces still take part in merges
            for c in p:
                self.symbols.setdefault(c, len(names) + len(self.symbols))
        self.breaks = "\n" if not any("\n" in p and len(p) > 1 for p in usual) else ""
        self.pattern = re.compile(f"{MARK}*[^{MARK}{self.breaks}]+|{MARK}+" + (f"|{self.breaks}" if self.breaks else ""))
        order = np.argsort([-s for s in scores], kind="stable")
        rank = np.empty(len(names), np.int64)
        rank[order] = np.arange(len(names))
        table = {}
        for p, i in usual.items():
            for cut in range(1, len(p)):
                a, b = self.symbols.get(p[:cut]), self.symbols.get(p[cut:])
                if a is not None and b is not None:
                    table[a << 32 | b] = i
        self.pairs = np.array(sorted(table), np.int64)
        self.merged = np.array([table[k] for k in self.pairs.tolist()], np.int64)
        self.ranks = rank[self.merged]
        # Merging everywhere at once is exact unless the new piece starts a pair of better rank.
        full = np.full(max(self.symbols.values(), default=0) + 1, -1, np.int64)
        full[: len(names)] = rank
        early = np.concatenate([side[self.ranks < full[side]] for side in (self.pairs >> 32, self.pairs & 0xFFFFFFFF)])
        self.one_by_one = np.zeros(len(names), bool)
        self.one_by_one[early[early < len(names)]] = True
        self.bytes = {int(p[3:5], 16): i for i, (p, k) in enumerate(zip(names, kinds)) if k == "byte"}
        spelled = [b"" if k == "control" else bytes([int(p[3:5], 16)]) if k == "byte" else " ⁇ ".encode() if k == "unknown"
                   else p.replace(MARK, " ").encode() for p, k in zip(names, kinds)]
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelled_at = np.concatenate(([0], np.cumsum([len(s) for s in spelled])))
        self.space_first = np.array([k == "usual" and p.startswith(MARK) for p, k in zip(names, kinds)] or [False])
        self.control = np.array([k == "control" for k in kinds])
        self.reset()

    def reset(self) -> None:
        self.index: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.ids_at = np.zeros(1, np.int64)

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = np.where((left >= 0) & (right >= 0), left << 32 | right, -1)
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        hit = self.pairs[at] == key
        return np.where(hit, self.ranks[at], _NEVER), np.where(hit, self.merged[at], -1)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words, laid end to end, and where each word starts."""
        text = "".join(words)
        distinct, of = np.unique(np.frombuffer(text.encode("utf-32-le"), np.uint32), return_inverse=True)
        # A character outside the vocabulary has a negative symbol and never merges.
        codes = np.array([self.symbols.get(chr(c), -1 - int(c)) for c in distinct], np.int64)
        symbol = codes[of]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank, new = self._pairs_of(symbol, word)
        while len(symbol):
            start = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            best = np.minimum.reduceat(rank, start)
            length = np.diff(np.append(start, len(word)))
            over = np.repeat(best == _NEVER, length)
            if over.any():
                done.append((word[over], symbol[over]))
                keep = ~over
                symbol, word, rank, new = symbol[keep], word[keep], rank[keep], new[keep]
                best, length = best[best != _NEVER], length[best != _NEVER]
                if not len(symbol):
                    break
            at = np.flatnonzero(rank == np.repeat(best, length))
            first = np.concatenate(([True], word[at][1:] != word[at][:-1]))
            run = np.concatenate(([True], np.diff(at) != 1)) | first
            place = np.arange(len(at)) - np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
            at = at[(place % 2 == 0) & (first | ~self.one_by_one[new[at]])]
            symbol[at] = new[at]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            moved = np.cumsum(keep)[at] - 1
            symbol, word, rank, new = symbol[keep], word[keep], rank[keep], new[keep]
            touched = np.unique(np.concatenate((moved, moved[moved > 0] - 1)))
            rank[touched], new[touched] = self._pairs_of(symbol, word, touched)
        if not done:
            return np.zeros(0, np.int32), np.zeros(len(words) + 1, np.int64)
        word, symbol = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        word, symbol = self._bytes_for_unknown(word[order], symbol[order])
        return symbol.astype(np.int32), np.searchsorted(word, np.arange(len(words) + 1))

    def _pairs_of(self, symbol, word, at=None) -> tuple[np.ndarray, np.ndarray]:
        at = np.arange(len(symbol)) if at is None else at
        after = np.minimum(at + 1, len(symbol) - 1)
        rank, new = self._look_up(symbol[at], symbol[after])
        apart = (word[at] != word[after]) | (after == at)
        return np.where(apart, _NEVER, rank), new

    def _bytes_for_unknown(self, word: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(self.control)
        strange = np.flatnonzero((symbol < 0) | (symbol >= n))
        if not len(strange):
            return word, symbol
        back = {i: p for p, i in self.symbols.items() if i >= n}
        spelled = [[self.bytes.get(b, self.unknown) for b in (chr(-1 - s) if s < 0 else back[s]).encode()]
                   for s in symbol[strange].tolist()]
        times = np.ones(len(symbol), np.int64)
        times[strange] = [len(s) for s in spelled]
        word, symbol = np.repeat(word, times), np.repeat(symbol, times)
        first = np.concatenate(([0], np.cumsum(times)))[strange]
        symbol[np.concatenate([f + np.arange(len(s)) for f, s in zip(first, spelled)])] = np.concatenate(spelled)
        return word, symbol

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts, each with the end id, laid end to end, and where each text starts."""
        if len(self.index) > KNOWN_WORDS:
            self.reset()
        words = [self.pattern.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        flat = [w for some in words for w in some]
        fresh = [w for w in dict.fromkeys(flat) if w not in self.index]
        if fresh:
            ids, at = self.merge(fresh)
            self.index.update(zip(fresh, range(len(self.index), len(self.index) + len(fresh))))
            self.ids = np.concatenate((self.ids, ids))
            self.ids_at = np.concatenate((self.ids_at, self.ids_at[-1] + at[1:]))
        code = np.fromiter(map(self.index.__getitem__, flat), np.int64, len(flat))
        found, sizes = _gather(self.ids, self.ids_at, code)
        per_word = np.concatenate(([0], np.cumsum(sizes)))
        cut = per_word[np.concatenate(([0], np.cumsum([len(w) for w in words]))).astype(np.int64)]
        return np.insert(found, cut[1:], self.end), cut + np.arange(len(cut))

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The text of each range of ids. Control ids are silent; the space put before a text goes."""
        found, sizes = _gather(self.spelled, self.spelled_at, ids.astype(np.int64))
        at = np.concatenate(([0], np.cumsum(sizes)))[bounds]
        out = []
        for a, b, i, j in zip(at[:-1], at[1:], bounds[:-1], bounds[1:]):
            while i < j and self.control[ids[i]]:
                i += 1
            a += int(i < j and self.space_first[ids[i]])
            out.append(found[a:b].tobytes().decode("utf-8", "starwash_each_byte"))
        return out


def _gather(values: np.ndarray, bounds: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges ``which`` of ``values`` laid end to end, and their lengths."""
    sizes = bounds[which + 1] - bounds[which]
    ends = np.cumsum(sizes)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(bounds[which] - (ends - sizes), sizes)
    return values[at], sizes


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    """Read the pieces of a sentencepiece BPE model file, local to every executor."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    every = range(model.get_piece_size())
    kinds = ["control" if model.is_control(i) else "unknown" if model.is_unknown(i) else "byte" if model.is_byte(i)
             else "unused" if model.is_unused(i) else "usual" for i in every]
    return Vocabulary([model.id_to_piece(i) for i in every], [model.get_score(i) for i in every], kinds,
                      model.eos_id(), model.unk_id())


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def encode_documents(docs: DataFrame, model: str | None = None, text: str = "text", ids: str = "ids",
                     decoded: str | None = None) -> DataFrame:
    """``docs`` with the column ``ids`` (array of int): the pieces of ``text`` and the end id.

    With ``decoded``, a column of that name holds the text that the ids decode to. NULL and
    empty texts have the end id only. All rows and other columns stay; columns that already
    have these names are replaced. The model has to encode as is (no text normalisation)
    and to fall back to bytes for characters that it lacks.
    """
    path = model or default_model()
    added = [ids] + [decoded] * bool(decoded)
    rest = docs.drop(*[c for c in added if c != text])
    kept = [f for f in rest.schema if f.name not in added]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
                       + [f"`{ids}` array<int>"] + [f"`{decoded}` string"] * bool(decoded))

    def run(batches):
        vocabulary = load_vocabulary(path)
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            for some in pieces(column):
                raw = some.data.tobytes()
                texts = [raw[a:b].decode() for a, b in zip(some.bounds[:-1].tolist(), some.bounds[1:].tolist())]
                found, bounds = vocabulary.encode(texts)
                rows = batch.slice(some.first, len(some)).select([f.name for f in kept])
                new = [pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(found.astype(np.int32)))]
                if decoded:
                    new.append(pa.array(vocabulary.decode(found, bounds), pa.string()))
                yield pa.RecordBatch.from_arrays(rows.columns + new, names=rows.schema.names + added)

    return rest.mapInArrow(run, schema)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; ids and texts are given as digests."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    done = encode_documents(docs, decoded="decoded").drop("text")
    return done.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
