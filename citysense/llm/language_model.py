"""Likelihood of texts under a word bigram model with deleted interpolation.

The probability of a word after another one mixes three estimates: the maximum-likelihood
bigram and unigram estimates and a uniform one. The mixture weights depend on how often the
context was seen, in buckets by powers of two. They are learned by expectation-maximisation
on a tenth of the training texts, whose counts are taken out of the estimates meanwhile.

Every word and every pair of neighbouring words counts. The most frequent ones go to all
executors as sorted arrays of bounded size, and the counts of all others are joined to the
texts that need them. What is sent around saves work but changes no score. The same holds for
the pairs that occur once: a filter of bounded size recognises most of them without a join.
Keys travel in sorted, compressed blocks, each of one slice of all keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citysense.llm.counting import most_frequent
from citysense.llm.textops import chunks, mix, word_hashes
from citysense.session import scratch_path
from citysense.sources.tables import load

# Ends a text and stands before its first word.
END = np.uint64(0x5851F42D4C957F2D)
WORDS_SENT = 1_000_000
PAIRS_SENT = 2_000_000
# The filter has 64 bits for each value of a key's first bits.
FILTER_BITS = 21
COUNTED_AT_ONCE = 3_000_000
# There are at least so many slices of the keys (as a power of two), and one for so many texts.
LEAST_SLICES = 8
TEXTS_A_SLICE = 8192
# About so many texts, or tokens, meet the counts joined to them at once.
TEXTS_AT_ONCE = 256
TOKENS_AT_ONCE = 100_000
BUCKETS = 32
EM_ROUNDS = 40
# Probabilities are grouped to a quarter of a power of two for learning the weights.
GRID = 4


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All words of the texts, each text closed by ``END``, and where each text starts."""
    words, words_at = word_hashes(data, offsets)
    texts = np.arange(len(words_at) - 1)
    tokens = np.full(len(words) + len(texts), END)
    tokens[np.arange(len(words)) + np.repeat(texts, np.diff(words_at))] = words
    return tokens, words_at + np.arange(len(words_at))


def _keys(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Key of each token, and of each token with the one before it. The last bit tells them apart."""
    pairs = mix(mix(np.roll(tokens, 1)) ^ tokens)  # the last token is an end, as before the first
    return tokens & ~np.uint64(1), pairs | np.uint64(1)


def _packed(keys: np.ndarray, *columns: np.ndarray) -> bytes:
    """Sorted keys and columns of numbers, compressed."""
    rows = np.stack([np.diff(keys, prepend=np.uint64(0)).view(np.int64), *columns])
    # Bytes of equal weight lie together, as most of the high ones are 0.
    return pa.compress(rows.view(np.uint8).reshape(len(rows), -1, 8).transpose(0, 2, 1).tobytes(), "zstd", asbytes=True)


def _unpacked(size: int, data: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(pa.decompress(data, 8 * size * (width + 1), "zstd"), np.uint8).reshape(width + 1, 8, size)
    rows = np.ascontiguousarray(raw.transpose(0, 2, 1)).view(np.int64)[..., 0]
    return np.cumsum(rows[0].view(np.uint64)), rows[1:]


BLOCK = "slice long, size long, data binary"


def _blocks(bits: int, keys: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Sorted keys and what belongs to them, in a block for each of ``2 ** bits`` slices."""
    slices = keys >> np.uint64(64 - bits)
    ends = np.append(np.flatnonzero(slices[1:] != slices[:-1]) + 1, len(keys)) if len(keys) else np.zeros(0, int)
    starts = np.concatenate([[0], ends])[:len(ends)]
    data = [_packed(keys[a:b], *(c[a:b] for c in columns)) for a, b in zip(starts, ends)]
    return pa.RecordBatch.from_arrays([pa.array(slices[starts].view(np.int64)), pa.array(ends - starts), pa.array(data, pa.binary())],
                                      ["slice", "size", "data"])


def _read(blocks: pa.Table | pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all blocks, and ``width`` columns that belong to them."""
    keys, columns = [np.zeros(0, np.uint64)], [np.zeros((width, 0), np.int64)]
    for size, data in zip(*(blocks[c].to_pylist() for c in ("size", "data"))) if len(blocks) else ():
        more, rows = _unpacked(size, data, width)
        keys.append(more)
        columns.append(rows)
    return np.concatenate(keys), np.concatenate(columns, axis=1)


def _count(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Words and pairs with their number in training texts, in those of them used for learning
    the weights, and in other texts."""
    kinds = {"training": (1, 0, 0), "tuning": (1, 1, 0), "other": (0, 0, 1)}

    def counted(waiting: dict[str, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for kind, keys in waiting.items():
            if keys:
                found, n = np.unique(np.concatenate(keys), return_counts=True)
                yield _blocks(bits, found, *(n * share for share in kinds[kind]))

    waiting: dict[str, list[np.ndarray]] = {kind: [] for kind in kinds}
    size = 0
    for batch in batches:
        for kind, keys in waiting.items():
            for _, data, offsets in chunks(batch.column(0).filter(pc.equal(batch.column(1), kind))):
                keys.extend(_keys(_tokens(data, offsets)[0]))
                size += len(keys[-1])
        if size >= COUNTED_AT_ONCE:
            yield from counted(waiting)
            waiting, size = {kind: [] for kind in kinds}, 0
    yield from counted(waiting)


def _sum(blocks: pa.Table, bits: int) -> pa.Table:
    """One block of a slice's total counts, without pairs that occur once, and sums over its words."""
    keys, counts = _read(blocks, 3)
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    keys, (n, tuning, others) = keys[starts], np.add.reduceat(counts[:, order], starts, axis=1)
    word = keys & np.uint64(1) == 0
    kept = (n > 0) & (word | (n + others > 1))
    out = pa.Table.from_batches([_blocks(bits, keys[kept], n[kept], tuning[kept])])
    for name, x in (("tokens", n[word].sum()), ("words", (n[word] > 0).sum()), ("tuned", tuning[word].sum())):
        out = out.append_column(name, pa.array([int(x)] * len(out), pa.int64()))
    return out


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts in blocks, a row for each."""
    for batch in batches:
        for i in range(len(batch)):
            keys, (n, tuning) = _read(batch.slice(i, 1), 2)
            for a in range(0, len(keys), 100_000):
                part = slice(a, a + 100_000)
                yield pa.RecordBatch.from_arrays([pa.array(x[part]) for x in (keys & np.uint64(1) == 1, keys.view(np.int64), n, tuning)],
                                                 ["pair", "key", "n", "tuning"])


def _filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filter's bits that the keys in blocks set."""
    for batch in batches:
        for i in range(len(batch)):
            marks = np.unique(_read(batch.slice(i, 1), 2)[0] >> np.uint64(58 - FILTER_BITS))
            at = marks >> np.uint64(6)
            starts = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
            bits = np.bitwise_or.reduceat(np.uint64(1) << (marks & np.uint64(63)), starts)
            yield pa.RecordBatch.from_arrays([pa.array(at[starts].view(np.int64)), pa.array(bits.view(np.int64))], ["at", "bits"])


@dataclass
class Counts:
    """Sorted keys of words and pairs with their counts."""

    keys: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    n: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    tuning: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @classmethod
    def of(cls, *tables: pa.Table) -> Counts:
        keys, n, tuning = (np.concatenate([t[c].to_numpy() for t in tables]) for c in ("key", "n", "tuning"))
        order = np.argsort(keys.view(np.uint64))
        return cls(keys.view(np.uint64)[order], n[order], tuning[order])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the keys, and whether they are there."""
        if not len(self.keys):
            return np.zeros(len(keys), int), np.zeros(len(keys), bool)
        order, at = np.argsort(keys), np.zeros(len(keys), int)
        at[order] = np.searchsorted(self.keys, keys[order])  # much faster in order
        at = np.minimum(at, len(self.keys) - 1)
        return at, self.keys[at] == keys

    def __getstate__(self) -> tuple[int, bytes]:
        return len(self.keys), _packed(self.keys, self.n, self.tuning)

    def __setstate__(self, state: tuple[int, bytes]) -> None:
        self.keys, (self.n, self.tuning) = _unpacked(*state, 2)


@dataclass
class Model:
    sent: Counts
    stored: np.ndarray  # bits of the filter: whether the table of counts can hold a key
    tokens: int
    distinct: int
    slices: int  # as a power of two

    def missing(self, keys: np.ndarray) -> np.ndarray:
        """Positions of the keys whose count has to be looked up in the table."""
        bits = self.stored[keys >> np.uint64(64 - FILTER_BITS)] >> (keys >> np.uint64(58 - FILTER_BITS) & np.uint64(63))
        there = np.flatnonzero(bits & np.uint64(1))
        return there[~self.sent.find(keys[there])[1]]

    def estimates(self, tokens: np.ndarray, joined: Counts, own: np.ndarray | int, learning: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token: its context's bucket, the bigram estimate and its count. ``joined`` has the
        counts that were looked up. A pair that is in neither table occurs nowhere else, so its count
        is ``own``. When learning, the tuning texts' own counts are left out."""
        def count(keys: np.ndarray, default: np.ndarray | int) -> np.ndarray:
            n = np.zeros(len(keys), np.int64) + default
            left = np.arange(len(keys))
            for c in (self.sent, joined):
                at, there = c.find(keys[left])
                n[left[there]] = (c.n[at[there]] - c.tuning[at[there]]) if learning else c.n[at[there]]
                left = left[~there]
            return n

        words, pairs = _keys(tokens)
        n = count(words, 0)
        context = np.roll(n, 1)  # a word is followed by another, or an end, as often as it occurs
        bigram = count(pairs, own) / np.maximum(context, 1)
        bucket = np.where(context > 0, 1 + np.log2(np.maximum(context, 1)).astype(int), 0)
        return np.minimum(bucket, BUCKETS - 1), bigram, n


def learn_weights(seen: np.ndarray, uniform: float) -> np.ndarray:
    """Mixture weights per bucket (bigram, unigram, uniform) from rows of bucket, bigram and
    unigram probability, and number of tokens. Buckets without tokens share the overall weights."""
    def em(p: np.ndarray, n: np.ndarray, start: np.ndarray) -> np.ndarray:
        weights = start
        for _ in range(EM_ROUNDS if len(n) else 0):
            share = p * weights
            weights = (share / share.sum(axis=1, keepdims=True) * n[:, None]).sum(axis=0) / n.sum()
        return np.maximum(weights, 1e-6) / np.maximum(weights, 1e-6).sum()

    p = np.column_stack([seen[:, 1], seen[:, 2], np.full(len(seen), uniform)])
    overall = em(p, seen[:, 3], np.full(3, 1 / 3))
    weights = np.array([em(p[own], seen[own, 3], overall) for own in (seen[:, 0] == b for b in range(BUCKETS))])
    weights[0] = [0, *weights[0, 1:] / weights[0, 1:].sum()]  # no context, no bigram estimate
    return weights


def _with_counts(texts: DataFrame, groups: int, counts: DataFrame, shared: Broadcast[Model],
                 use: Callable[[pa.Table, Model, Counts], pa.Table], schema: T.StructType | str) -> DataFrame:
    """Applies ``use`` to groups of rows, with the model and the counts that it lacks for their ``text``."""
    texts = texts.withColumn("_group", F.pmod(F.hash(*texts.columns), F.lit(groups)))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def asked() -> pa.RecordBatch:
            keys, groups = (np.concatenate(x) for x in zip(*waiting))
            order = np.argsort(keys, kind="stable")
            keys, groups = keys[order], groups[order]
            new = np.append(True, (keys[1:] != keys[:-1]) | (groups[1:] != groups[:-1]))[:len(keys)]
            return _blocks(shared.value.slices, keys[new], groups[new])

        waiting, size = [], 0
        for batch in batches:
            own = batch.column(1).to_numpy().astype(np.int64)
            for row, data, offsets in chunks(batch.column(0)):
                tokens, at = _tokens(data, offsets)
                group = np.repeat(own[row:row + len(at) - 1], np.diff(at))
                for keys in _keys(tokens):
                    lacking = shared.value.missing(keys)
                    waiting.append((keys[lacking], group[lacking]))
                    size += len(waiting[-1][0])
            if size >= COUNTED_AT_ONCE:
                yield asked()
                waiting, size = [], 0
        if waiting:
            yield asked()

    def answer(asked: pa.Table, stored: pa.Table) -> pa.Table:
        keys, groups = _read(asked, 1)
        known, (n, tuning) = _read(stored, 2)
        at, there = Counts(known, n, tuning).find(keys)
        at, group, key = at[there], groups[0, there], keys[there]
        order = np.argsort(group, kind="stable")
        columns = (group.astype(np.int32), key.view(np.int64), n[at], tuning[at])
        return pa.table({c: x[order] for c, x in zip(("_group", "key", "n", "tuning"), columns)})

    def meet(rows: pa.Table, found: pa.Table) -> pa.Table:
        return use(rows, shared.value, Counts.of(found) if len(found) else Counts())

    found = (texts.select("text", "_group").mapInArrow(ask, BLOCK).groupBy("slice")
             .cogroup(counts.select("slice", "size", "data").groupBy("slice"))
             .applyInArrow(answer, "_group int, key long, n long, tuning long"))
    return texts.groupBy("_group").cogroup(found.groupBy("_group")).applyInArrow(meet, schema)


def fit(training: DataFrame, others: DataFrame | None = None) -> tuple[Broadcast[Model], np.ndarray, DataFrame]:
    """The model learned from all of ``text``, its mixture weights, and the table of counts in blocks. It leaves out pairs
    that occur once in the training texts and ``others`` together."""
    spark = training.sparkSession
    tuning = F.pmod(F.xxhash64("doc_id", "text"), F.lit(10)) == 0
    texts = training.select("text", F.when(tuning, "tuning").otherwise("training").alias("kind"))
    if others is not None:
        texts = texts.union(others.select("text", F.lit("other")))
    slices = max(LEAST_SLICES, (texts.count() // TEXTS_A_SLICE).bit_length())
    path = scratch_path(spark, "word-counts")
    (texts.mapInArrow(lambda batches: _count(batches, slices), BLOCK).groupBy("slice")
     .applyInArrow(lambda blocks: _sum(blocks, slices), f"{BLOCK}, tokens long, words long, tuned long").write.parquet(path))
    counts = spark.read.parquet(path)
    tokens, distinct, tuned = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "words", "tuned")]).first()

    blocks = counts.select("size", "data")
    stored = np.zeros(1 << FILTER_BITS, np.uint64)
    bits = blocks.mapInArrow(_filter, "at long, bits long").toArrow()
    np.bitwise_or.at(stored, bits["at"].to_numpy(), bits["bits"].to_numpy().view(np.uint64))
    rows = blocks.mapInArrow(_rows, "pair boolean, key long, n long, tuning long")
    sent = Counts.of(most_frequent(rows.filter("not pair"), WORDS_SENT), most_frequent(rows.filter("pair"), PAIRS_SENT))
    shared = spark.sparkContext.broadcast(Model(sent, stored, tokens, distinct, slices))
    left = max(1, tokens - tuned)

    def observe(rows: pa.Table, model: Model, joined: Counts) -> pa.Table:
        level = lambda p: np.where(p > 0, np.round(-GRID * np.log2(np.maximum(p, 1e-30))), 511).astype(int)
        codes = [np.zeros(0, int)]
        for _, data, offsets in chunks(rows["text"].combine_chunks()) if len(rows) else ():
            bucket, bigram, n = model.estimates(_tokens(data, offsets)[0], joined, 0, learning=True)
            codes.append((bucket * 512 + level(bigram)) * 512 + level(n / left))
        found, times = np.unique(np.concatenate(codes), return_counts=True)
        return pa.table({"code": found, "n": times})

    seen = (_with_counts(training.filter(tuning).select("doc_id", "text"), 1 + tuned // TOKENS_AT_ONCE, counts, shared, observe, "code long, n long")
            .groupBy("code").agg(F.sum("n").alias("n")).toArrow())
    code = seen["code"].to_numpy()
    back = lambda level: np.where(level == 511, 0, 2.0 ** (-level / GRID))
    weights = learn_weights(np.column_stack([code >> 18, back(code >> 9 & 511), back(code & 511), seen["n"].to_numpy()]),
                            1 / (distinct + 1))
    return shared, weights, counts


_SCORES = {"n_tokens": "long", "n_known": "long", "train_tokens": "long", "base_score": "double", "score": "double"}


def _score(rows: pa.Table, m: Model, joined: Counts, weights: np.ndarray) -> pa.Table:
    """The rows without their text, with the scores of it."""
    parts = [(np.zeros(0, int),) * 2 + (np.zeros(0),) * 2]
    trained = rows["_trained"].to_numpy() if len(rows) else ()
    for row, data, offsets in chunks(rows["text"].combine_chunks()) if len(rows) else ():
        tokens, at = _tokens(data, offsets)
        own = np.repeat(trained[row:row + len(at) - 1], np.diff(at)).astype(int)
        bucket, bigram, n = m.estimates(tokens, joined, own, learning=False)
        mixed = (weights[bucket] * np.column_stack([bigram, n / max(1, m.tokens), np.full(len(n), 1 / (m.distinct + 1))])).sum(axis=1)
        base = np.log10((n + 1) / (m.tokens + m.distinct + 1))
        parts.append((np.diff(at), *(np.add.reduceat(x, at[:-1]) for x in ((n > 0).astype(int), base, np.log10(mixed)))))
    n_tokens, n_known, base, score = (np.concatenate(c) for c in zip(*parts))
    out = rows.drop_columns([c for c in ("text", "_trained", "_group") if c in rows.column_names])
    for name, values in zip(_SCORES, (n_tokens, n_known, np.full(len(score), m.tokens), base, score)):
        out = out.append_column(name, pa.array(values))
    return out


def likelihood(docs: DataFrame, training: DataFrame, trained: Column | None = None) -> DataFrame:
    """Adds to ``docs``, apart from its text: ``n_tokens`` (words and one end), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` (add-one unigrams) and ``score``, the log10
    probability of the whole text under the model learned from ``training``.

    Null and empty texts consist of the end only. Repeated rows are scored and counted each.
    If ``training`` is a part of ``docs``, ``trained`` can tell which; that saves lookups."""
    trained = F.lit(False) if trained is None else trained
    docs = docs.select(*[c for c in docs.columns if c not in _SCORES], trained.alias("_trained"))
    shared, weights, counts = fit(training, docs.filter(~F.col("_trained")))
    schema = T.StructType([f for f in docs.schema if f.name not in ("text", "_trained")])
    for name, kind in _SCORES.items():
        schema = schema.add(name, kind)
    return _with_counts(docs, 1 + docs.count() // TEXTS_AT_ONCE, counts, shared,
                        lambda rows, model, joined: _score(rows, model, joined, weights), schema)


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every whole text under a model learned from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    docs = load(spark, data_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    return likelihood(docs, docs.filter(~F.col("held_out")), trained=~F.col("held_out"))
