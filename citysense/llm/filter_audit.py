"""What each of five document filters removes, alone and after others.

The filters play a removal game: a coalition of filters is worth the documents that at least one
of them fails. With the 32 worths of a part of the corpus known, no order has to be run: what a
filter removes at a step is the difference of two coalitions. A filter's Shapley value, its mean
removal over all orders, is the potential of all five filters less the potential without it.

Filters, by the condition that fails a document (a word is a run of characters other than space
and the control characters 9 to 13):

A  fewer than 50 words
B  distinct words are under 65% of all words
C  capital letters A to Z are over 5% of all characters
D  holds any of # $ % & * |
E  another document with a smaller id has the same text
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citysense.llm.textops import chunks, word_hashes
from citysense.sources.tables import load

FILTERS = "ABCDE"
LEAST_WORDS = 50
LEAST_DISTINCT = 65  # percent of all words
MOST_CAPITALS = 5  # percent of all characters
SYMBOLS = b"#$%&*|"
COPY = 1 << FILTERS.index("E")

REPORT = """part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long,
            good_lost long, toxic_lost long, shapley long"""


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many bytes of each text are flagged."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def text_failures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For every text, the filters A to D that it fails, as bits."""
    words, words_at = word_hashes(data, offsets, fold_case=False)
    n = np.diff(words_at)
    rows = np.repeat(np.arange(len(n)), n)
    order = np.lexsort((words, rows))
    words, rows = words[order], rows[order]
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (rows[1:] != rows[:-1])
    distinct = np.bincount(rows[new], minlength=len(n))
    characters = _per_text((data & 0xC0) != 0x80, offsets)
    capitals = _per_text((data >= 65) & (data <= 90), offsets)
    symbols = _per_text(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), offsets)
    failed = [n < LEAST_WORDS, 100 * distinct < LEAST_DISTINCT * n, 100 * capitals > MOST_CAPITALS * characters, symbols > 0]
    return sum(f.astype(np.int32) << i for i, f in enumerate(failed))


@F.arrow_udf(T.IntegerType())
def _failures(texts: pa.Array) -> pa.Array:
    found = [text_failures(data, offsets) for _, data, offsets in chunks(texts)]
    return pa.array(np.concatenate(found) if found else np.zeros(0, np.int32), pa.int32())


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by ``part`` (their source), ``failed`` (filters as bits), ``good`` and ``toxic``.

    Equal texts fail A to D alike, so copies are counted together and only the one with the
    smallest id passes E. Rows that repeat this id all pass, and so do documents without an id,
    which are nobody's earlier copy either."""
    marks = labels.groupBy("doc_id").agg(F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
                                         F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    kind = ["part", "failed", "good", "toxic"]
    rows = (docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), _failures("text").alias("failed"),
                        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))
            .join(marks, "doc_id", "left").na.fill(False, ["good", "toxic"])
            .groupBy("doc_id", "digest", *kind).agg(F.count("*").alias("n")))
    copies = rows.groupBy("digest", *kind).agg(
        F.sum("n").alias("n"), F.min("doc_id").alias("smallest"), F.min_by("n", "doc_id").alias("repeats"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("unnamed"))
    first = F.col("smallest") == F.min("smallest").over(Window.partitionBy("digest"))
    copies = copies.withColumn("pass", F.col("unnamed") + F.when(first, F.col("repeats")).otherwise(0))
    outcomes = F.inline(F.array(F.struct(F.col("failed"), F.col("pass").alias("documents")),
                                F.struct((F.col("failed") + COPY).alias("failed"), (F.col("n") - F.col("pass")).alias("documents"))))
    return (copies.select("part", "good", "toxic", outcomes).groupBy(*kind).agg(F.sum("documents").alias("documents")).filter("documents > 0"))


def potentials(worth: np.ndarray) -> np.ndarray:
    """The potential of every coalition times the factorial of its size, which is a whole number.

    ``worth`` has a column per coalition. A coalition's potential is the mean, over its members,
    of the potential without the member, plus its worth divided by its size."""
    found = np.zeros_like(worth)
    for coalition in range(1, worth.shape[1]):
        members = [1 << i for i in range(coalition.bit_length()) if coalition >> i & 1]
        found[:, coalition] = factorial(len(members) - 1) * worth[:, coalition] + sum(found[:, coalition ^ m] for m in members)
    return found


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every order and step of each part, from the worths of its coalitions."""
    everything = (1 << len(FILTERS)) - 1
    for batch in batches:
        rows = pa.table(batch.columns, names=batch.schema.names).to_pylist()
        worth = {c: np.array([r[c] for r in rows], np.int64).reshape(len(rows), -1) for c in ("failed", "good", "toxic")}
        potential = potentials(worth["failed"])
        out = {name: [] for name in ("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                                     "toxic_lost", "shapley")}
        for i, row in enumerate(rows):
            failed, good, toxic = (worth[c][i] for c in ("failed", "good", "toxic"))
            for order in permutations(range(len(FILTERS))):
                before = 0
                for step, number in enumerate(order, 1):
                    after, others = before | 1 << number, everything ^ 1 << number
                    removed = failed[after] - failed[before]
                    values = (row["part"], "".join(FILTERS[k] for k in order), step, row["documents"] - failed[after], removed,
                              failed[1 << number] - removed, failed[everything] - failed[others], good[after] - good[before],
                              toxic[after] - toxic[before], potential[i, everything] - len(FILTERS) * potential[i, others])
                    for column, value in zip(out.values(), values):
                        column.append(value)
                    before = after
        yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.string() if k in ("part", "filter_order") else pa.int32() if k == "step" else pa.int64())
                                          for k, v in out.items()})


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each source, each of the 120 filter orders and each step: documents ``kept`` after it,
    ``removed`` by it, ``redundant`` (failing, but removed earlier), ``unique_fails`` (failing this
    filter only), good and toxic ones lost, and ``shapley``, the filter's removals summed over all orders.

    Null texts read as empty, a null source as an empty name. An empty table gives no rows."""
    counts = failed_filters(docs, labels)
    fails = [F.col("failed").bitwiseAND(coalition) != 0 for coalition in range(1 << len(FILTERS))]
    worth = lambda extra: F.array(*[F.sum(F.when(f & extra, F.col("documents")).otherwise(0)) for f in fails])
    worths = counts.groupBy("part").agg(F.sum("documents").alias("documents"), worth(F.lit(True)).alias("failed"),
                                        worth(F.col("good")).alias("good"), worth(F.col("toxic")).alias("toxic"))
    return worths.mapInArrow(_report, REPORT)


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the five filters act on the documents of each source, in every order."""
    return filter_interactions(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))
