"""A text classifier that averages learned subword vectors.

Every word and every run of ``GRAM`` bytes of a text is hashed to one of ``2 ** BITS``
buckets; a word that repeats the one before it also counts in a bucket of its own. Each bucket has a learned vector; the mean of a text's vectors goes through a
softmax over two classes. Stochastic gradient descent in numpy learns vectors and output
weights from a bounded number of labelled documents. Because the output is linear in the
mean, each bucket's share of the class margin can be worked out once, and scoring a whole
text then only averages these shares.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citysense.llm.textops import chunks, frugal, word_hashes
from citysense.sources.tables import load

BITS = 17
GRAM = 4
DIM = 8
REPEATED = 0
# Labelled documents learned from, at most; a document's features are at most one count per bucket.
TRAINING_DOCS = 3_000
EPOCHS = 6
RATE = 0.5
SEED = 7


def _buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and byte runs, and the row each belongs to."""
    words, words_at = word_hashes(data, offsets, fold_case=False)
    rows = np.arange(len(offsets) - 1)
    word_rows = np.repeat(rows, np.diff(words_at))
    n = max(0, len(data) - GRAM + 1)
    grams = np.zeros(n, np.uint32)
    for k in range(GRAM):
        grams = grams << np.uint32(8) | data[k:k + n]
    byte_rows = np.repeat(rows, np.diff(offsets))
    whole = byte_rows[:n] == byte_rows[len(data) - n:]
    again = word_rows[1:][(words[1:] == words[:-1]) & (word_rows[1:] == word_rows[:-1])]
    grams = (grams[whole] * np.uint32(2654435761)) >> np.uint32(32 - BITS)
    return (np.concatenate([words >> np.uint64(64 - BITS), grams, np.full(len(again), REPEATED)]).astype(np.int32),
            np.concatenate([word_rows, byte_rows[:n][whole], again]))


_FEATURES = T.StructType([T.StructField("bucket", T.ArrayType(T.IntegerType())),
                          T.StructField("share", T.ArrayType(T.FloatType()))])


@F.arrow_udf(_FEATURES)
@frugal
def text_features(texts: pa.Array) -> pa.Array:
    """Column of a text's distinct buckets and the share of its features in each."""
    buckets, shares = [], []
    for _, data, offsets in chunks(texts, limit=1):
        found, n = np.unique(_buckets(data, offsets)[0], return_counts=True)
        buckets.append(found)
        shares.append((n / max(1, n.sum())).astype(np.float32))
    return pa.StructArray.from_arrays([pa.array(buckets, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))],
                                      names=["bucket", "share"])


def train(features: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = EPOCHS) -> np.ndarray:
    """Learn from (buckets, shares) of each text and its 0/1 label.

    Returns each bucket's share of the margin between class 1 and class 0, and the bias as
    the last entry. Without texts of both classes the margin only reflects their frequency."""
    random = np.random.default_rng(SEED)
    vectors = random.uniform(-1 / DIM, 1 / DIM, (1 << BITS, DIM)).astype(np.float32)
    output, bias = np.zeros((DIM, 2), np.float32), np.zeros(2, np.float32)
    steps = max(1, epochs * len(labels))
    done = 0
    for _ in range(epochs):
        for i in random.permutation(len(labels)):
            rate = RATE * (1 - done / steps)
            done += 1
            bucket, share = features[i]
            mean = share @ vectors[bucket]
            scores = mean @ output + bias
            p = np.exp(scores - scores.max())
            error = p / p.sum()
            error[labels[i]] -= 1
            back = output @ error
            output -= rate * np.outer(mean, error)
            bias -= rate * error
            vectors[bucket] -= rate * len(bucket) ** 0.5 * np.outer(share, back)
    margin = output[:, 1] - output[:, 0]
    return np.append(vectors @ margin, bias[1] - bias[0]).astype(np.float32)


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", limit: int = TRAINING_DOCS) -> np.ndarray:
    """Learn the label from the documents that carry one, ``limit`` of them at most, chosen
    by a hash of the id so that reruns agree. Rows without id, label or text don't count."""
    known = labels.filter(F.col(label).isin(0, 1)).select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("_label"))
    chosen = known.orderBy(F.xxhash64("_id"), "_label").limit(limit)
    rows = (docs.filter("text is not null").select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
            .select("doc_id", "_label", text_features("text").alias("f")).orderBy("doc_id", "_label").toArrow().combine_chunks())
    features = [(b.values.to_numpy(), s.values.to_numpy()) for b, s in zip(*rows["f"].combine_chunks().flatten())]
    return train(features, rows["_label"].to_numpy())


def score(text: Column | str, model: np.ndarray) -> Column:
    """Column of the probability of class 1 for each whole text. Null and empty texts have no
    features and get the probability that the bias alone gives."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf(T.DoubleType())
    @frugal
    def probability(texts: pa.Array) -> pa.Array:
        margins, bias = shared.value[:-1].astype(np.float64), float(shared.value[-1])
        out = np.empty(len(texts))
        for row, data, offsets in chunks(texts):
            bucket, owner = _buckets(data, offsets)
            n = len(offsets) - 1
            total = np.bincount(owner, margins[bucket], minlength=n)
            out[row:row + n] = total / np.maximum(1, np.bincount(owner, minlength=n)) + bias
        return pa.array(1 / (1 + np.exp(-out)))
    return probability(text)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A third of all ids, by checksum, that is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every whole text, learned from the labels outside the held-out third."""
    docs = load(spark, data_dir, "documents")
    model = fit(docs, load(spark, data_dir, "labels").filter(~is_held_out()))
    scored = docs.select("doc_id", is_held_out().alias("held_out"), score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier doesn't reject."""
    return docs.filter(score("text", fit(docs, labels)) >= 0.5)
