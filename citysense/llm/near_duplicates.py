"""Groups of near-duplicate texts: an exact join on the Jaccard similarity of word shingles.

A text's set holds its distinct runs of ``WORDS`` words. Two texts link when their sets'
intersection is at least ``SIMILARITY`` of their union. The join never compares all pairs:

1. Shingles are put in one order for all texts, rare ones first. Linked texts must share a
   shingle among the first few of that order, the prefix. Texts with equal sets share one
   set key and count as one from here on.
2. Texts that share a prefix shingle are candidates if their lengths, and what follows the
   shared shingle, leave room for enough common shingles. Each set also has a signature of
   512 parity bits, long ones a second with a bit or two for each shingle: two sets differ in at
   least as many shingles as their signatures in bits.
3. Every candidate pair is verified once, on the whole sets.

Large groups of near copies would still give a pair for every two members. So neighbours by
length or in another order come first: every text is verified with a few of them, those whose
signatures promise a link before all others. The groups they form are found, and only pairs between
different groups remain to be verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citysense.llm.counting import most_frequent
from citysense.llm.textops import chunks, frugal, give_back_memory, mix, shingle_hashes, word_hashes
from citysense.operators.components import connected_components
from citysense.operators.joins import bounded_broadcast
from citysense.session import scratch_path
from citysense.sources.tables import load

WORDS = 5
# Links need 100 * intersection >= 75 * union.
SIMILARITY = (3, 4)
# Shingles whose frequency is known when they are put in order, at most; all others count as
# rare. The order only decides how many candidates there are, not which pairs link.
KNOWN_SHINGLES = 500_000
SIGNATURE = 8  # numbers of 64 bits
LONG_SET = 512  # shingles from which a set has a second, longer signature, since the first one fills up
COUNTED_AT_ONCE = 1_000_000
# Neighbours that a text picks for the first round. All other candidates wait for the second.
PICKED = 2
# Shingles of a text that look for these neighbours, on average; a quarter of them is in its prefix.
SCOUTS = 64
# How far apart neighbours stand in an arbitrary order. Only the long lists of large groups, where
# few of all pairs may link, reach the larger distances.
DISTANCES = (1, *(1 << k for k in range(4, 11)))


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text."""
    for _, data, offsets in chunks(texts):
        found, owner = shingle_hashes(*word_hashes(data, offsets), WORDS)
        ends = np.searchsorted(owner, np.arange(len(offsets)))
        for a, b in zip(ends, ends[1:]):
            yield np.unique(found[a:b])


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that several texts near each other in the table share, with their number."""
    def counted(sets: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(sets), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found[n > 2].view(np.int64)), pa.array(n[n > 2])], ["shingle", "n"])

    waiting, size = [], 0
    for batch in batches:
        for one in _sets(batch.column(0)):
            waiting.append(one)
            size += len(one)
            if size >= COUNTED_AT_ONCE:
                yield counted(waiting)
                waiting, size = [], 0
    if waiting:
        yield counted(waiting)
    give_back_memory()


def frequent_shingles(docs: DataFrame, limit: int = KNOWN_SHINGLES) -> np.ndarray:
    """The most frequent shingles of all texts, ``limit`` at most, rarest first."""
    counts = docs.select("text").mapInArrow(_repeated, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    path = scratch_path(docs.sparkSession, "shingle-counts")
    counts.write.parquet(path)
    counts = docs.sparkSession.read.parquet(path)
    rows = most_frequent(counts, limit)
    order = np.lexsort((rows["shingle"].to_numpy(), rows["n"].to_numpy()))
    return rows["shingle"].to_numpy()[order].view(np.uint64)


def _key(shingles: np.ndarray) -> int:
    """Identifies a set; 0 for the empty one."""
    if not len(shingles):
        return 0
    total = np.array([np.add.reduce(mix(shingles)), len(shingles)], np.uint64)
    return int(mix(total[:1] ^ mix(total[1:])).view(np.int64)[0])


def _parity(shingles: np.ndarray, bits: int) -> np.ndarray:
    """For each of the bits, a power of two, whether an odd number of shingles falls on it. The two
    halves of a signature, combined by exclusive or, are the signature of half as many bits."""
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _profile(frequent: np.ndarray):
    """Column function: each text's set key, set size, signatures and prefix. Of the texts of a batch
    with equal sets, only the first has a prefix, so large groups of copies don't repeat it."""
    shared = SparkSession.active().sparkContext.broadcast(frequent)
    kind = T.StructType([T.StructField("key", T.LongType()), T.StructField("n", T.LongType()),
                         T.StructField("signature", T.ArrayType(T.LongType())),
                         T.StructField("long_signature", T.ArrayType(T.LongType())),
                         T.StructField("prefix", T.ArrayType(T.LongType()))])

    @F.arrow_udf(kind)
    @frugal
    def profile(texts: pa.Array) -> pa.Array:
        by_value = np.argsort(shared.value)
        known = shared.value[by_value]
        keys, sizes, signatures, long_signatures, prefixes, seen = [], [], [], [], [], set()
        for s in _sets(texts):
            n, key = len(s), _key(s)
            keys.append(key)
            sizes.append(n)
            signatures.append(_parity(s, 64 * SIGNATURE))
            long_signatures.append(_parity(s, 1 << n.bit_length()) if n >= LONG_SET else None)
            if key in seen:
                prefixes.append(None)
                continue
            seen.add(key)
            if len(known):
                at = np.minimum(np.searchsorted(known, s), len(known) - 1)
                common = known[at] == s
                s = np.concatenate([s[~common], s[common][np.argsort(by_value[at[common]])]])
            prefixes.append(s[:n - -(-3 * n // 4) + 1 if n else 0].view(np.int64))
        return pa.StructArray.from_arrays(
            [pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()),
             *[pa.array(c, pa.list_(pa.int64())) for c in (signatures, long_signatures, prefixes)]], names=kind.names)
    return profile


def _room(n: Column, m: Column, place: Column, other: Column) -> Column:
    """Whether sets of ``n`` and ``m`` shingles can link if the first that they share stands at
    these places: enough must be left after it."""
    needed = F.ceil((n + m) * 3 / 7)
    shorter = F.when(n <= m, place <= n - F.ceil(n * 6 / 7)).otherwise(other <= m - F.ceil(m * 6 / 7))
    return (F.least(n, m) * 4 >= F.greatest(n, m) * 3) & (F.least(n - place, m - other) >= needed) & shorter


def _bits_apart(signature: Column, other: Column) -> Column:
    return sum((F.bit_count(signature[i].bitwiseXOR(other[i])) for i in range(SIGNATURE)), F.lit(0))


def _alike(n: Column, m: Column, apart: Column) -> Column:
    """Whether sets of these sizes can link if their signatures are ``apart`` bits apart: linked
    sets differ in at most a seventh of the sum of their sizes."""
    return apart * 7 <= n + m


def _long_bits_apart(signature: Column, other: Column) -> Column:
    """The same for long signatures, the longer one halved if their lengths differ; null without one."""
    half = lambda x: F.zip_with(F.slice(x, F.lit(1), F.size(x) / 2), F.slice(x, F.size(x) / 2 + 1, F.size(x) / 2), lambda p, q: p.bitwiseXOR(q))
    fitted = lambda x, y: F.when(F.size(x) > F.size(y), half(x)).otherwise(x)
    differing = F.zip_with(fitted(signature, other), fitted(other, signature), lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    return F.aggregate(differing, F.lit(0), lambda total, bits: total + bits)


def _promising(n: Column, m: Column, apart: Column) -> Column:
    """Whether sets of these sizes probably link: shingles that fall on the same bit cancel out,
    so more of them differ than bits do."""
    half = 32 * SIGNATURE
    return F.coalesce(_alike(n, m, F.log1p(-apart / half) * -half), F.lit(False))


def _scouts(shingle: Column, n: Column) -> Column:
    """Whether a shingle is one of about ``SCOUTS`` of a set of ``n``. Sets of similar size choose
    the same ones of those they share."""
    return shingle.bitwiseAND((1 << 20) - 1) * n <= SCOUTS << 20


def _verified(docs: DataFrame, sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs of set keys ``a``, ``b`` whose sets are similar enough."""
    spark = docs.sparkSession
    examples = sets.filter("n > 0").groupBy("key").agg(F.min("example").alias("example"))
    # Long texts share passages with many others. Their long signatures tell most of them apart.
    path = scratch_path(spark, "possible-pairs")
    pairs.write.parquet(path)
    pairs = spark.read.parquet(path)
    keys = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    signed = (sets.filter(F.col("long_signature").isNotNull()).select("key", "n", "long_signature").join(keys, "key", "left_semi")
              .groupBy("key").agg(F.first(F.struct("n", "long_signature")).alias("s")))
    one, other = (signed.select(F.col("key").alias(side), F.col("s").alias(f"s_{side}")) for side in "ab")
    apart = _long_bits_apart(F.col("s_a.long_signature"), F.col("s_b.long_signature"))
    pairs = (pairs.join(one, "a", "left").join(other, "b", "left")
             .filter(F.coalesce(_alike(F.col("s_a.n"), F.col("s_b.n"), apart), F.lit(True))).select("a", "b"))
    path = scratch_path(spark, "candidate-pairs")
    pairs.write.parquet(path)
    pairs = spark.read.parquet(path)
    keys = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    wanted = bounded_broadcast(examples.join(keys, "key"), 2_000_000)
    # Both joins below need the texts by key, so one exchange serves them. A key's texts are equal.
    texts = docs.select(F.xxhash64("text").alias("example"), "text").join(wanted, "example").groupBy("key").agg(F.max("text").alias("text"))

    @F.arrow_udf(T.BooleanType())
    @frugal
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(_sets(left), _sets(right)):
            common = len(np.intersect1d(x, y, assume_unique=True))
            out.append(4 * common >= 3 * (len(x) + len(y) - common))
        return pa.array(out, pa.bool_())

    found = (pairs.join(texts.select(F.col("key").alias("a"), F.col("text").alias("left")), "a")
             .join(texts.select(F.col("key").alias("b"), F.col("text").alias("right")), "b")
             .filter(similar("left", "right")).select("a", "b"))
    path = scratch_path(spark, "links")
    found.write.parquet(path)
    return spark.read.parquet(path)


def _pairs(left: str, right: str) -> list[Column]:
    return [F.least(left, right).alias("a"), F.greatest(left, right).alias("b")]


def _members(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``example`` (hash of its text), ``n_shingles`` and the
    ``component`` of linked sets that its own set is in."""
    spark = docs.sparkSession
    path = scratch_path(spark, "shingle-sets")
    profile = _profile(frequent_shingles(docs))
    docs.select("doc_id", F.xxhash64("text").alias("example"), profile("text").alias("p")).select("doc_id", "example", "p.*").write.parquet(path)
    sets = spark.read.parquet(path)

    # Neighbours by length among the texts that share a prefix shingle. One row stays of each set.
    row = [F.col(c) for c in ("key", "n", "place")]
    order = Window.partitionBy("shingle").orderBy("n", "key")
    key, last, following = F.col("key"), F.col("last_key"), F.col("next_key")
    one_of_each = F.when(last.isNull(), following != key).otherwise((last != key) | ((following != key) & (F.col("first_key") == key)))
    lists = sets.select("key", "n", F.posexplode("prefix").alias("place", "shingle")).select(
        "shingle", *row, *[F.lag(c).over(order).alias(f"last_{c}") for c in ("key", "n", "place")],
        F.lead("key").over(order).alias("next_key"),
        F.first("key").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("first_key"))
    path = scratch_path(spark, "shared-shingles")
    lists.filter(one_of_each).drop("next_key", "first_key").write.parquet(path)
    shared = spark.read.parquet(path)
    listed = shared.select("shingle", *row)
    close = lambda rows: (rows.filter(F.col("last_key") != F.col("key"))
                          .filter(_room(*map(F.col, ("n", "last_n", "place", "last_place")))).select(*_pairs("key", "last_key")))
    scouts = _scouts(F.col("shingle"), F.col("n"))
    near = close(shared.filter(scouts))
    # Neighbours in two arbitrary orders as well: where one chain through a group breaks, others hold.
    for other_order in (F.col("key"), F.xxhash64("key")):
        order = Window.partitionBy("shingle").orderBy(other_order)
        others = F.array(*[F.lag(F.struct(*row), distance).over(order) for distance in DISTANCES])
        near = near.union(close(listed.filter(scouts).select(*row, others.alias("others"))
                                .select(*row, F.explode(F.array_compact("others")).alias("last"))
                                .select(*row, *[F.col(f"last.{c}").alias(f"last_{c}") for c in ("key", "n", "place")])))
    near = near.groupBy("a", "b").agg(F.count("*").alias("times"))
    signed = sets.filter("n > 0").select("key", "n", "signature").dropDuplicates(["key"])
    one, other = (signed.select(*[F.col(c).alias(f"{c}_{side}") for c in signed.columns]) for side in "ab")
    sizes = F.col("n_a"), F.col("n_b")
    near = (near.join(one, F.col("a") == F.col("key_a")).join(other, F.col("b") == F.col("key_b"))
            .withColumn("apart", _bits_apart(F.col("signature_a"), F.col("signature_b")))
            .filter(_alike(*sizes, F.col("apart"))).select("a", "b", "times", _promising(*sizes, F.col("apart")).alias("promising")))
    best = [F.desc("promising"), F.when(~F.col("promising"), -F.col("times")), F.xxhash64("a", "b")]
    picks = {f"pick_{side}": F.row_number().over(Window.partitionBy(side).orderBy(*best)) for side in "ab"}
    path = scratch_path(spark, "first-pairs")
    near.withColumns(picks).filter(F.least(*picks) <= PICKED).select("a", "b").write.parquet(path)
    near = spark.read.parquet(path)
    first = _verified(docs, sets, near)
    group = connected_components(first)

    # What remains: texts of different groups that share a prefix shingle. In each list, every
    # text outside the list's largest group meets all texts of other groups.
    listed = (listed.join(group.withColumnRenamed("node", "key"), "key", "left")
              .withColumn("component", F.coalesce("component", "key")))
    path = scratch_path(spark, "grouped-shingles")
    listed.write.parquet(path)
    listed = spark.read.parquet(path)
    largest = (listed.groupBy("shingle", "component").agg(F.count("*").alias("texts"))
               .groupBy("shingle").agg(F.max_by("component", F.struct("texts", "component")).alias("largest"), F.count("*").alias("groups"))
               .filter("groups > 1").drop("groups"))
    mixed = listed.join(largest, "shingle").join(signed.select("key", "signature"), "key")
    outside = mixed.filter("component != largest").select("shingle", *[F.col(c).alias(f"own_{c}") for c in ("key", "n", "place", "component", "signature")])
    rest = (mixed.join(outside, "shingle").filter("component != own_component")
            .filter(_room(*map(F.col, ("n", "own_n", "place", "own_place"))))
            .filter(_alike(F.col("n"), F.col("own_n"), _bits_apart(F.col("signature"), F.col("own_signature"))))
            .select(*_pairs("key", "own_key")).distinct().join(near, ["a", "b"], "left_anti"))
    group = connected_components(first.union(_verified(docs, sets, rest)))

    return (sets.select("doc_id", "example", F.col("n").alias("n_shingles"), "key").join(group.withColumnRenamed("node", "key"), "key", "left")
            .withColumn("component", F.coalesce("component", "key")))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` (size of its set) and ``component_id``, the
    smallest id that links lead to, its own included.

    Texts without words, null ones too, have no shingles and link with nothing. A text with
    fewer than ``WORDS`` words has its whole sequence as its only shingle. Repeated rows stay.
    Documents without an id take part, but never name a group of which others have one."""
    members = _members(docs)
    smallest = members.filter("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return members.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicate texts that each document belongs to."""
    return near_duplicate_groups(load(spark, data_dir, "documents"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """One document of every group of near duplicates: the one with the smallest id, if any has one.

    Different texts under one id stay if their groups differ. Texts without words are in no group
    and stay, but of those with the same id and text only one does."""
    members = _members(docs)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "example")).alias("first")
    kept = (members.filter("n_shingles > 0").groupBy("component").agg(first)
            .select(F.col("first.doc_id").alias("_id"), F.col("first.example").alias("_kept"), F.lit(False).alias("_wordless"))
            .union(members.filter("n_shingles = 0").select("doc_id", "example", F.lit(True)).distinct()))
    own = F.when(F.col("_wordless") & F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return (docs.withColumn("_example", F.xxhash64("text"))
            .join(kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_example") == F.col("_kept")))
            .withColumn("_own", own).dropDuplicates(["doc_id", "_example", "_own"]).select(*docs.columns))
