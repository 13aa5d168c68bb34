"""Compressing vectors to short codes with codebooks learned from all of them.

A vector is cut into parts, and each part is replaced by the number of its nearest codebook
entry. Learning moves every entry to the mean of the parts it owns. To find these without
measuring each part against each entry, the parts of a block of vectors are kept in a tree of
balls, which serves all rounds:

* It is grown from the middle out. Anchors, each the part farthest from those before it, own the
  parts nearest to them. The balls around them are merged upwards in pairs, the tightest pair
  first, and large ones are divided in the same way.
* Each ball knows the sum and the number of its parts. Going down the tree, a ball inherits the
  entries that its parent could not rule out. Once a single one is left, the whole ball belongs
  to it, and its sum and number are all that a round needs.

Blocks have a bounded number of vectors and never leave the task that reads them. Only sums per
codebook entry are shuffled and reach the driver.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysense.llm.vectors import usable
from citysense.session import scratch_path
from citysense.sources.tables import load

PARTS = 16
ENTRIES = 64
ROUNDS = 2
BLOCK_ROWS = 8_192
LEAF = 64
LARGEST = 1 << 24  # components are kept within this range, so that squared distances stay exact


def _apart(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of ``x`` and ``y``."""
    return (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * (x @ y.T)


def _anchors(points: np.ndarray, n: int) -> np.ndarray:
    """For each point, the number of the anchor that owns it, of ``n`` anchors at most."""
    owner, nearest = np.zeros(len(points), int), ((points - points[0]) ** 2).sum(axis=1)
    for anchor in range(1, n):
        farthest = int(nearest.argmax())
        if nearest[farthest] == 0:
            break
        distance = ((points - points[farthest]) ** 2).sum(axis=1)
        stolen = distance < nearest
        owner[stolen], nearest[stolen] = anchor, distance[stolen]
    return owner


def _grow(points: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, list]:
    """The ball of these rows: its rows, those of each smaller ball in it together, and these balls."""
    if len(rows) <= LEAF:
        return rows, []
    owner = _anchors(points[rows], int(len(rows) ** 0.5))
    if not owner.any():  # all alike
        return rows, []
    balls = [_grow(points, rows[owner == anchor]) for anchor in range(owner.max() + 1)]
    centre = np.array([points[r].mean(axis=0) for r, _ in balls])
    radius = np.array([((points[r] - c) ** 2).sum(axis=1).max() ** 0.5 for (r, _), c in zip(balls, centre)])
    around = (np.sqrt(np.maximum(_apart(centre, centre), 0)) + radius[:, None] + radius) / 2
    np.fill_diagonal(around, np.inf)
    for _ in range(len(balls) - 1):
        a, b = divmod(int(around.argmin()), len(balls))
        share = len(balls[a][0]) / (len(balls[a][0]) + len(balls[b][0]))
        radius[a], centre[a] = around[a, b], share * centre[a] + (1 - share) * centre[b]
        balls[a], balls[b] = (np.concatenate([balls[a][0], balls[b][0]]), [balls[a], balls[b]]), None
        around[b], around[:, b] = np.inf, np.inf
        left = np.isfinite(around[a])
        around[a, left] = around[left, a] = (np.sqrt(((centre[left] - centre[a]) ** 2).sum(axis=1)) + radius[left] + radius[a]) / 2
    return next(ball for ball in balls if ball is not None)


class BallTree:
    """The balls of one part position in a block, level by level, with their cached sums."""

    FIELDS = ("points", "order", "start", "end", "child", "total", "centre", "radius")

    def __init__(self, *fields: np.ndarray):
        self.points, self.order, self.start, self.end, self.child, self.total, self.centre, self.radius = fields

    @classmethod
    def grown(cls, points: np.ndarray) -> BallTree:
        root = _grow(points.astype(float), np.arange(len(points)))
        order, points = root[0], points[root[0]]
        queue, start, child = [root], [0], []
        for rows, smaller in queue:  # balls in one ball are neighbours in the queue
            child.append(len(queue) if smaller else 0)
            at = start[len(child) - 1]
            for ball in smaller:
                queue.append(ball)
                start.append(at)
                at += len(ball[0])
        start, end = np.array(start), np.array(start) + [len(rows) for rows, _ in queue]
        sums = np.concatenate([np.zeros((1, points.shape[1]), np.int64), points.cumsum(axis=0)])
        total = sums[end] - sums[start]
        centre = total / (end - start)[:, None]
        radius = np.array([((points[a:b] - c) ** 2).sum(axis=1).max() ** 0.5 for a, b, c in zip(start, end, centre)])
        return cls(points, order, start, end, np.array(child), total, centre, radius)

    def owners(self, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """Who owns what: pairs of numbers and their entries, where the numbers are those of whole
        balls (true) or of single points in tree order (false). Ties go to the lower entry."""
        between = np.sqrt(np.maximum(_apart(entries.astype(float), entries.astype(float)), 0))
        balls, open_entries = np.array([0]), np.ones((1, len(entries)), bool)
        while len(balls):
            distance = np.where(open_entries, _apart(self.centre[balls], entries.astype(float)), np.inf)
            nearest = distance.argmin(axis=1)
            # No point of the ball can be nearer to an entry than to the nearest one if the entry is
            # farther from the centre by more than the radius can make up. Rounding gets some slack.
            lead = distance - distance.min(axis=1, keepdims=True)
            reach = 2 * self.radius[balls][:, None] * between[nearest]
            slack = 1e-9 * (1 + reach + np.where(open_entries, distance, 0).max(axis=1, keepdims=True))
            open_entries &= lead <= reach + slack
            whole = open_entries.sum(axis=1) == 1
            yield balls[whole], open_entries[whole].argmax(axis=1), True
            leaf = ~whole & (self.child[balls] == 0)
            size = (self.end - self.start)[balls[leaf]]
            points = np.arange(size.sum()) + np.repeat(self.start[balls[leaf]] - size.cumsum() + size, size)
            exact = np.where(np.repeat(open_entries[leaf], size, axis=0), _apart(self.points[points], entries), np.iinfo(np.int64).max)
            yield points, exact.argmin(axis=1), False
            divided = ~whole & ~leaf
            balls, open_entries = self._inside(balls[divided], open_entries[divided])

    def _inside(self, balls: np.ndarray, inherited: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The two balls in each of these, with what they inherit."""
        first = self.child[balls]
        return np.concatenate([first, first + 1]), np.concatenate([inherited, inherited])

    def sums(self, entries: np.ndarray) -> np.ndarray:
        """Per entry, the number of points it owns and their sum."""
        found = np.zeros((len(entries), 1 + self.points.shape[1]), np.int64)
        for numbers, owner, whole in self.owners(entries):
            n = (self.end - self.start)[numbers] if whole else np.ones(len(numbers), np.int64)
            np.add.at(found, owner, np.column_stack([n, (self.total if whole else self.points)[numbers]]))
        return found

    def codes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's entry and its squared distance to it, in the order the points came in."""
        owned = np.zeros(len(self.points), int)
        for numbers, owner, whole in self.owners(entries):
            if whole:
                for ball, entry in zip(numbers, owner):
                    owned[self.start[ball]:self.end[ball]] = entry
            else:
                owned[numbers] = owner
        code, error = np.empty_like(owned), np.empty(len(owned), np.int64)
        code[self.order], error[self.order] = owned, ((self.points - entries[owned]) ** 2).sum(axis=1)
        return code, error


def _bounds(width: int, parts: int) -> np.ndarray:
    """Where each part of a vector starts, and its end."""
    return np.arange(parts + 1) * width // parts


def _plant(width: int, parts: int):
    """Turns batches of vectors into blocks: their ids and labels, and a tree for every part."""
    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                block = batch.slice(start, BLOCK_ROWS)
                values = block.column("values").flatten().to_numpy().reshape(len(block), width)
                bounds, packed = _bounds(width, parts), io.BytesIO()
                trees = [BallTree.grown(values[:, a:b]) for a, b in zip(bounds, bounds[1:])]
                np.savez(packed, **{f"{i}-{name}": getattr(t, name) for i, t in enumerate(trees) for name in BallTree.FIELDS})
                one = lambda c: pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), pa.concat_arrays([block.column(c)]))
                yield pa.RecordBatch.from_arrays([one("vec_id"), one("label"), pa.array([packed.getvalue()], pa.binary())],
                                                 ["vec_ids", "labels", "trees"])
    return plant


def _trees(packed: bytes, parts: int) -> Iterator[BallTree]:
    with np.load(io.BytesIO(packed)) as stored:
        for i in range(parts):
            yield BallTree(*[stored[f"{i}-{name}"] for name in BallTree.FIELDS])


def _moved(blocks: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks with every entry moved to the mean, rounded down, of the parts it owns."""
    def owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros((len(b), 1 + b.shape[1]), np.int64) for b in books]
        for batch in batches:
            for packed in batch.column(0):
                for i, tree in enumerate(_trees(packed.as_py(), len(books))):
                    found[i] += tree.sums(books[i])
        for i, sums in enumerate(found):
            entry, place = np.indices(sums.shape)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(sums.size, i)), pa.array(entry.ravel()), pa.array(place.ravel()),
                                              pa.array(sums.ravel())], ["part", "entry", "place", "total"])

    totals = (blocks.select("trees").mapInArrow(owned, "part long, entry long, place long, total long")
              .groupBy("part", "entry", "place").agg(F.sum("total").alias("total")).toArrow())
    sums = [np.zeros((len(b), 1 + b.shape[1]), np.int64) for b in books]
    for i, found in enumerate(sums):
        own = totals["part"].to_numpy() == i
        found[totals["entry"].to_numpy()[own], totals["place"].to_numpy()[own]] = totals["total"].to_numpy()[own]
    return [np.where(s[:, :1] > 0, s[:, 1:] // np.maximum(s[:, :1], 1), b) for s, b in zip(sums, books)]


def compressed_vectors(table: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                       scale: int = 256) -> tuple[DataFrame, list[np.ndarray]]:
    """Per vector ``vec_id``, ``label``, ``code`` (two hex digits for each part) and ``error`` (sum of
    squared distances to the entries), and the codebook of every part.

    Components count as ``floor(scale * component)``, within 2^24 of zero. The codebooks start as the
    vectors with the smallest ids. Vectors that are null or hold null or non-finite components are left
    out. Of uneven vectors, those not as long as the first one keep a null code and error. Parts
    differ by one component if the length is not a multiple of their number. Repeated rows stay.
    An empty table gives no rows and no codebooks."""
    if entries > 256:
        raise ValueError("two hex digits number at most 256 entries")
    spark = table.sparkSession
    whole = lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST))
    vectors = table.filter(usable("embedding")).select("vec_id", "label", F.transform("embedding", whole).alias("values"))
    # Spark sorts the ids alone, and the vectors of equal ids, in the tasks; `entries` rows come back.
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "values").select("values").limit(1).collect()
    coded = f"vec_id long, label {table.schema['label'].dataType.simpleString()}, code string, error long"
    if not first:
        return spark.createDataFrame([], coded), []
    width = len(first[0][0])
    even = vectors.filter(F.size("values") == width)
    start = np.array([r[0] for r in even.orderBy(F.asc_nulls_last("vec_id"), "values").select("values").limit(entries).collect()], np.int64)
    bounds = _bounds(width, parts)
    books = [start[:, a:b] for a, b in zip(bounds, bounds[1:])]

    path = scratch_path(spark, "ball-trees")
    label = table.schema["label"].dataType.simpleString()
    even.mapInArrow(_plant(width, parts), f"vec_ids array<long>, labels array<{label}>, trees binary").write.parquet(path)
    blocks = spark.read.parquet(path)
    for _ in range(rounds):
        books = _moved(blocks, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                block = batch.slice(i, 1)
                found = [tree.codes(book) for tree, book in zip(_trees(block.column("trees")[0].as_py(), parts), books)]
                digits = np.column_stack([code for code, _ in found]).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [block.column("vec_ids").flatten(), block.column("labels").flatten(),
                     pa.array([row.tobytes().hex() for row in digits]), pa.array(sum(error for _, error in found))],
                    ["vec_id", "label", "code", "error"])

    uneven = vectors.filter(F.size("values") != width).select("vec_id", "label", F.lit(None).cast("string"), F.lit(None).cast("long"))
    return blocks.mapInArrow(encode, coded).union(uneven), books


def fingerprint(books: list[np.ndarray]) -> str:
    """SHA-256 of all codebook components in order, written in decimal and joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, with the error summed over all embeddings of its label."""
    codes, books = compressed_vectors(load(spark, data_dir, "embeddings"))
    path = scratch_path(spark, "vector-codes")
    codes.write.parquet(path)
    codes = spark.read.parquet(path)
    errors = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return (codes.join(errors, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(fingerprint(books)).alias("codebooks_sha256")))
