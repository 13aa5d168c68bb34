"""Shards of nearly equal bytes by histogram sort.

Every document has a 64-bit place: the checksum of its text above a hash of its id, so
copies of a text lie side by side while a large group of copies can still be cut anywhere.
Each round sums the bytes below evenly spaced probes inside the ranges that still hold a
shard boundary, and keeps the range that the boundary falls into. When every boundary is
within tolerance, the rows are exchanged once. Only sums per probe reach the driver: at
most ``2 ** BITS`` for each boundary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citysense.session import scratch_path
from citysense.sources.tables import load

BITS = 8
ROW_BYTES = 16
LANE_ROWS = 200_000


def _measured(docs: DataFrame) -> DataFrame:
    """Adds ``size``, ``text_crc32`` and the document's ``place``, from 0 to 2 ** 63."""
    text = F.coalesce(F.col("text"), F.lit(""))
    crc = F.crc32(text.cast("binary"))
    # Rows without an id are told apart by their position, so they can be spread as well.
    own = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("row "), F.monotonically_increasing_id())))
    return docs.withColumns({
        "size": F.octet_length(text).cast("long") + ROW_BYTES,
        "text_crc32": crc,
        "place": F.shiftleft(crc, 31).bitwiseOR(F.shiftrightunsigned(own, 33))})


def find_splitters(measured: DataFrame, shards: int, tolerance: float = 0.001) -> list[int]:
    """Places at which shards 1, 2, ... begin, so that each shard's bytes differ from an
    equal share by at most ``tolerance`` of it, or by the document that lies on the boundary."""
    spans = [(0, 1 << 63, 0)] * (shards - 1)  # start, width and bytes below, of each boundary's range
    fixed: dict[int, int] = {}
    total = None
    while len(fixed) < shards - 1:
        open_spans = {spans[i][:2] for i in range(shards - 1) if i not in fixed}
        width = next(iter(open_spans))[1]
        step = max(1, width >> BITS)
        begins = sorted(begin for begin, _ in open_spans)
        probe = F.shiftright("place", step.bit_length() - 1)
        rows = measured if total is None else measured.filter(
            F.shiftright("place", width.bit_length() - 1).isin([b // width for b in begins]))
        sums = {r["probe"] * step: (r["bytes"], r["n"]) for r in
                rows.groupBy(probe.alias("probe")).agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()}
        if total is None:
            total = sum(b for b, _ in sums.values())
            if not total:
                return []
        for i in range(shards - 1):
            if i in fixed:
                continue
            begin, _, below = spans[i]
            target = total * (i + 1) / shards
            inside = sorted(p for p in sums if begin <= p < begin + width)
            for p in inside:
                size, n = sums[p]
                if below + size >= target:
                    early, late = target - below, below + size - target
                    if min(early, late) <= tolerance * total / shards or n == 1 or step == 1:
                        fixed[i] = p if early <= late else p + step
                    else:
                        spans[i] = (p, step, below)
                    break
                below += size
    return [fixed[i] for i in range(shards - 1)]


def shard_of(place: Column, splitters: list[int]) -> Column:
    """Number of splitters at or below the place."""
    return F.size(F.filter(F.array(*[F.lit(s) for s in splitters]), lambda s: s <= place)) if splitters else F.lit(0)


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Adds ``shard`` (0 to ``shards`` - 1, bytes nearly equal), ``slot`` (gapless from 0 in
    each shard), ``size`` and ``text_crc32``; existing columns of these names are replaced.

    Null texts count as empty. Repeated rows each get a slot. An empty table stays empty."""
    measured = _measured(docs)
    path = scratch_path(docs.sparkSession, "shard-sizes")
    measured.select("place", "size").write.parquet(path)
    sizes = docs.sparkSession.read.parquet(path)
    splitters = find_splitters(sizes, shards)
    # Slots are numbered in lanes, so that no task has to number a whole shard.
    lanes = max(1, -(-sizes.count() // (shards * LANE_ROWS)))
    placed = measured.withColumn("shard", shard_of(F.col("place"), splitters)).withColumn("lane", F.col("place") % lanes)
    if lanes == 1:
        first = placed.withColumn("before", F.lit(0))
    else:
        counts = placed.groupBy("shard", "lane").count()
        before = F.sum("count").over(Window.partitionBy("shard").orderBy("lane")) - F.col("count")
        first = placed.join(counts.select("shard", "lane", before.alias("before")), ["shard", "lane"])
    row = F.row_number().over(Window.partitionBy("shard", "lane").orderBy("place", "doc_id"))
    return first.withColumn("slot", (F.col("before") + row - 1).cast("long")).drop("place", "lane", "before")


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Every document's shard and slot under the law that shards hold equal bytes."""
    placed = shard_documents(load(spark, data_dir, "documents").select("doc_id", "text"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
