"""Removing passages that earlier documents already hold.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a document with a
smaller id. No single suffix array could hold a large corpus, so the strings are first dealt
out: every string of ``LENGTH`` bytes has an anchor, the run of ``GRAM`` bytes inside it with
the smallest hash, and equal strings have equal anchors. Neighbouring strings mostly share their
anchor and travel together as one segment. Anchors that only one document has are
dropped at once.

Each bin of segments then gets a Burrows-Wheeler transform. Extending all intervals of
suffixes backwards at once yields the places where neighbouring suffixes have a common prefix of
1, 2, 4, 8, ... bytes: every extension doubles it, so a few of them do. The search stops at
``LENGTH``: suffixes that are still together then start with the same string.
"""

from __future__ import annotations


from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citysense.llm.textops import chunks, mix
from citysense.session import scratch_path
from citysense.sources.tables import load

LENGTH = 50
GRAM = 16
# Bytes of text for each bin. Segments take a fraction of that, or a few times as much at worst; up to 2 MB of them sort fastest.
BIN_BYTES = 1 << 20
_ODD = np.uint64(0xA0761D6478BD642F)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))
_PLACE_BITS = np.uint64(28)
_PLACE = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)


def _words_at(data: np.ndarray, n: int, at: int) -> np.ndarray:
    """The eight bytes from each of ``n`` positions, as numbers in byte order."""
    return np.ndarray((n,), ">u8", data, at, (1,)).astype(np.uint64)


def segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with the same anchor: the text's row, the hashes of the anchor
    and of the whole segment, and where in the text it starts and ends."""
    empty = (np.zeros(0, np.int64), *[np.zeros(0, np.uint64)] * 2, *[np.zeros(0, np.int64)] * 2)
    n = len(data) - LENGTH + 1
    if n <= 0:
        return empty
    grams = len(data) - GRAM + 1
    data = np.append(data, np.zeros(8, np.uint8))
    code = _words_at(data, grams, 0) * np.uint64(0x9E3779B97F4A7C15)
    for at in [*range(8, GRAM - 8, 8), GRAM - 8]:
        code = (code ^ (code >> np.uint64(29)) ^ _words_at(data, grams, at)) * np.uint64(0xD6E8FEB86659FD93)
    least = (code & ~_PLACE) | np.arange(grams, dtype=np.uint64)
    width, wanted = 1, LENGTH - GRAM + 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[wanted - width:wanted - width + n])
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    starts = np.flatnonzero(owner[:n] == owner[LENGTH - 1:])
    if not len(starts):
        return empty
    least, owner = least[starts], owner[starts]
    begins = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])]))
    ends = np.append(begins[1:], len(starts)) - 1
    row, first, end = owner[begins], starts[begins], starts[ends] + LENGTH
    # Rolling hash: sums of codes times powers, moved to a common power.
    sums = np.append(np.uint64(0), np.cumsum(code * np.cumprod(np.full(grams, _ODD))))
    moved = np.cumprod(np.full(grams, _INVERSE))
    whole = mix((sums[end - GRAM + 1] - sums[first]) * moved[first] + (end - first).astype(np.uint64))
    anchor = mix(code[(least[begins] & _PLACE).astype(np.int64)])
    # 48 bits tell segments with equal anchors apart; the zeros below them compress well.
    return row, anchor, whole & ~np.uint64(0xFFFF), first - offsets[row], end - offsets[row]


def _names(anchor: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """One number for each segment, to find it again within its document."""
    return (anchor ^ (whole >> np.uint64(7))).view(np.int64)


def _ranked(key: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of keys below 2 ** ``bits``, and for each key its rank; equal keys share one."""
    n = len(key)
    shift = np.uint64(n.bit_length())
    if bits + int(shift) <= 64:  # sorting keys with their places in them is several times faster
        key = np.sort((key << shift) | np.arange(n, dtype=np.uint64))
        order = (key & ((np.uint64(1) << shift) - np.uint64(1))).astype(np.int64)
        key = key >> shift
    else:
        order = np.argsort(key)
        key = key[order]
    rank = np.empty(n, np.uint64)
    rank[order] = np.cumsum(np.concatenate([[False], key[1:] != key[:-1]]))
    return order, rank


def _transform(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order of the bytes, and for each place in it the place of the suffix that starts
    one byte later. Suffixes are ordered by ``LENGTH`` bytes, which is as far as the
    intervals are extended. The last byte must be the only zero."""
    n = len(data)
    bits = n.bit_length()
    width = 5
    order, rank = _ranked(_words_at(np.append(data, np.zeros(8, np.uint8)), n, 0) >> np.uint64(64 - 8 * width), 8 * width)
    while width < LENGTH:
        step = min(width, LENGTH - width)
        # Past the end mark nothing is compared any more.
        after = np.append(rank[step:], np.zeros(min(step, n), np.uint64))
        order, rank = _ranked((rank << np.uint64(bits)) | after, 2 * bits)
        width += step
    # The transform holds the byte before each suffix. Its stable order maps every suffix that
    # begins with a byte to the one that follows this byte.
    before = data[order - 1]
    return order, np.argsort(before, kind="stable")


def common_starts(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix order, and for each place in it a number that exactly those suffixes share
    which start with the same ``LENGTH`` bytes. The first suffix is the end of the text."""
    # UTF-8 has no byte above 0xF4, so there is room for an end mark below all others.
    data = np.append(data + np.uint8(1), np.uint8(0))
    order, later = _transform(data)
    first = data[order]
    interval = np.cumsum(np.concatenate([[True], first[1:] != first[:-1]]), dtype=np.int32)
    # An interval of suffixes with ``width`` bytes in common is extended backwards by up to as many:
    # ``later`` leads ``width`` bytes on, and ``steps`` keeps the shorter ways for the last extension.
    width, steps = 1, {1: later}
    while 2 * width <= LENGTH:
        interval = _extended(interval, later)
        later, width = later[later], 2 * width
        steps[width] = later
    rest, way = LENGTH - width, None
    for step, to in steps.items():
        if rest & step:
            way = to if way is None else way[to]
    return order, interval if way is None else _extended(interval, way)


def _extended(interval: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Intervals whose suffixes also agree in the interval that ``later`` leads to."""
    follows = interval[later]
    return np.cumsum(np.concatenate([[True], (interval[1:] != interval[:-1]) | (follows[1:] != follows[:-1])]), dtype=np.int32)


def covered(texts: list[bytes], first_doc: np.ndarray) -> pd.DataFrame:
    """For distinct segments, each with the smallest document that holds it: the stretches
    (segment, start, end) covered by strings that also start in a smaller document."""
    lengths = np.array([len(t) for t in texts])
    begins = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(texts)), lengths)
    order, group = (found[1:] for found in common_starts(np.frombuffer(b"".join(texts), np.uint8)))
    place = np.arange(len(owner)) - begins[owner]
    starts = place <= lengths[owner] - LENGTH
    group, order = group[starts[order]], order[starts[order]]
    doc = first_doc[owner[order]]
    heads = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    least = np.repeat(np.minimum.reduceat(doc, heads), np.diff(np.append(heads, len(doc))))
    gone = np.zeros(len(owner) + 1, bool)
    gone[order[doc > least]] = True
    at = np.flatnonzero(gone)
    new = np.concatenate([[True], (np.diff(at) > 1) | (owner[at[1:]] != owner[at[:-1]])]) if len(at) else np.zeros(0, bool)
    runs = np.flatnonzero(new)
    last = at[np.append(runs[1:], len(at)) - 1] if len(at) else at
    return pd.DataFrame({"segment": owner[at[runs]], "start": place[at[runs]], "end": place[last] + LENGTH})


def _post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Document, segment and anchor of every segment."""
    for batch in batches:
        docs = batch.column(0).to_numpy()
        for at, data, offsets in chunks(batch.column(1)):
            row, anchor, whole, _, _ = segments(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs[at + row]), pa.array(whole.view(np.int64)), pa.array(anchor.view(np.int64))], ["doc", "whole", "anchor"])


def _rows_with(lists: pa.Array, rows: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Which of the names stand in the list of their row."""
    ends = lists.value_lengths().fill_null(0).to_numpy().cumsum()
    listed, out = lists.flatten().to_numpy(), np.zeros(len(names), bool)
    begins = np.searchsorted(rows, np.arange(len(lists) + 1))
    for r in np.flatnonzero(np.diff(begins)):
        out[begins[r]:begins[r + 1]] = np.isin(names[begins[r]:begins[r + 1]], listed[ends[r - 1] if r else 0:ends[r]])
    return out


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of the segments to compare, each once per document."""
    for batch in batches:
        docs, wanted = batch.column("doc").to_numpy(), batch.column("compared")
        for at, data, offsets in chunks(batch.column("text")):
            row, anchor, whole, first, end = segments(data, offsets)
            name, n = _names(anchor, whole), len(offsets) - 1
            found = np.flatnonzero(_rows_with(wanted.slice(at, n), row, name))
            found = found[np.unique(np.stack([row[found], name[found]]), axis=1, return_index=True)[1]]
            raw, begin, end = data.tobytes(), (offsets[row] + first)[found], (offsets[row] + end)[found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs[at + row[found]]), pa.array(name[found]), pa.array(anchor[found].view(np.int64)),
                 pa.array([raw[a:b] for a, b in zip(begin, end)], pa.binary())], ["doc", "name", "anchor", "text"])


def _search(table: pa.Table) -> pa.Table:
    """The stretches covered by smaller documents, in the segments of one bin."""
    found = covered(table["text"].to_pylist(), table["doc"].to_numpy())
    own = found["segment"].to_numpy()
    return pa.table({"doc": table["doc"].to_numpy()[own], "name": table["name"].to_numpy()[own],
                     "start": found["start"].to_numpy(np.int32), "end": found["end"].to_numpy(np.int32)})


_KEPT = T.StructType([T.StructField("kept", T.BinaryType()), T.StructField("n_spans", T.LongType())])


@F.arrow_udf(_KEPT)
def without(texts: pa.Array, gone: pa.Array, partly: pa.Array) -> pa.Array:
    """Column of each text's bytes without the segments named in ``gone`` and the stretches of
    segments in ``partly``, and the number of runs removed."""
    kept, spans = [], []
    for at, data, offsets in chunks(texts):
        n, removed = len(offsets) - 1, np.zeros(len(data) + 1, np.int32)
        row, anchor, whole, first, end = segments(data, offsets)
        name, begin = _names(anchor, whole), offsets[row] + first
        all_of = _rows_with(gone.slice(at, n), row, name)
        np.add.at(removed, begin[all_of], 1)
        np.add.at(removed, (offsets[row] + end)[all_of], -1)
        some = partly.slice(at, n)
        inside = some.flatten()
        if len(inside):
            stretches = pd.DataFrame({"row": np.repeat(np.arange(n), some.value_lengths().fill_null(0).to_numpy()),
                                      **{c: inside.field(c).to_numpy() for c in ("name", "start", "end")}})
            here = pd.DataFrame({"row": row, "name": name, "begin": begin}).merge(stretches, on=["row", "name"])
            np.add.at(removed, (here["begin"] + here["start"]).to_numpy(), 1)
            np.add.at(removed, (here["begin"] + here["end"]).to_numpy(), -1)
        removed = np.cumsum(removed[:-1]) > 0
        starts = removed & ~np.concatenate([[False], removed[:-1]])
        starts[offsets[:-1][offsets[:-1] < len(data)]] |= removed[offsets[:-1][offsets[:-1] < len(data)]]
        ends = np.append(0, np.cumsum(~removed))[offsets]
        left = data[~removed].tobytes()
        kept += [left[a:b] for a, b in zip(ends, ends[1:])]
        spans.append(np.diff(np.append(0, np.cumsum(starts))[offsets]))
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(np.concatenate(spans) if spans else [], pa.int64())],
                                      names=["kept", "n_spans"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, ``kept`` (the UTF-8 bytes left, as binary: a cut can
    fall inside a character) and ``n_spans``, the number of runs removed.

    Null texts count as empty. Documents without an id come after all others. Documents with the
    same id remove nothing from each other. An empty table gives an empty one."""
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc"))
    bins = max(1, (docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // BIN_BYTES)

    same, equal = Window.partitionBy("anchor"), Window.partitionBy("anchor", "whole")
    shared = (texts.select("doc", "text").mapInArrow(_post, "doc long, whole long, anchor long")
              .withColumns({"low": F.min("doc").over(same), "high": F.max("doc").over(same),
                            "differ": F.min("whole").over(same) != F.max("whole").over(same)})
              .filter("low != high").withColumn("least", F.min("doc").over(equal)))
    lists = (shared.filter("doc > least or differ").select("doc", F.col("anchor").bitwiseXOR(F.shiftrightunsigned("whole", 7)).alias("name"),
                                                                (F.col("doc") > F.col("least")).alias("later"))
             .groupBy("doc").agg(F.collect_set(F.when(F.col("later"), F.col("name"))).alias("gone"),
                                 F.collect_set(F.when(~F.col("later"), F.col("name"))).alias("compared")))
    path = scratch_path(docs.sparkSession, "repeated-segments")
    lists.write.option("compression", "zstd").parquet(path)
    lists = docs.sparkSession.read.parquet(path)

    # Both joins read the texts in the same shape, so they are exchanged once.
    compared = (texts.join(lists.select("doc", "compared").hint("merge"), "doc").select("doc_id", "doc", "text", "compared")
                .mapInArrow(_cut, "doc long, name long, anchor long, text binary"))
    partly = (compared.withColumn("bin", F.pmod("anchor", F.lit(bins))).groupBy("bin")
              .applyInArrow(_search, "doc long, name long, start int, end int")
              .groupBy("doc").agg(F.collect_list(F.struct("name", "start", "end")).alias("partly")))
    found = (texts.join(lists.select("doc", "gone").hint("merge"), "doc", "left").join(partly.hint("merge"), "doc", "left"))
    return found.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), without("text", "gone", "partly").alias("r")).select(
        "doc_id", "n_bytes", "r.kept", "r.n_spans")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated passages leaves of every document, as sizes and a digest."""
    kept = remove_repeats(load(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
