"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

Of all tokens that end at a given byte of a piece, exactly one is the last token of the
encoding of that prefix: the one that forms a stable pair with the last token of the
shorter prefix before it. Storing that token for every prefix gives the encoding of any
prefix by walking back. Appending bytes therefore never repeats earlier work, and after an
edit only the prefixes from the edit on are worked out again.

Texts are first split into pieces by a pattern and each piece is encoded on its own. The
vocabulary comes from a rank file: a base64 token and its rank, which is its id, per line.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citysense.llm.textops import frugal
from citysense.sources.tables import load

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# The same pattern for texts in Latin letters, which the faster ``re`` module can split.
_LATIN = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f"
_LATIN_SPLIT = re.compile(
    rf" ?[{_LATIN}]+|'s|'t|'re|'ve|'m|'ll|'d| ?\d+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+").findall
# Anything it reads otherwise: other scripts, superscripts, fractions and separators 28 to 31.
_BEYOND_LATIN = re.compile(r"[^\0-\x1b -\xb1\xb4-\xb8\xba\xbb\xbf-\u024f]").search

# Entries that a tokenizer remembers at most; a full memory is emptied, not extended.
MEMORY = 300_000
SHORT = 64


class ByteTokenizer:
    """Encodes and decodes with the ranks of one vocabulary file, given as its bytes."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in rank_file.splitlines() if line)}
        self.tokens = {r: t for t, r in self.ranks.items()}
        self._split = regex.compile(SPLIT_PATTERN).findall
        self.decimal = {r: str(r) for r in self.tokens}
        self.longest = max(map(len, self.ranks))
        # How long a token can be that ends in these two bytes.
        self._reach: dict[bytes, int] = {}
        for token in self.ranks:
            self._reach[token[-2:]] = max(len(token), self._reach.get(token[-2:], 1))
        self.known_pairs: dict[tuple[int, int], bool] = {}
        self._prefixes: dict[bytes, tuple[int, ...]] = {b"": ()}
        self._pieces: dict[str, tuple[int, ...]] = {}

    def _merged(self, data: bytes) -> list[bytes]:
        """Plain merging, lowest rank first; only used on one or two tokens."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == len(self.ranks):
                break
            i = ranks.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def stable(self, left: int, right: int) -> bool:
        """Whether merging keeps these neighbours apart; ``left`` -1 stands for the start."""
        known = self.known_pairs.get((left, right))
        if known is None:
            if len(self.known_pairs) >= 4 * MEMORY:
                self.known_pairs.clear()
            pair = [self.tokens[t] for t in (left, right) if t >= 0]
            known = self.known_pairs[left, right] = self._merged(b"".join(pair)) == pair
        return known

    def split(self, text: str) -> list[str]:
        return self._split(text) if _BEYOND_LATIN(text) else _LATIN_SPLIT(text)

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """Ids of one match of the split pattern."""
        data = piece.encode()
        whole = self.ranks.get(data)
        if whole is not None:
            ids = (whole,)
        elif len(data) > SHORT:
            return Prefixes(self, data).tokens()
        else:
            ids = self.encode_prefix(data)
        if len(self._pieces) >= 2 * MEMORY:
            self._pieces.clear()
        self._pieces[piece] = ids
        return ids

    def encode_prefix(self, data: bytes) -> tuple[int, ...]:
        """Ids that merging gives for a short piece or a prefix of one. They are those of a
        shorter prefix and one more token, and most pieces start like one seen before."""
        ids = self._prefixes.get(data)
        if ids is None:
            rank, known = self.ranks.get, self.known_pairs.get
            for begin in range(max(0, len(data) - self._reach.get(data[-2:], 1)), len(data)):
                token = rank(data[begin:])
                if token is not None:
                    head = self.encode_prefix(data[:begin])
                    pair = (head[-1] if head else -1, token)
                    good = known(pair)
                    if self.stable(*pair) if good is None else good:
                        ids = (*head, token)
                        break
            if len(self._prefixes) >= MEMORY:
                self._prefixes.clear()
                self._prefixes[b""] = ()
            self._prefixes[data] = ids
        return ids

    def encode(self, text: str | None) -> list[int]:
        """Token ids of a whole text; none for null."""
        pieces = self.split(text or "")
        known = list(map(self._pieces.get, pieces))
        if None in known:
            known = [self.encode_piece(p) if ids is None else ids for p, ids in zip(pieces, known)]
        return list(chain.from_iterable(known))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class Prefixes:
    """The last token of the encoding of each prefix of one piece, found when first needed."""

    def __init__(self, tokenizer: ByteTokenizer, data: bytes = b""):
        self.tokenizer, self.data = tokenizer, data
        self._last = {0: -1}

    def append(self, more: bytes) -> None:
        self.data += more

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` in the place of bytes ``start`` to ``end``; what is known of the
        prefixes up to ``start`` stays."""
        self.data = self.data[:start] + new + self.data[end:]
        self._last = {at: token for at, token in self._last.items() if at <= start}

    def last_token(self, at: int) -> int:
        """The token that ends the encoding of the first ``at`` bytes."""
        found = self._last.get(at)
        if found is None:
            own, data = self.tokenizer, self.data
            rank, known = own.ranks.get, own.known_pairs.get
            for begin in range(max(0, at - own.longest), at):
                token = rank(data[begin:at])
                if token is not None:
                    pair = (self.last_token(begin), token)
                    good = known(pair)
                    if own.stable(*pair) if good is None else good:
                        found = self._last[at] = token
                        break
        return found

    def tokens(self) -> tuple[int, ...]:
        """The encoding of the whole piece."""
        at, found, text = len(self.data), [], self.tokenizer.tokens
        for early in range(SHORT, at, SHORT):  # keeps the recursion shallow
            self.last_token(early)
        while at:
            token = self.last_token(at)
            found.append(token)
            at -= len(text[token])
        return tuple(reversed(found))


@functools.lru_cache(maxsize=2)
def tokenizer(rank_file: bytes) -> ByteTokenizer:
    """One tokenizer per vocabulary and Python process."""
    return ByteTokenizer(rank_file)


def read_ranks(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """A rank file, by default from the folder named by TOKENIZER_DIR. It holds the
    vocabulary, under a megabyte, and travels to the executors with the functions below."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encoded(text: Column | str, rank_file: bytes) -> Column:
    """Column of each whole text's token ids; an empty array for null. Ids that don't decode to
    the text would stop the job."""
    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    @frugal
    def encode(texts: pa.Array) -> pa.Array:
        own, rows = tokenizer(rank_file), []
        for value in texts:
            whole = value.as_py() or ""
            ids = own.encode(whole)
            if own.decode(ids) != whole.encode():
                raise ValueError("token ids do not decode to the text")
            rows.append(pa.array(ids, pa.int32()))
        ends = np.cumsum([0, *map(len, rows)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.concat_arrays([pa.array([], pa.int32()), *rows]))
    return encode(text)


def decoded(ids: Column | str, rank_file: bytes) -> Column:
    """Column of the bytes that each array of token ids stands for; null for null."""
    @F.arrow_udf(T.BinaryType())
    def decode(rows: pa.Array) -> pa.Array:
        back = tokenizer(rank_file).decode
        return pa.array([None if ids is None else back(ids) for ids in rows.to_pylist()], pa.binary())
    return decode(ids)


def round_trip_digests(text: Column | str, rank_file: bytes) -> Column:
    """Column of (n_tokens, ids_sha256, decoded_sha256): each whole text encoded, and its
    ids decoded again, in one pass that ships no token ids."""
    kind = pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])

    @F.arrow_udf(T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
                               T.StructField("decoded_sha256", T.StringType())]))
    def digest(texts: pa.Array) -> pa.Array:
        own = tokenizer(rank_file)
        decimal = own.decimal.__getitem__
        out = []
        for text in texts:
            ids = own.encode(text.as_py())
            out.append((len(ids), hashlib.sha256(",".join(map(decimal, ids)).encode()).hexdigest(),
                        hashlib.sha256(own.decode(ids)).hexdigest()))
        return pa.array([dict(zip(("n_tokens", "ids_sha256", "decoded_sha256"), row)) for row in out], kind)
    return digest(text)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    docs = load(spark, data_dir, "documents")
    return docs.select("doc_id", round_trip_digests("text", read_ranks(tokenizer_dir)).alias("r")).select("doc_id", "r.*")


def tokenized(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The documents with ``ids``, the token ids of the whole text, and ``n_tokens`` in place of
    ``text``."""
    ids = docs.drop("ids", "n_tokens").withColumn("ids", encoded("text", read_ranks(tokenizer_dir)))
    return ids.withColumn("n_tokens", F.size("ids").cast("long")).drop("text")
