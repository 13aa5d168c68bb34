"""Text preparation operators against brute force on small, made-up rows with odd cases."""

import hashlib
import os
import re

import numpy as np
import pytest
import tiktoken

from citysense.llm import byte_tokens, language_model, mixing, near_duplicates, personal_data, quality, repeated_passages, sharding

WORD = re.compile("[^\x20\x09-\x0D]+")
LONG = " ".join(f"word{i % 977}x{i % 31}" for i in range(9000))
PASSAGE = "a passage of more than fifty bytes that several of these documents share with each other"
# Made-up documents: nulls, empty and very long texts, copies, near copies and repeated rows.
ROWS = [
    (1, "s1", PASSAGE + " and then something of its own", 0), (2, "s1", None, 0), (3, None, "", 0), (4, "s2", "short one", 0),
    (5, "s2", "SHORT  one", 1), (6, "s1", "Here it is again: " + PASSAGE, 0), (7, "s3", LONG, 0), (8, "s3", LONG + " end", 0),
    (9, "s1", " \n\t ", 0), (10, None, "é" * 60, 0), (11, "s2", "é" * 61, 0), (11, "s2", "é" * 61, 0), (None, "s1", PASSAGE, 0),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, source string, text string, size int").coalesce(2)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.filter("false")


def test_personal_data_spans():
    # Invented addresses and numbers.
    text = "Write to ann.b@mail.example.com or +1 (555) 010-9999, card 4111 1111 1111 1111, host 10.0.0.256 or 10.0.0.25."
    found = [(text[a:b], k) for a, b, k in personal_data.find_spans(text)]
    assert found == [("ann.b@mail.example.com", "email"), ("+1 (555) 010-9999", "phone"), ("4111 1111 1111 1111", "card"), ("10.0.0.25", "ip")]
    assert personal_data.mask("password=hunter2222 x@y.zz") == "password=<SECRET> <EMAIL>"
    assert personal_data.mask("nothing private, 1999 to 2004") == "nothing private, 1999 to 2004"
    assert personal_data.find_spans(None) == personal_data.find_spans("") == []


def test_personal_data_keeps_rows(docs, empty):
    rows = personal_data.personal_data_report(docs).collect()
    assert len(rows) == len(ROWS) and all(r["base_sha256"] == hashlib.sha256(b"").hexdigest() for r in rows)
    assert personal_data.mask_personal_data(docs).columns == docs.columns
    assert personal_data.personal_data_report(empty).count() == 0


def test_tokens_equal_library(docs):
    ranks = byte_tokens.read_ranks()
    own = byte_tokens.ByteTokenizer(ranks)
    library = tiktoken.Encoding("own", pat_str=byte_tokens.SPLIT_PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    texts = [r[2] or "" for r in ROWS] + ["don't  \n stop²", "你好 世界", "a" * 300, "\x1c x", "' 're"]
    for text in texts:
        assert own.encode(text) == library.encode_ordinary(text)
        assert own.decode(own.encode(text)) == text.encode()
    rows = byte_tokens.tokenized(docs).collect()
    assert sorted(r["n_tokens"] for r in rows) == sorted(len(library.encode_ordinary(r[2] or "")) for r in ROWS)


def test_prefixes_after_appends_and_edits():
    own = byte_tokens.ByteTokenizer(byte_tokens.read_ranks())
    piece = byte_tokens.Prefixes(own, b"retention")
    piece.tokens()
    piece.append(b"alities")
    assert piece.tokens() == byte_tokens.Prefixes(own, b"retentionalities").tokens()
    piece.replace(2, 5, b"act")
    assert piece.tokens() == byte_tokens.Prefixes(own, b"reacttionalities").tokens()


def test_shards_hold_equal_bytes(spark, empty):
    docs = spark.createDataFrame([(i, "x" * (i % 97)) for i in range(3000)] + [(i, "copy of a text") for i in range(3000, 4500)],
                                 "doc_id long, text string")
    rows = sharding.shard_documents(docs, 7).toPandas()
    size = rows.groupby("shard")["size"].sum()
    assert len(size) == 7 and size.max() - size.min() <= 2 * 113
    assert all(sorted(g) == list(range(len(g))) for _, g in rows.groupby("shard")["slot"])
    assert sharding.shard_documents(empty, 7).count() == 0


def test_mix_meets_targets(spark, docs, empty):
    made = spark.createDataFrame([(i, "abc"[i % 10 // 4], "w " * (1 + i % 7)) for i in range(5000)], "doc_id long, source string, text string")
    rows = mixing.mix(made).toPandas()
    taken = (rows["size"] * rows["copies"]).groupby(rows["source"]).sum()
    target = rows.groupby("source")["target"].first()
    assert abs(taken - target).max() <= 7 and target.sum() == pytest.approx(1.5 * rows["size"].sum())
    assert rows["copies"].between(0, 2).all()
    assert mixing.mix(docs).count() == len(ROWS) and mixing.mix(empty).count() == 0


def test_near_duplicates_equal_brute_force(docs, empty):
    rows = {(r["doc_id"], r["component_id"]) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert rows == brute_groups()
    kept = near_duplicates.keep_one_per_group(docs)
    assert kept.columns == docs.columns and kept.filter("doc_id = 11").count() == 1
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def brute_groups():
    sets = []
    for _, _, text, _ in ROWS:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(ROWS)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    names = {g: min((ROWS[i][0] for i in range(len(ROWS)) if group[i] == g and ROWS[i][0] is not None), default=None) for g in group}
    return {(ROWS[i][0], names[group[i]]) for i in range(len(ROWS))}


def test_repeats_equal_brute_force(docs, empty):
    got = sorted((r["doc_id"] or 99, r["n_bytes"], bytes(r["kept"]), r["n_spans"]) for r in repeated_passages.remove_repeats(docs).collect())
    want, seen = [], []
    for doc_id, _, text, _ in ROWS:
        raw, doc_id = (text or "").encode(), doc_id or 99
        strings = {raw[k:k + 50]: k for k in range(len(raw) - 49)}
        gone = np.zeros(len(raw), bool)
        earlier = set().union(*[s for d, s in seen if d < doc_id])
        for k in range(len(raw) - 49):
            if raw[k:k + 50] in earlier:
                gone[k:k + 50] = True
        seen.append((doc_id, set(strings)))
        runs = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        want.append((doc_id, len(raw), bytes(np.frombuffer(raw, np.uint8)[~gone]), runs))
    assert got == sorted(want)
    assert repeated_passages.remove_repeats(empty).count() == 0


def test_one_document_stays_of_every_group(spark):
    # Made-up documents: copies without an id, and different texts under one id.
    one, two, three = (" ".join(f"{w}{i}" for i in range(20)) for w in ("a", "b", "c"))
    rows = [(None, one), (None, one), (None, one + " end"), (1, two), (1, three), (2, two), (None, two), (1, two), (None, ""), (None, ""), (3, None)]
    kept = near_duplicates.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    named = [tuple(r) for r in kept if r["doc_id"] is not None]
    unnamed = [r["text"] for r in kept if r["doc_id"] is None]
    assert sorted(named, key=str) == sorted([(1, two), (1, three), (3, None)], key=str)
    assert len(unnamed) == 3 and unnamed.count("") == 2


def test_language_model_is_a_distribution_over_words(docs, empty):
    rows = language_model.likelihood(docs.select("doc_id", "text"), docs.select("doc_id", "text")).collect()
    assert len(rows) == len(ROWS)
    for r in rows:
        assert r["n_known"] == r["n_tokens"] and r["score"] < 0
    assert language_model.likelihood(empty.select("doc_id", "text"), docs.select("doc_id", "text")).count() == 0


def test_language_model_uses_rare_pairs(spark):
    # Made-up texts: every pair of words occurs twice.
    texts = [f"a{i} b{i} c{i} d{i}" for i in range(300)] * 2
    training = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a7 b7 c7 d7"), (2, "b7 a7 d7 c7")], "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in language_model.likelihood(asked, training).collect()}
    assert score[1] > score[2] + 3


def test_language_model_learns_the_same_from_joined_counts(spark, monkeypatch):
    # Made-up texts with some words of their own.
    texts = [" ".join(f"w{i * k % 23} own{i}x{k % 3}" for k in range(1, 12)) for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    score = lambda: [r["score"] for r in language_model.likelihood(docs, docs.filter("doc_id % 7 > 0")).orderBy("doc_id").collect()]
    sent = score()
    monkeypatch.setattr(language_model, "WORDS_SENT", 0)
    assert np.allclose(score(), sent, rtol=1e-9)


def test_mixture_weights_favour_the_better_estimate():
    seen = np.array([[3, 0.5, 0.01, 90], [3, 0.0, 0.02, 10], [4, 0.001, 0.2, 50]])
    weights = language_model.learn_weights(seen, 1e-4)
    assert weights[3, 0] > 0.8 and weights[4, 1] > 0.9 and np.allclose(weights.sum(axis=1), 1)


def test_quality_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    found = quality.document_quality(spark, folder).filter("held_out").join(labels, "doc_id")
    assert found.filter("predicted = quality").count() >= 0.95 * found.count()


def test_suffixes_are_ranked_and_grouped_by_their_first_fifty_bytes():
    random = np.random.default_rng(5)
    for bits in (9, 40, 63):  # with and without room for places beside the keys
        keys = random.integers(0, 1 << bits, 3000).astype(np.uint64)
        keys[::3] = keys[0]
        order, rank = repeated_passages._ranked(keys, bits)
        assert (rank == np.unique(keys, return_inverse=True)[1]).all() and (np.diff(rank[order].astype(int)) >= 0).all()
    # Made-up text of two letters: many common prefixes just below and above fifty bytes.
    text = bytes(random.integers(97, 99, 90).astype(np.uint8)) + b"a" * 70
    data = text + text[7:57] + text[8:60] + b"b" + text[20:69] + text
    order, group = repeated_passages.common_starts(np.frombuffer(data, np.uint8))
    names = {}
    for at, name in zip(order, group):
        names.setdefault(int(name), set()).add((data + b"\0")[at:at + 50])
    assert all(len(starts) == 1 for starts in names.values()) and len(names) == len({(data + b"\0")[k:k + 50] for k in range(len(data) + 1)})
