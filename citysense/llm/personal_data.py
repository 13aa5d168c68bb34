"""Finding and masking personal data.

One Aho-Corasick pass over a text finds anchors: at-signs, plus signs, digit pairs, URL
schemes and words that announce an identifier. A small parser per kind then expands the
anchor to the exact boundaries and validates what it found. Parsers look only at the run
of characters around their anchor and never read a character twice, so a text takes time
in proportion to its length.

Kinds, in order: email, ip, card, phone, then ``address`` (a web address that names a
person: user information before the host, or a profile path), ``account`` (an identifier
after words such as "account" or "IBAN") and ``secret`` (passwords, tokens, access keys).
"""

from __future__ import annotations

import functools
import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citysense.llm.textops import frugal
from citysense.sources.tables import load

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "address", "account", "secret")

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_IP_RUN = re.compile(r"[0-9.]*")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_CARD_RUN = re.compile(r"[0-9 -]*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ADDRESS = re.compile(r"[^\s<>\"']+")
_PERSONAL_ADDRESS = re.compile(r"[^/?#@]+@[^/?#@]+|[^/?#]+/(?:~|@|u/|users?/|profiles?/|people/)[\w.-]+")
_ACCOUNT = re.compile(r"(?:\s?(?:number|no\.?|id|#))?\s?[:=#]?\s?([A-Za-z0-9](?:[ -]?[A-Za-z0-9]){5,33})(?![A-Za-z0-9])")
_SECRET = re.compile(r"\s?[:=]\s?[\"']?([^\s\"',;]{8,})")
_ACCESS_KEY = re.compile(r"[A-Z0-9]{16}(?![A-Za-z0-9])")

# Words that announce an identifier or a credential; each also counts capitalised and in capitals.
ACCOUNT_CUES = ("account", "acct", "iban", "passport", "customer id", "user id", "ssn", "tax id")
SECRET_CUES = ("password", "passwd", "pwd", "token", "secret", "api_key", "apikey")
SCHEMES = ("http://", "https://", "ftp://")


@functools.cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    cues = {"@": "email", "+": "phone", "AKIA": "access key"}
    cues |= {f"{a}.{b}": "ip" for a in range(10) for b in range(10)}
    cues |= {f"{a}{gap}{b}": "card" for a in range(10) for b in range(10) for gap in ("", " ", "-")}
    for kind, words in (("address", SCHEMES), ("account", ACCOUNT_CUES), ("secret", SECRET_CUES)):
        cues |= {form: kind for w in words for form in (w, w.capitalize(), w.upper())}
    for word, kind in cues.items():
        found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    total = 0
    for k, d in enumerate(reversed(digits)):
        x = int(d) * (1 + k % 2)
        total += x - 9 * (x > 9)
    return total % 10 == 0


def _iban(text: str) -> bool:
    moved = text[4:] + text[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _account(text: str, at: int) -> tuple[int, int] | None:
    m = _ACCOUNT.match(text, at)
    if not m:
        return None
    found = m[1]
    compact = re.sub(r"[ -]", "", found)
    if re.match(r"[A-Z]{2}[0-9]{2}", compact) and len(compact) >= 15:
        return m.span(1) if _iban(compact.upper()) else None
    first = re.match(r"[A-Za-z0-9-]+", found)[0].rstrip("-")
    return (m.start(1), m.start(1) + len(first)) if sum(c.isdigit() for c in first) >= 6 else None


def find_spans(text: str | None) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) in code points, end exclusive, by start and then kind.

    Null and empty texts have none. Spans of one kind never overlap; those of different
    kinds may."""
    if not text:
        return []
    spans = []
    done = dict.fromkeys(("email", "ip", "card", "address", "account", "secret"), 0)
    for last, (kind, width) in _anchors().iter(text):
        at = last - width + 1
        if kind == "email":
            begin = done["email"] + len(text[done["email"]:at].rstrip(_LOCAL_PART))
            m = _DOMAIN.match(text, at + 1) if begin < at else None
            done["email"] = m.end() if m else at + 1
            if m:
                spans.append((begin, m.end(), "email"))
        elif kind == "phone":
            m = _PHONE.match(text, at)
            if m and 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                spans.append((*m.span(), "phone"))
        elif kind in ("ip", "card"):
            if at < done[kind]:
                continue
            run, pattern, near = (_IP_RUN, _IP, "0123456789.") if kind == "ip" else (_CARD_RUN, _CARD, "0123456789 -")
            begin = done[kind] + len(text[done[kind]:at].rstrip(near))
            end = done[kind] = run.match(text, at).end()
            for m in pattern.finditer(text, begin, end):
                if kind == "ip":
                    real = all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))
                else:
                    digits = m[0].replace(" ", "").replace("-", "")
                    real = 14 <= len(digits) <= 19 and luhn(digits)
                if real:
                    spans.append((*m.span(), kind))
        elif kind == "access key":
            m = _ACCESS_KEY.match(text, last + 1)
            if m and at >= done["secret"] and not text[at - 1:at].isalnum():
                done["secret"] = m.end()
                spans.append((at, m.end(), "secret"))
        elif at >= done[kind] and not text[at - 1:at].isalnum():
            if kind == "address":
                m = _ADDRESS.match(text, last + 1)
                span = (at, m.end()) if m and _PERSONAL_ADDRESS.match(m[0]) else None
            elif kind == "account":
                span = _account(text, last + 1)
            else:
                m = _SECRET.match(text, last + 1)
                span = m.span(1) if m and any(c.isdigit() for c in m[1]) else None
            if span:
                done[kind] = span[1]
                spans.append((*span, kind))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def mask(text: str | None) -> str | None:
    """The text with each found span, overlapping ones merged, replaced by ``<KIND>``."""
    if text is None:
        return None
    parts, end = [], 0
    for begin, stop, kind in find_spans(text):
        if begin >= end:
            parts += [text[end:begin], f"<{kind.upper()}>"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


_SPAN = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
                      T.StructField("kind", T.StringType())])


@F.arrow_udf(T.ArrayType(_SPAN))
@frugal
def personal_data(texts: pa.Array) -> pa.Array:
    """Column of the spans of personal data in each text; an empty array for null."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
    return pa.array([[{"start": a, "end": b, "kind": k} for a, b, k in find_spans(t)] for t in texts.to_pylist()], kind)


@F.arrow_udf(T.StringType())
@frugal
def masked(texts: pa.Array) -> pa.Array:
    """Column of the texts with personal data masked; null stays null."""
    return pa.array([mask(t) for t in texts.to_pylist()], pa.string())


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: number of spans of each base kind, a digest of these spans, and all
    spans as ``kind:start:end``, comma-joined. Repeated rows stay; a null text counts as
    empty; columns other than ``doc_id`` and ``text`` are ignored."""
    found = docs.select("doc_id", personal_data("text").alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every whole text of the documents table."""
    return personal_data_report(load(spark, data_dir, "documents"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with personal data masked in ``text`` and, where present, ``n_chars``
    brought up to date."""
    out = docs.withColumn("text", masked("text"))
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out
