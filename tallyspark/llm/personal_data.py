"""Find personal data with fixed patterns and a skip-chain conditional random field.

Patterns find e-mail and IP addresses, card numbers that pass the Luhn check, and international phone numbers. The
field then labels everything in a text that looks like one of these. Its nodes are such candidates. Neighbours are linked,
and so are distant ones that are the same or end in the same digits. What the patterns found is given. Messages passed along the links make equal
things get equal labels, and so find what no pattern takes alone, such as a phone number without its country code.

Weights are estimated piecewise: over all texts, it is counted how features and linked labels go together with what the
patterns found. Only those counts are gathered; they stay small because there are few distinct shapes.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.arrow_text import slices

KINDS = ("email", "ip", "card", "phone")
_LABELS = ("none", *KINDS)
#: Evidence, in nats, of a pattern for what it found.
_SURE = 50.0

_ANY = re.compile("[0-9@]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: What might be personal data: something around an @, or groups of digits.
_CANDIDATE = re.compile(r"[^\s@<>\"',;:()]++@[^\s@<>\"',;:()]++|(?<![^\W_])\(?[0-9]++(?:(?:\)\x20?|[\x20.-]\(?)[0-9]++)*+(?![^\W_])")
_NOT_DIGIT = re.compile("[^0-9]")

Span = tuple[int, int]


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    return sum(int(d) if i % 2 == 0 else (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for i, d in enumerate(reversed(digits))) % 10 == 0


def _emails(text: str) -> list[Span]:
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, end := domain.end()))
        at = text.find("@", max(at + 1, end))
    return found


def pattern_spans(text: str) -> dict[str, list[Span]]:
    """What the fixed patterns find: for each kind its spans in order."""
    if not _ANY.search(text):
        return {k: [] for k in KINDS}
    cards = (m for m in _CARD.finditer(text) if len(m[0]) >= 13)
    phones = ((m.span(), len(_NOT_DIGIT.sub("", m[0]))) for m in _PHONE.finditer(text)) if "+" in text else ()
    return {
        "email": _emails(text),
        "ip": [m.span() for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))],
        "card": [m.span() for m in cards if 13 <= len(d := _NOT_DIGIT.sub("", m[0])) <= 19 and luhn(d)],
        "phone": [s for s, n in phones if 9 <= n <= 15],
    }


@dataclass
class _Field:
    """One text's candidates with their features, and the links between them."""

    spans: list[Span]
    features: list[tuple[str, ...]]
    links: list[tuple[str, int, int]]


def _field(text: str) -> _Field:
    spans, features, links, last = [], [], [], {}
    for m in _CANDIDATE.finditer(text) if _ANY.search(text) else ():
        if "@" in m[0]:
            at, what = m[0].lower().strip("."), ("@", "dot after @" if "." in m[0].split("@", 1)[1].strip(".") else "no dot")
        else:
            digits = _NOT_DIGIT.sub("", m[0])
            if len(digits) < 7:
                continue
            groups = re.findall("[^0-9]*[0-9]+", m[0])[-3:]
            shape = "".join(re.sub("[0-9]+", lambda d: str(min(9, len(d[0]))), g) for g in groups).lstrip(" .-")
            octets = m[0].count(".") == 3 and all(len(p) <= 3 and int(p) <= 255 for p in m[0].split(".") if p.isdigit())
            at, what = digits[-9:], (shape, f"{min(len(digits), 20)} digits" if len(digits) > 12 else "few digits", "check digit" if len(digits) > 12 and luhn(digits) else "", "octets" if octets else "")
        i = len(spans)
        if i and m.start() - spans[-1][1] < 40:
            links.append(("next", i - 1, i))
        if at in last:
            links.append(("same", last[at], i))
        last[at] = i
        spans.append(m.span())
        features.append(what)
    return _Field(spans, features, links)


def _overlaps(span: Span, others: list[Span]) -> bool:
    """Whether a span meets any of the others, which are in order and apart from each other."""
    before = bisect_left(others, (span[1],))
    return before > 0 and others[before - 1][1] > span[0]


def _labels_of(field: _Field, found: dict[str, list[Span]]) -> list[str]:
    """What the patterns say about each candidate."""
    return [next((k for k in KINDS if _overlaps(s, found[k])), "none") for s in field.spans]


def _evidence(text: str) -> Iterator[tuple[str, str, str]]:
    """(what, value, labels) for each feature and link, labelled by the patterns.

    What they miss but find elsewhere in the text counts as found: so the field learns what such things look like.
    """
    field = _field(text)
    if field.spans:
        found = pattern_spans(text)
        labels, same = _labels_of(field, found), [link[1:] for link in field.links if link[0] == "same"]
        for a, b in [*same, *((j, i) for i, j in reversed(same))]:
            if labels[b] == "none":
                labels[b] = labels[a]
        for label, features in zip(labels, field.features):
            yield "label", "", label
            yield from ((str(i), f, label) for i, f in enumerate(features))
        yield from (("link", kind, f"{labels[i]} {labels[j]}") for kind, i, j in field.links)


class SkipChainField:
    """Labels candidates by loopy message passing, with weights from counts of ``_evidence``."""

    def __init__(self, counts: dict[tuple[str, str, str], int]):
        prior = np.array([counts.get(("label", "", k), 0) + 1.0 for k in _LABELS])
        self.prior, self.weights = np.log(prior / prior.sum()), {}
        self.unseen = np.log(0.1 / (prior + 0.1))  # a shape that no pattern ever met is no evidence for any kind
        self.unseen[0] = 0
        for what, value, _ in counts:
            if what not in ("label", "link"):
                n = np.array([counts.get((what, value, k), 0) for k in _LABELS])
                self.weights[what, value] = np.log((n + 0.1) / (prior + 0.1))
        self.links = {}
        for kind in ("next", "same"):
            n = np.array([[counts.get(("link", kind, f"{a} {b}"), 0) + counts.get(("link", kind, f"{b} {a}"), 0) + 0.5 for b in _LABELS] for a in _LABELS])
            n += np.eye(len(_LABELS)) * (5.0 if kind == "same" else 0.0)
            n /= n.sum()
            self.links[kind] = np.log(n / np.outer(n.sum(0), n.sum(0)))

    def label(self, field: _Field, found: list[str], rounds: int = 10) -> list[str]:
        """The most probable label of each candidate; those that the patterns found keep theirs."""
        own = np.array([self.prior + sum(self.weights.get((str(i), f), self.unseen) for i, f in enumerate(fs)) for fs in field.features])
        own[[i for i, k in enumerate(found) if k != "none"], [_LABELS.index(k) for k in found if k != "none"]] += _SURE
        if field.links:
            a = np.array([i for _, i, _ in field.links] + [j for _, _, j in field.links])
            b = np.array([j for _, _, j in field.links] + [i for _, i, _ in field.links])
            pair = np.array([self.links[k] for k, _, _ in field.links] * 2)
            back = np.roll(np.arange(len(a)), len(field.links))
            sent = np.zeros((len(a), len(_LABELS)))
            for _ in range(rounds):
                belief = own.copy()
                np.add.at(belief, b, sent)
                new = np.logaddexp.reduce((belief[a] - sent[back])[:, :, None] + pair, axis=1)
                new -= new.max(1, keepdims=True)
                if np.abs(new - sent).max() < 1e-4:
                    break
                sent = new
            np.add.at(own, b, sent)
        return [_LABELS[i] for i in own.argmax(1)]

    def spans(self, text: str) -> tuple[dict[str, list[Span]], dict[str, list[Span]]]:
        """What the patterns find, and that with what the field adds."""
        base, field = pattern_spans(text), _field(text)
        more = {k: list(v) for k, v in base.items()}
        if field.spans:
            for span, label in zip(field.spans, self.label(field, _labels_of(field, base))):
                if label != "none" and not any(_overlaps(span, v) for v in base.values()):
                    more[label].append(span)
        return base, {k: sorted(v) for k, v in more.items()}


def fit_field(docs: DataFrame, text: str = "text") -> SkipChainField:
    """Estimate the weights over all texts; only counts by shape and label reach the driver."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for part in slices(batches, "text"):
            for t in part["text"].to_pylist():
                seen.update(_evidence(t or ""))
        if seen:
            yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in zip(*seen)), pa.array(seen.values(), pa.int64())], names=["what", "value", "label", "n"])

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "what string, value string, label string, n long")
    return SkipChainField({(r.what, r.value, r.label): r.n for r in counted.groupBy("what", "value", "label").agg(F.sum("n").alias("n")).collect()})


def _listed(spans: dict[str, list[Span]]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k in KINDS for a, b in spans[k])


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, the patterns' finds by kind, a SHA-256 of their list, and the list of all spans.

    Spans are ``kind:start:end`` in code points, by kind and then start. A null or empty text has none. Repeated rows
    are searched each.
    """
    field, kind = docs.sparkSession.sparkContext.broadcast(fit_field(docs, text)), docs.schema[key].dataType.simpleString()

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            rows = [field.value.spans(t or "") for t in part["text"].to_pylist()]
            counts = [pa.array([len(base[k]) for base, _ in rows], pa.int64()) for k in KINDS]
            digests = pa.array([hashlib.sha256(_listed(base).encode()).hexdigest() for base, _ in rows])
            yield pa.RecordBatch.from_arrays([part["key"], *counts, digests, pa.array([_listed(more) for _, more in rows])], names=["key", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(find, f"key {kind}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
    return found.withColumnRenamed("key", key)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every stored document."""
    return find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
