"""Collocations, rank-file encoding and fill-in-middle against plain versions of the same rules."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import regex

from tallyspark.llm import byte_pairs, collocations, fill_in_middle
from tallyspark.llm.fill_in_middle import FramedText, frame_texts, pack, restored, unframe, with_digests

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
SCHEMA = "doc_id long, text string, lang string, n int, key string, size int, frames string"


def table(spark, rows):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, 1, "k", 2, "f") for i, (t, lang) in enumerate(rows)], SCHEMA)


def plain_collocations(rows, support, most, covered):
    out = []
    for lang in {g or "und" for _, g in rows}:
        found, n = Counter(), 0
        for text in (t or "" for t, g in rows if (g or "und") == lang):
            lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
                words = re.findall(r"[^\x20\x09]+", piece)
                n += len(words)
                found.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= support}
        inner = {(p[i:j], a) for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)}
        gone = {p for p, a in inner if 100 * a >= covered * often[p]}
        scored = []
        for p in often.keys() - gone:
            score, k = min((1000 * often[p] * n // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -often[p], " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:most])]
    return sorted(out)


@pytest.mark.parametrize("held", [50, 1 << 20])
def test_collocations_match_a_plain_count(spark, monkeypatch, held):
    monkeypatch.setattr(collocations, "HELD_PHRASES", held)
    monkeypatch.setattr(collocations, "HELD_TEXTS", held)
    monkeypatch.setattr(collocations, "GATHERED_PHRASES", held)
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 400)
    rng, words = random.Random(4), ["new", "York", "city", "é", "中文", "of", "The", "the", "a\x0bb", "x.y", "end,"]
    texts = [rng.choice([" ", "  ", "\t"]).join(rng.choices(words, k=rng.randrange(40))) for _ in range(300)]
    rows = [(t, rng.choice(["en", "en", "fr", None])) for t in texts] + [(None, "en"), ("", None), (" \n.", "de"), (texts[0], "en")]
    counts = collocations.count_phrases(table(spark, rows), support=12).cache()
    for most, covered in ((2000, 100), (7, 60)):
        got = sorted(map(tuple, collocations.collocations(counts, most, covered).collect()))
        assert got == plain_collocations(rows, 12, most, covered) and got
    counts.unpersist()


def test_no_texts_have_no_collocations(spark):
    for rows in ([], [(None, "en")]):
        assert collocations.collocations(collocations.count_phrases(table(spark, rows))).collect() == []


def test_ids_are_those_of_each_piece_alone(monkeypatch):
    monkeypatch.setattr(byte_pairs, "PART_CHARS", 40)
    monkeypatch.setattr(byte_pairs, "_LONG_GAP", 7)
    monkeypatch.setattr(byte_pairs, "_LONG_WHITE", re.compile(byte_pairs._LONG_WHITE.pattern.replace("4096", "7")))
    encoder, rng = byte_pairs.RankEncoder(byte_pairs.read_ranks(RANKS)), random.Random(8)
    signs = ["a", "don't", "'s", "1", " ", "  ", "\n", "\t", "é", "中", "!", "\x1c", "　", "​", " " * 9, "\n" * 8]
    for _ in range(3000):
        text = "".join(rng.choices(signs, k=rng.randrange(90)))
        expected = [i for piece in regex.findall(byte_pairs.PATTERN, text) for i in encoder._whole.encode_ordinary(piece)]
        assert encoder.encode(text) == expected and encoder.decode(np.array(expected, int)) == text.encode()


def test_round_trip_of_odd_and_very_long_texts(spark):
    texts = [None, "", " ", "Hello  world\n", "<|endoftext|>", "é中\x00", " " * 2_000_000 + "x", "ab" * 400_000, "word " * 200_000, "Hello  world\n"]
    docs = table(spark, [(t, "en") for t in texts])
    got = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, RANKS), RANKS).orderBy("doc_id").collect()
    assert [bytes(r.decoded).decode() for r in got] == [t or "" for t in texts]
    assert [r.n_tokens for r in got[:3]] == [0, 0, 1] and got[6].n_tokens == 2_000_000
    assert byte_pairs.encode_texts(docs.limit(0), RANKS).collect() == []


def plain_fill(key, text, rate=100):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("frame", [5, 1 << 16])
def test_filled_texts_match_the_rule_and_can_be_restored(frame, monkeypatch):
    monkeypatch.setattr(fill_in_middle, "FRAME_BYTES", frame)
    rng = random.Random(2)
    names = "data", "bytes", "lines", "chars"
    for key in range(1500):
        text = "".join(rng.choices(["a", "é", "中", "\n", "\n", "\r", "<", "P>", " "], k=rng.randrange(30)))
        frames = [dict(zip(names, f)) for f in pack([text.encode()])]
        *rest, out = fill_in_middle._rearranged(FramedText(frames), f"7:{key}", [b"<P>", b"<S>", b"<M>"], 70, 50)
        out = FramedText([f if isinstance(f, dict) else dict(zip(names, f)) for f in out])
        assert (*rest, b"".join(out.read()).decode()) == plain_fill(key, text, 70)
        assert b"".join(restored(out, rest[1])).decode() == text


def test_framed_table(spark):
    texts = [None, "", "\n", "one", "a\nb\nc", "has <M> in it\n", "long line " * 50_000 + "\n" + "é\n" * 90_000, "a\nb\nc"]
    docs = table(spark, [(t, "en") for t in texts])
    framed = frame_texts(docs).cache()
    assert [r.text for r in unframe(framed).orderBy("doc_id").collect()] == [t or "" for t in texts]
    filled = with_digests(fill_in_middle.fill_in_middle(framed)).orderBy("doc_id").collect()
    for row, text in zip(filled, texts, strict=True):
        *rest, out = plain_fill(row.doc_id, text or "")
        sums = [hashlib.sha256(t.encode()).hexdigest() for t in (out, text or "")]
        assert list(row) == [row.doc_id, *rest, *sums]
    assert with_digests(fill_in_middle.fill_in_middle(frame_texts(docs.limit(0)))).collect() == []
    framed.unpersist()
