"""Operators on single texts, compared with brute force and with the libraries they stand for."""

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyspark.llm import quality_rules
from tallyspark.llm.arrow_text import find_words, shingles
from tallyspark.llm.elias_fano import Boundaries, pack
from tallyspark.llm.page_text import align, blocks, extract_text, stream, template_texts
from tallyspark.llm.personal_data import KINDS, SkipChainField, _evidence, luhn, pattern_spans
from tallyspark.llm.pretokens import encoder, read_definition
from tallyspark.llm.quality_rules import judge_quality
from tallyspark.llm.web_archive import merge_runs

# Texts made up for the tests: empty, blank, repeated, in several scripts, with odd white space.
TEXTS = ["", " \t\n", "one", "a b c d e f", "Ein  Satz, mit\x1fZeichen.\n\n\nEnde ", "x" * 5000, "le çà et là 漢字 かな 🙂 ok", "it's  done<|endoftext|>now", "a\x0bb\x0cc\r\nd", "w " * 300]


def _random_texts(n: int, signs: str, size: int) -> list[str]:
    pick = random.Random(5)
    return ["".join(pick.choice(signs) for _ in range(pick.randrange(size))) for _ in range(n)]


def test_words_and_shingles_match_plain_splitting():
    texts = TEXTS + _random_texts(200, "aB \n\té", 30)
    words = find_words(pa.array([None, *texts]))
    expected = [[], *(re.findall(r"[^\x20\x09-\x0D]+", t) for t in texts)]
    assert np.diff(words.first).tolist() == [len(w) for w in expected]
    flat = [w for ws in expected for w in ws]
    hashes = words.hashes(lower=True).tolist()
    lowered = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in flat]
    assert len(set(hashes)) == len(set(lowered)) == len(set(zip(hashes, lowered)))
    assert len(shingles(words, words.hashes(), 5)[1]) == sum(max(0, len(w) - 4) for w in expected)


def test_word_encoder_gives_the_library_ids():
    encode = encoder(read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    for text in TEXTS + _random_texts(500, "ab  \n\t'.1 é s", 25):
        expected = encode.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encode.encode(text), encode.dtype).tolist() == expected, repr(text)


@pytest.mark.parametrize("values", [[], [0], [0, 0, 0], [0, 1, 2, 3], [0, 7, 7, 1000, 10**6, 10**6 + 1], list(range(0, 9000, 3))])
def test_packed_boundaries_round_trip(values):
    found = Boundaries(pack(np.array(values, np.uint64)))
    assert found.values().tolist() == values
    assert [found.select(i) for i in range(len(values))] == values


def test_pattern_spans_match_plain_expressions():
    digits = lambda s: re.sub("[^0-9]", "", s)
    for text in _random_texts(20_000, "a15@.+ -()b%", 40):
        expected = {
            "email": [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)],
            "ip": [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))],
            "card": [m.span() for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))],
            "phone": [m.span() for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m[0])) <= 15],
        }
        assert pattern_spans(text) == expected, repr(text)
    assert tuple(expected) == KINDS


def test_quality_counts_and_verdicts(spark):
    prose = " ".join(f"word{i * 7919 % 1000} likes{i} it" for i in range(60))
    rows = [(1, prose), (2, "same again and again " * 40), (3, None), (4, "too short"), (5, prose + "\nfoot note\nfoot note")]
    out = {r.id: r for r in judge_quality(spark.createDataFrame(rows, "id long, text string"), keep=("id",)).collect()}
    assert [out[i].kept for i in range(1, 6)] == [True, False, False, False, True]
    assert (out[3].n_words, out[3].base_failed, out[5].n_dup_lines, out[2].n_repeat_words) == (0, True, 1, 160)


def _kept(texts: list[str]) -> list[bool]:
    return quality_rules._judge(pa.array(texts))["kept"]


@pytest.mark.parametrize("size", [2100, 4000, 7000, 20_000, 50_000])
@pytest.mark.parametrize("signs", ["abcdefghijklmnopqrstuvwxyz", "abcdefghijklmnopqrstuvwxyz0123456789", "0123456789abcdef"])
def test_random_characters_are_rejected(signs, size):
    pick = random.Random(3)
    words = lambda: " ".join("".join(pick.choices(signs, k=pick.randrange(2, 10))) for _ in range(size))[:size]
    unbroken = lambda: "ten words stand before what is random in this text " + "".join(pick.choices(signs, k=size))
    assert not any(_kept([make() for make in (words, unbroken) for _ in range(10)]))


@pytest.mark.parametrize("band", quality_rules.TEXT_BANDS, ids=lambda b: str(b.length))
def test_repetitive_texts_of_every_band_are_rejected(band):
    # No five words repeat, so only the compression tells.
    start = "a b c d e f g h i j "
    assert _kept([start + "lalilu" * (2 * band.length // 6)]) == [False]


def test_chinese_prose_is_kept():
    text = "人人生而自由， 在尊严和权利上一律平等。 他们赋有理性和良心， 并应以兄弟关系的精神相对待。 人人有权享有生命、 自由和人身安全。 任何人不得使为奴隶或奴役； 一切形式的奴隶制度和奴隶买卖， 均应予以禁止。 任何人不得加以酷刑， 或施以残忍的、 不人道的或侮辱性的待遇或刑罚。"
    assert _kept([text, text[:110]]) == [True, True]


# A page made up for the test, with markup left open.
PAGE = """<html><head><title>T</title></head><body><nav><a href="/">Home</a></nav><div class="cookie-notice">OK?</div>
<article><h1>Big &amp; new</h1><p>First <b>part<br>goes</b> on<p>Second&nbsp;one</p><div class="share">Tweet</div><p>House style</p></article>
<section id="comments"><p>Nice!</p></section><footer>(c)</footer></body></html>"""


def test_main_text_of_a_page():
    assert [t for _, t in blocks(PAGE)] == ["Big & new", "First part goes on", "Second one", "House style"]
    assert blocks("") == [] and blocks("<p>only <i>this")[0][1] == "only this"


@pytest.mark.parametrize("page", [
    '<div class="content has-sidebar"><p>Story</p></div>', '<div class="layout-with-sidebar"><article><p>Story</p></article></div>',
    '<article class="post type-post comments-open"><p>Story</p></article>', '<div class="sidebar"><p>Story</p><main class="search"><p>goes on</p></main></div>',
])
def test_class_names_never_take_the_article_away(page):
    assert blocks(page + '<div class="wide sidebar">Links</div>')[-1][1] in ("Story", "goes on")


@pytest.mark.parametrize("page,texts", [
    ('<p><svg class="icon"/>Story</p><p>goes on</p>', ["Story", "goes on"]),
    ('<p>Look <svg><text>icon</text></svg>here</p>', ["Look here"]),
    ('<div><select><option>A<option>B<p>Story</p></div>', ["Story"]),
    ('<form action="/page"><div><p>Story</p></div></form>', ["Story"]),
    ('<form><h1>Title</h1><p>Story</p></form><form><input><p>Send</p></form>', ["Title", "Story"]),
    ('<p>A <a title="x > y" href="/">link</a></p><p id=\'a>b\'>2 < 3</p>', ["A link", "2 < 3"]),
    ('<p title="open>Story</p>', ["Story"]),
])
def test_markup_never_takes_text_away_nor_stays_in_it(page, texts):
    assert [t for _, t in blocks(page)] == texts


def test_wrappers_keep_what_all_pages_share():
    page = lambda n: f"<article><h1>Title {n}</h1><p>Text {n}</p><blockquote>House style</blockquote>" + "<ul><li>x</li></ul>" * (n % 2) + "</article>"
    wrapper = stream(page(0))
    for n in range(1, 5):
        wrapper = align(wrapper, stream(page(n)))
    assert [(i[0], i[1] is None, i[2]) for i in wrapper] == [("h1", True, False), ("p", True, False), ("blockquote", False, False), ("li", False, True)]
    import json

    assert len(template_texts(json.dumps(wrapper))) == 1


def test_what_most_pages_of_a_host_share_is_left_out_whatever_its_tags(spark):
    # Made-up pages: the shared paragraphs stand beside the others, in no element that a list names. The last pages lack them, or are copies.
    page = lambda n: "<div class='x1'><p>All rights are ours</p>" + "".join(f"<p>Text {n} {k}</p>" for k in range(1 + n % 4)) + f"<h2>Notes</h2><p>Note {n}</p><p>Write to us</p><h2>More</h2><p>Top stories</p></div>"
    texts = lambda n: [*(f"Text {n} {k}" for k in range(1 + n % 4)), "Notes", f"Note {n}"]
    rows = [(n, f"http://a.example/{n}", page(n)) for n in range(40)] + [(90, "http://a.example/odd", "<p>Not found</p>"), (91, "http://a.example/none", None)]
    rows += [(100 + n, f"http://b.example/{n}", "<p>One text</p><p>for all</p>") for n in range(12)]
    found = {r.page_id: r.text.split("\n\n") for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {n: texts(n) for n in range(40)} | {90: ["Not found"], 91: [""]} | {100 + n: ["One text", "for all"] for n in range(12)}


def test_loser_tree_merges_any_number_of_runs():
    pick = random.Random(2)
    for k in range(9):
        runs = [sorted((str(pick.randrange(5)), "", pick.randrange(9)) for _ in range(pick.randrange(6))) for _ in range(k)]
        assert list(merge_runs(runs)) == sorted(e for r in runs for e in r)


def test_a_number_gets_the_label_of_its_distant_repeat():
    # Made-up numbers: phones with and without their country code, and orders that look like the latter.
    pick, far = random.Random(4), "some words in between " * 20
    digits = lambda: f"{pick.randrange(1000, 9999)} {pick.randrange(1000, 9999)}"
    texts = [f"Call +49 30 {(n := digits())}. {far} Or 030 {n} at night." for _ in range(30)] + [f"Order 030 {digits()} came. {far} Order 030 {digits()} did not." for _ in range(200)]
    counts = Counter(e for t in texts for e in _evidence(t))
    field = SkipChainField(counts)
    assert [len(field.spans(t)[1]["phone"]) for t in texts] == [2] * 30 + [0] * 200
    assert field.spans(texts[0])[0]["phone"] == pattern_spans(texts[0])["phone"]


def test_very_many_finds_in_one_text_take_no_longer_each():
    text = " ".join(f"user{i}@mail.example" for i in range(100_000))
    started = time.monotonic()
    base, more = SkipChainField(Counter(_evidence(text))).spans(text)
    assert len(base["email"]) == len(more["email"]) == 100_000 and time.monotonic() - started < 60
