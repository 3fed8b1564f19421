"""Operators that look at a whole corpus, compared with brute force over small rows."""

import math
import os
import random
import tracemalloc
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import decontamination, jaccard_join
from tallyspark.llm import suffix_tree_model as M
from tallyspark.llm.arrow_text import slices
from tallyspark.llm.decontamination import drop_contaminated, find_items
from tallyspark.llm.jaccard_join import drop_similar, similar_texts
from tallyspark.llm.mixing import mix_sources, source_targets, with_copies
from tallyspark.llm.pretokens import read_definition
from tallyspark.llm.quality_rules import keep_good_texts
from tallyspark.llm.token_store import TextEncoder, read_tokens, write_tokens
from tallyspark.llm.web_archive import capture_histories, write_archives
from tallyspark.session import new_run_dir

_PICK = random.Random(8)
_WORDS = [f"w{_PICK.randrange(10**6)}" for _ in range(400)]


def _prose(n: int) -> list[str]:
    return [_PICK.choice(_WORDS) for _ in range(n)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Texts made up for the tests: groups of near copies, exact ones, a shared passage, short, empty and null ones."""
    out, shared = [], _prose(30)
    for group in range(6):
        base = _prose(40 + 60 * group)
        for _ in range(12):
            text = list(base)
            for _ in range(_PICK.randrange(3)):
                text[_PICK.randrange(len(text))] = _PICK.choice(_WORDS)
            out.append(" ".join(text))
    out += [" ".join(_prose(8) + shared + _prose(_PICK.randrange(9))) for _ in range(40)]
    out += ["", None, "  ", "a", "A", "a b", "a b c", "a b c d", out[0], out[0].upper()]
    return list(enumerate(out))


def _components(rows: list[tuple], size: int, percent: int) -> dict[int, tuple[int, int]]:
    """Set size and component of each text by comparing all pairs."""
    sets = {}
    for i, t in rows:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    least = {i: i for i in sets}
    links = [(a, b) for a in sets for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return {i: (len(sets[i]), least[i]) for i in sets}


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80)])
def test_components_match_all_pairs(spark, rows, size, percent):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts(docs, size, percent).collect()}
    assert found == _components(rows, size, percent)


@pytest.mark.parametrize("size,percent", [(4, 85), (1, 60)])
def test_texts_near_the_threshold_match_all_pairs_however_they_are_spaced(spark, size, percent):
    texts, pick = [], random.Random(5)
    for n in [*range(1, 75, 4), 90, 130, 200]:
        base = [f"{'x' * pick.randrange(9)}{pick.randrange(10**6)}" for _ in range(n)]
        for _ in range(14):
            text = list(base)
            for _ in range(pick.randrange(2 + n // 25)):
                at = pick.randrange(len(text) + 1)
                text[at : at + pick.randrange(3)] = [pick.choice(_WORDS)] * pick.randrange(1, 3)
            texts.append("".join(w + pick.choice([" ", "\n", " " * pick.randrange(1, 30)]) for w in text))
    rows = list(enumerate(texts))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts(spark.createDataFrame(rows, "doc_id long, text string"), size, percent).collect()}
    assert found == _components(rows, size, percent)


def test_one_document_of_each_group_stays(spark):
    long = " ".join(_prose(50))
    docs = spark.createDataFrame([(3, long, "x"), (2, long + " end", "y"), (2, long + " end", "y"), (None, "other words", "z"), (4, None, "n")], "doc_id long, text string, n string")
    assert sorted((r.doc_id or 0, r.n) for r in drop_similar(docs).collect()) == [(0, "z"), (2, "y"), (4, "n")]


def test_texts_that_share_a_key_are_judged_each_for_itself(spark):
    copied, own, twin = (" ".join(_prose(50)) for _ in range(3))
    docs = [(1, copied), (2, copied + " end"), (2, own), (3, twin), (3, twin + " end"), (4, ""), (4, " "), (4, "")]
    kept = sorted(tuple(r) for r in drop_similar(spark.createDataFrame(docs, "doc_id long, text string")).collect())
    assert [r for r in kept if r[0] != 3] == [(1, copied), (2, own), (4, ""), (4, " ")]
    assert len(kept) == 5


def test_benchmark_items_are_found_wherever_they_stand(spark):
    items = [(1, " ".join(_prose(25))), (2, " ".join(_prose(40))), (3, "two words"), (4, None), (5, "")]
    docs = [(10, " ".join(_prose(300)) + "\n" + items[0][1].upper().replace(" ", ", ") + " " + " ".join(_prose(300))), (11, items[1][1]), (12, " ".join(_prose(500))), (13, None), (14, "so two words here"),
            (15, " ".join(items[1][1].split()[:20])), (11, items[1][1])]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = [tuple(r) for r in find_items(docs, items).collect()]
    assert sorted(found) == [(10, 1, 1.0, 300, 25), (11, 2, 1.0, 0, 40), (11, 2, 1.0, 0, 40), (14, 3, 1.0, 1, 2)]
    assert sorted(r.doc_id for r in drop_contaminated(docs, items).collect()) == [12, 13, 15]


def test_items_are_found_in_documents_that_are_shorter(spark):
    item = _prose(50)
    docs = [(1, item[:-1]), (2, item[1:]), (3, item[:25] + item[26:]), (4, item[:30]), (5, item[:3])]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in docs], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert {r.doc_id: round(r.similarity, 2) for r in find_items(docs, items).collect()} == {1: 0.98, 2: 0.98, 3: 0.82}
    assert sorted(r.doc_id for r in drop_contaminated(docs, items).collect()) == [4, 5]


@pytest.mark.parametrize("block_words", [200_000, 20])
def test_items_that_are_alike_are_found_as_well_as_others(spark, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    passage, once, thrice = _prose(40), _prose(50), _prose(50)
    items = [once, thrice, thrice, [w.upper() for w in thrice], *(passage + _prose(10) for _ in range(4))]
    changed = lambda words: " ".join(_prose(60) + words[:20] + ["changed"] + words[21:] + _prose(60))
    docs = spark.createDataFrame([(i, changed(words)) for i, words in enumerate(items)], "doc_id long, text string")
    items = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): round(r.similarity, 2) for r in find_items(docs, items).collect()}
    assert {i: found.get((i, i)) for i in range(4)} == dict.fromkeys(range(4), 0.8)
    assert all(found.get((i, i), 0) >= 0.8 for i in range(4, 8))


def test_targets_share_what_full_sources_leave(spark):
    sizes = [("a", 100), ("b", 5), ("c", 60), ("d", 1000), (None, 0)]
    left, total, weights = dict(sizes), 1165.0, dict(zip(["a", "b", "c", "d", None], [1, 2, 3, 1, 2]))
    target = {}
    while left:
        share = {s: total * weights[s] / sum(weights[x] for x in left) for s in left}
        full = [s for s in left if share[s] >= 3 * left[s]]
        for s in full or list(left):
            target[s] = 3 * left[s] if full else share[s]
            total -= target[s] if full else 0
            del left[s]
    found = source_targets(spark.createDataFrame(sizes, "source string, source_size long")).collect()
    assert {r.source: r.target for r in found} == pytest.approx(target)


def test_mix_meets_its_targets_and_repeats(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("five words in each text").alias("text"), F.when(F.col("id") % 3 > 0, F.lit("big")).otherwise("small").alias("source"), F.lit(0).alias("size"))
    taken = Counter(r.source for r in mix_sources(docs).select("source").collect())
    assert taken["big"] == pytest.approx(2000, rel=0.1) and taken["small"] == pytest.approx(4000, rel=0.05)
    assert mix_sources(docs).exceptAll(mix_sources(docs)).isEmpty() and mix_sources(docs).columns == docs.columns
    assert with_copies(docs.limit(0)).count() == 0


def test_token_files_round_trip(spark):
    path, tokenizer = new_run_dir(spark, "test"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = [(5, "five"), (None, "no key"), (2, None), (9, ""), (7, "some more words " * 50), (7, "again")]
    write_tokens(spark.createDataFrame(docs, "doc_id long, text string"), path, tokenizer)
    found = sorted(read_tokens(spark, path, with_ids=True).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, 2, 5, 7, 7, 9]
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found]).tolist()[:-1]]
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    assert sorted(r.ids for r in found) == sorted([*library.encode(t or "", add_special_tokens=False).ids, 0] for _, t in docs)
    assert all(r.ids_crc32 == crc32(np.array(r.ids, "<u4").tobytes()) for r in found)


def test_archives_round_trip(spark):
    # The last payload holds what a record looks like.
    pages = [(1, "http://b.example/", "<p>same</p>"), (2, "http://a.example/x", "<p>same</p>"), (3, None, None), (4, "http://a.example/x", ""), (5, "http://a.example/\r\nX: y", "WARC/1.1\r\n\r\nx\r\n\r\n")]
    path = new_run_dir(spark, "test")
    mark = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path, F.timestamp_seconds("page_id"))
    found = capture_histories(spark, path, mark).collect()
    assert {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in found} == {1: (11, "revisit", 2), 2: (11, "response", None), 3: (0, "revisit", 4), 4: (0, "response", None), 5: (17, "response", None)}
    assert [(r.url_key, r.captured) for r in found] == sorted((r.url_key, r.captured) for r in found)


def test_suffix_tree_is_a_distribution_and_learns():
    keys, _ = M._sequences(pa.array([" ".join(_prose(60)) for _ in range(200)]))
    counted = np.unique(keys, return_counts=True)
    tree = M.SuffixTree(*counted, 3, M.DEPTH, M.SuffixTree(*counted, 0, 2, prune=False))
    for context in (0, int(keys[500]) >> 8, int(keys[-1]) >> 8, 0x7A7A7A7A7A7A):
        after = np.array([context << 8 | b for b in range(256)], np.uint64)
        assert (10 ** tree.score(after)).sum() == pytest.approx(1, abs=1e-6)
    held_out, _ = M._sequences(pa.array([" ".join(_prose(60))]))
    assert tree.score(held_out).mean() > np.log10(1 / 20)


def test_contexts_of_six_bytes_predict_what_shorter_ones_cannot():
    # After "-house" comes "1", after "xhouse" comes "2".
    keys, _ = M._sequences(pa.array(["-house1 xhouse2"] * 40))
    counted = np.unique(keys, return_counts=True)
    tree = M.SuffixTree(*counted, 0, M.DEPTH)
    after = lambda text: int.from_bytes(text.encode(), "big")
    one, other = 10 ** tree.score(np.array([after("-house1"), after("-house2")], np.uint64))
    assert one > 0.95 and other < 0.05


def test_texts_in_many_buckets_score_as_one_tree_does(spark, monkeypatch):
    rows = [(i, " ".join(_prose(40)) if i % 9 else None) for i in range(120)]
    train, _ = M._sequences(pa.array([t for i, t in rows if crc32(str(i).encode()) % 10]))
    counted = np.unique(train, return_counts=True)
    tree = M.SuffixTree(*counted, M.SHARED_DEPTH + 1, M.DEPTH, M.SuffixTree(*counted, 0, M.SHARED_DEPTH, prune=False))
    monkeypatch.setattr(M, "BUCKET_BYTES", 4000)
    monkeypatch.setattr(M, "ANSWERED_TOGETHER", 3)
    found = {r.doc_id: r.score for r in M.score_texts(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert found == pytest.approx({i: tree.score(M._sequences(pa.array([t], pa.string()))[0]).sum() for i, t in rows}, rel=1e-5)


def test_no_texts_and_no_training_texts_are_scored(spark):
    assert M.score_texts(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    [row] = M.score_texts(spark.createDataFrame([(None, "ab")], "doc_id long, text string")).collect()
    assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (True, 2, 0, 0)
    assert row.score == pytest.approx(-3 * math.log10(256))


def test_scores_match_plain_counts(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tokens = lambda t: (t or "").lower().split() + ["\n"]
    counts = Counter(w for i, t in rows if crc32(str(i).encode()) % 10 for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    for r in M.score_texts(docs).collect():
        own = tokens(rows[r.doc_id][1])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own))
        assert r.score < 0


def _filled(sizes: list[int], weights: tuple[int, ...]) -> list[float]:
    """Targets by raising one level for all until the total is used up."""
    own, caps = [weights[i % len(weights)] for i in range(len(sizes))], [3 * s for s in sizes]
    low, high = 0.0, float(max(caps, default=0))
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(c, w * level) for c, w in zip(caps, own)) < sum(sizes) else (low, level)
    return [min(c, w * high) for c, w in zip(caps, own)]


def test_targets_match_a_rising_level_whatever_the_sizes(spark):
    pick = random.Random(21)
    cases = [[100, 200], [100, 200, 300], [5] * 7, [0, 0], [0, 9], [1, 10**12]]
    cases += [[pick.choice([0, 1, 10, 200, 3000]) * pick.randrange(1, 4) for _ in range(pick.randrange(1, 9))] for _ in range(8)]
    for sizes in cases:
        rows = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)], "source string, source_size long").coalesce(1)
        got = [r.target for r in source_targets(rows).orderBy("source").collect()]
        assert got == pytest.approx(_filled(sizes, (1, 2, 3)), rel=1e-6, abs=1e-6), sizes
        assert sum(got) == pytest.approx(sum(sizes))


def test_encoder_gives_the_library_ids_for_any_definition():
    pick, signs = random.Random(5), ["word", " ", "  ", "\n", "don't", "é", "中文", "1", "<|endoftext|>", "\x00", "!?", "\u3000", "Ab"]
    texts = ["".join(pick.choices(signs, k=pick.randrange(30))) for _ in range(400)]
    for name, ranked in (("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)):
        encoder = TextEncoder(read_definition(os.path.join(os.environ["TOKENIZER_DIR"], name)))
        assert bool(encoder.ranked) == ranked
        for text in texts:
            assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == encoder.library.encode(text, add_special_tokens=False).ids


def test_stages_take_any_column_names_item_types_and_empty_tables(spark):
    item = " ".join(_prose(50))
    rows = [(1, item, "en", "s", 5, 1, True, 0.5), (2, " ".join(_prose(60)), "en", "s", 5, 1, True, 0.5), (3, None, None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words long, key int, kept boolean, similarity double")
    items = spark.createDataFrame([(7, item)], "item_id int, text string")
    assert [(r.doc_id, r.item_id) for r in find_items(docs, items).collect()] == [(1, 7)]
    assert sorted(r.doc_id for r in drop_contaminated(docs, items).collect()) == [2, 3]
    good = keep_good_texts(docs)
    assert good.columns == docs.columns and sorted(map(tuple, good.collect())) == rows[:2]
    none = docs.limit(0)
    assert all(stage(none).collect() == [] for stage in (keep_good_texts, drop_similar, mix_sources, lambda d: drop_contaminated(d, items)))
    assert find_items(docs, items.limit(0)).collect() == []


def test_counting_shingles_takes_little_memory_beyond_the_texts():
    words = np.random.default_rng(3).integers(0, 50_000, (4000, 200)).astype(str)
    texts = pa.RecordBatch.from_arrays([pa.array([" ".join(row) for row in words])], names=["text"])
    tracemalloc.start()
    found = [jaccard_join.token_sets(part["text"], 5)[0] for part in slices([texts], "text")]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(map(len, found)) == 4000 * 196 and peak < 60 << 20

    tokens = np.array([5, 1, 5, 9, 1, 5, 7], np.uint64)
    assert jaccard_join._repeated(tokens).to_pydict() == {"token": [1, 5], "n": [2, 3]}
