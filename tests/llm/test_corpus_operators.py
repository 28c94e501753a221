"""The corpus operators against brute force and exact round trips, on small made-up texts."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cohortlens.llm import decontamination, encoding, language, licenses, line_dedup, near_duplicates, packing, quality, token_files, vector_duplicates, warc
from cohortlens.llm.textscan import slices
from cohortlens.llm.wavelet import WaveletMatrix
from cohortlens.session import scratch_path

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "sta", "vo") for b in ("n", "rd", "sh", "tte", "la", "ming")]


def prose(seed: int, words: int) -> str:
    """Made-up text of a fixed seed."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(words))


def corpus() -> list[tuple]:
    """(doc_id, text, lang, source) with copies, near copies, short, blank and null texts."""
    base = prose(1, 120)
    near = base.replace(base.split()[60], "other", 1)
    rows = [(1, base), (2, base), (3, near), (4, prose(2, 120)), (5, None), (6, ""), (7, " \n "), (8, "one two"), (9, "ONE  two"), (10, prose(3, 5000)), (11, "été, l'eau\n\nà 日本 12 ab's")]
    return [(i, text, "en" if i % 3 else None, f"site{i % 4}") for i, text in rows]


@pytest.fixture(scope="module")
def documents(spark):
    # `n` and `row` clash with names that operators use inside.
    return spark.createDataFrame([(*x, 7, "x") for x in corpus()], "doc_id long, text string, lang string, source string, n int, row string")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(encoding.read_tokenizer())


def test_cached_encoding_equals_plain_encoding(tokenizer):
    pick = random.Random(5)
    texts = ["".join(pick.choice("ab1,.'  \n\t éß×  日—²s") for _ in range(pick.randint(0, 30))) for _ in range(3000)]
    texts += ["don't can'tx 'll", "a\n\n b", "a \n b  c", "<|x|> 'sa"]
    for begin, end, part in slices(pa.array(texts), 4000):
        ids, bounds = encoding.encoder(encoding.read_tokenizer()).encode(part, 2)
        for i in range(end - begin):
            assert ids[bounds[i] : bounds[i + 1]].tolist() == [*tokenizer.encode(texts[begin + i], add_special_tokens=False).ids, 2]


def test_wavelet_matrix_answers_from_its_file():
    ids = np.random.default_rng(3).integers(0, 300, 5000).astype(np.uint16)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(ids).to_bytes())
    assert (matrix.decode() == ids).all()
    for token in (0, 17, 299, 70_000):
        places = np.flatnonzero(ids == token)
        assert matrix.count(token) == len(places) and matrix.count(token, 100, 4000) == ((places >= 100) & (places < 4000)).sum()
        assert [matrix.select(token, i) for i in range(len(places))] == places.tolist()
    assert [matrix.access(i) for i in (0, 511, 512, 4999)] == ids[[0, 511, 512, 4999]].tolist()
    assert len(WaveletMatrix.from_bytes(WaveletMatrix.build(ids[:0]).to_bytes()).decode()) == 0


def test_token_files_round_trip(spark, documents, tokenizer):
    got = {r.doc_id: r for r in token_files.corpus_tokens(documents, encoding.read_tokenizer(), 2, scratch_path(spark, "test")).collect()}
    start = 0
    for doc_id, text, *_ in corpus():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[doc_id].start, got[doc_id].n_tokens) == (start, len(ids))
        assert np.frombuffer(got[doc_id].ids, "<u4").tolist() == ids
        start += len(ids)
    assert token_files.corpus_tokens(documents.limit(0), encoding.read_tokenizer(), 2, scratch_path(spark, "test")).count() == 0


def test_packing_cuts_the_whole_corpus_once(documents, tokenizer):
    pieces = packing.pack(documents, encoding.read_tokenizer(), 1, length=64).orderBy("sequence_id", "offset").collect()
    held, filled = {}, {}
    for p in pieces:
        assert p.offset == filled.get(p.sequence_id, 0) and p.start == len(held.get(p.doc_id, []))
        held[p.doc_id] = held.get(p.doc_id, []) + np.frombuffer(p.ids, "<u4").tolist()
        filled[p.sequence_id] = p.offset + p.length
    assert held == {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for i, text, *_ in corpus()}
    assert [x for x in filled.values() if x != 64] in ([], [filled[max(filled)]])
    assert packing.pack(documents.limit(0), encoding.read_tokenizer(), 1).count() == 0


def test_packed_checksums(documents):
    sums = {r.doc_id: r.ids_crc32 for r in packing.packed_documents(documents.where("doc_id = 6")).collect()}
    assert sums == {6: zlib.crc32(b"\1\0\0\0")}


def test_near_duplicates_equal_all_pairs(documents):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower)) for i, text, *_ in corpus()}
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for i, w in words.items()}
    root = {i: min([i, *(j for j in sets if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]))]) for i in sets}
    got = near_duplicates.near_duplicates(documents.unionByName(documents.where("doc_id = 2"))).collect()
    assert len(got) == 12
    for r in got:
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), root[r.doc_id], r.doc_id == root[r.doc_id])
    assert near_duplicates.near_duplicates(documents.limit(0)).count() == 0


def test_repeated_rows_stay_once(spark):
    rows = [(1, prose(1, 50)), (1, prose(1, 50)), (2, prose(1, 50)), (3, prose(3, 50)), (3, prose(4, 50)), (4, None), (4, None), (None, prose(5, 50)), (None, prose(6, 50))]
    kept = corpus_pipeline.keep_one_copy(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, rows[1:2] + rows[3:]))


def test_signatures_keep_similar_short_texts(spark):
    texts = [prose(i, 8) for i in range(2000)]
    # Without its last word, a text keeps three of its four shingles.
    rows = [(i, text) for i, text in enumerate(texts)] + [(10000 + i, text.rsplit(" ", 1)[0]) for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    coarse = documents.mapInArrow(near_duplicates.sketch, near_duplicates.SKETCH).selectExpr("doc_id as id", "struct(signature as bits, n_shingles as size) as coarse")
    fine = documents.mapInArrow(near_duplicates.fine_signatures, "id long, low array<long>, high array<long>").selectExpr("id", "struct(low, high) as fine")
    signed = coarse.join(fine, "id")
    pairs = signed.toDF("a", "coarse_a", "fine_a").join(signed.toDF("b", "coarse_b", "fine_b"), F.col("b") == F.col("a") + 10000)
    assert pairs.count() == 2000
    assert pairs.where(~near_duplicates.plausible("coarse_a", "coarse_b")).count() == 0
    assert pairs.where(~near_duplicates.finely_plausible("fine_a", "fine_b")).count() == 0


def test_vector_links_equal_all_pairs(spark):
    pick = np.random.default_rng(4)
    centre = pick.normal(size=(6, 8))
    rows = [(i, (centre[i % 6] + 0.25 * pick.normal(size=8)).tolist(), i % 2) for i in range(200)]
    rows += [(200, rows[0][1], 0), (201, None, 0), (202, [0.0] * 8, 0), (203, [float("nan")] * 8, 0), (204, rows[0][1], None), (205, [1.0, None], 1), (206, [1.0, 2.0], 1)]
    got = {r.vec_id: r for r in vector_duplicates.vector_near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    good = [(i, np.array(v) / np.linalg.norm(v), label) for i, v, label in rows[:201]]
    links = {i: {j for j, w, other in good if j != i and other == label and v @ w >= 0.93} for i, v, label in good}
    assert all(got[i].n_links == len(links.get(i, ())) for i, *_ in rows)
    for i in links:
        reached, left = {i}, [i]
        while left:
            new = links[left.pop()] - reached
            reached |= new
            left += new
        assert got[i].component_id == min(reached)
    assert all(got[i].component_id == i and got[i].kept for i in range(201, 207))


def test_small_cells_find_nearly_all_vector_links(spark):
    pick = np.random.default_rng(5)
    base = pick.normal(size=(1500, 32))
    vectors = np.concatenate([base, base + 0.3 * pick.normal(size=base.shape)])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    found = vector_duplicates.vector_near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), cell_rows=30)
    got = np.array([r.n_links for r in found.orderBy("vec_id").collect()])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    assert want.sum() > 2000
    assert (got <= want).all() and got.sum() >= 0.9 * want.sum()


def test_license_notices(spark):
    texts = ["All rights reserved. x all RIGHTS reserved", "CC BY-NC: Licensed under CC BY-NC 4.0.", None, "rights all reserved", "Released under the new MIT License.",
             "This program is free software: you can redistribute it and/or modify it strictly under the terms of the GNU General Public License"]
    spans = licenses.notice_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {(r.doc_id, r.label, r.first_word) for r in spans if r.label}
    assert {(0, "reserved", 0), (0, "reserved", 4), (1, "cc-by", 0), (1, "cc-by", 5), (1, "cc-by-nc", 3), (5, "gpl", 0)} <= found
    assert {r.doc_id for r in spans} == set(range(6)) and not any(i in (2, 3) for i, *_ in found)


def test_archives_round_trip_and_damage(spark):
    long = "<p>" + prose(6, 300)
    pages = [(1, "http://a/x y", long), (2, None, long), (3, "http://b", "short"), (4, "http://c", "short"), (5, "http://d", None), (9, "http://e", long)]
    folder = scratch_path(spark, "test")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder).collect()
    got = {r.record_id: r for r in warc.read_archives(spark, folder).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {f"urn:page:{i}": ("revisit", "urn:page:9") if i < 3 else ("response", None) for i, *_ in pages}
    assert all(r.payload_bytes == len(pages[i][2] or "") and r.error is None for i, r in enumerate(got[f"urn:page:{x[0]}"] for x in pages))
    start = warc.dictionary_frame(b"x" * 100)
    import zstandard

    packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(b"x" * 100))
    good = warc.record_bytes("urn:a", "http://a", b"text", None, "2020-01-01T00:00:00Z")
    frames = [packer.compress(x) for x in (good, good.replace(b"Length: 4", b"Length: 5"), good[:-1], good)]
    # The second and third records are damaged on purpose.
    assert [x["error"] is None for x in warc.read_archive(start + b"".join(frames))] == [True, False, False, True]
    assert [x["error"] is None for x in warc.read_archive(start + frames[0] + frames[3][:-5])] == [True, False]


def test_benchmark_items_are_found(spark):
    items = [(i, prose(100 + i, 30 + i), None) for i in range(20)] + [(20, "What is the colour of the sky over Ruvania", "It is a deep and steady green"), (21, None, None)]
    documents = [(i, f"{prose(i, 50 * i)} {items[i][1]} {prose(50 + i, 40)}") for i in range(10)]
    documents += [(10, prose(77, 400)), (11, None), (12, items[20][1] + " and more"), (13, f"{items[20][1]}? {items[20][2]}!"), (14, " ".join(items[5][1].split()[:15]))]
    got = decontamination.contaminated(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, question string, answer string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {*((i, i) for i in range(10)), (13, 20)}


def test_items_of_common_words_are_found_with_one_word_changed(spark):
    common = prose(3, 23)
    items = [(i, f"{common} own{i}", None) for i in range(200)]
    documents = [(1, f"{prose(8, 60)} {common} other {prose(9, 60)}"), (2, prose(10, 300)), (3, " ".join(common.split()[:14]))]
    got = decontamination.contaminated(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, question string, answer string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(1, i) for i in range(200)}


def test_retrieval_misses_no_item_that_overlaps_enough(spark):
    # Words of very different frequency, and up to four changes in each copy of an item.
    pick = random.Random(21)
    word = lambda: f"w{int(300 ** pick.random())}"
    items = [(i, " ".join(word() for _ in range(pick.randint(3, 60))), " ".join(word() for _ in range(12)) if i % 3 == 0 else None) for i in range(150)]
    documents = []
    for i in range(600):
        _, question, answer = items[i % 150]
        words = f"{question} {answer or ''}".split()
        for _ in range(pick.randint(0, 4)):
            words[pick.randrange(len(words))] = word()
        documents.append((i, " ".join([word() for _ in range(20)] + words)))
    got = decontamination.contaminated(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, question string, answer string"))

    def runs(text, size):
        words = text.split()
        return {tuple(words[at : at + size]) for at in range(len(words) - size + 1)}

    def holds(text, wanted):
        size = min(5, len(wanted.split()))
        return len(runs(wanted, size) & runs(text, size)) >= 0.75 * len(runs(wanted, size))

    # Every document is shorter than a passage or holds its item in one.
    want = {(d, i) for d, text in documents for i, question, answer in items if holds(text, question) and (answer is None or holds(text, answer))}
    assert len(want) > 250
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want


def test_search_returns_every_item_above_the_threshold():
    index = decontamination.ItemIndex(list(range(40)), [prose(i, 12 + i) for i in range(40)], [None] * 40)
    pick = random.Random(9)
    for _ in range(50):
        terms = sorted(pick.sample(range(len(index.terms)), 20))
        scores = np.zeros(40)
        for t in terms:
            scores[index.postings[t][0]] += index.postings[t][1]
        assert {i for i, _ in index.search(terms, 0.4)} == set(np.flatnonzero(scores >= 0.4 - 1e-9))


def test_shared_lines_go_and_copies_stay(spark):
    notice = "Subscribe to our letter now"
    rows = [(i, f"{prose(i, 8)}\n{notice}\n{prose(100 + i, 8)}", f"s{i % 7}") for i in range(14)]
    copy = "\n".join(prose(500 + i, 9) for i in range(4))
    rows += [(100 + i, copy, f"s{i % 7}") for i in range(14)] + [(200, None, None), (201, "", "s1")]
    got = {r.doc_id: r for r in line_dedup.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert notice in got[0].text and not any(notice in got[i].text for i in range(1, 14))
    assert all(got[i].text == text.replace(f"\n{notice}", "") for i, text, _ in rows[1:14])
    assert all(got[i].text == text and not got[i].removed_lines for i, text, _ in rows[14:])


def test_shared_passages_go_whatever_is_copied(spark):
    passage = [prose(900 + i, 6) for i in range(4)]
    footer = "\n".join(passage)
    rows = [(i, f"{prose(i, 30)}\n{footer}", f"s{i % 7}") for i in range(14)]
    # One of the documents has many copies, and another text has near copies with one other word each.
    rows += [(100 + i, rows[3][1], f"s{i % 7}") for i in range(60)]
    lines = [prose(700 + i, 12) for i in range(12)]
    near = [(300 + i, "\n".join([*lines[: i % 12], f"{lines[i % 12]} word{i}", *lines[i % 12 + 1 :]]), f"s{i % 7}") for i in range(40)]
    got = {r.doc_id: r for r in line_dedup.remove_boilerplate(spark.createDataFrame(rows + near, "doc_id long, text string, source string")).collect()}
    assert got[0].text == rows[0][1]
    assert all(got[i].text == text.removesuffix(f"\n{footer}") and got[i].removed_lines == 4 for i, text, _ in rows[1:])
    assert all(got[i].text == text for i, text, _ in near)


def test_line_endings_and_clashing_columns_do_not_matter(spark):
    notice = "Subscribe to our letter now"
    rows = [(i, "\r\n\t".join([prose(i, 8), notice, prose(100 + i, 8)]) if i % 2 else f"{prose(i, 8)}\n{notice} \n{prose(100 + i, 8)}", f"s{i % 7}", 5) for i in range(8)]
    got = line_dedup.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string, removed_lines int"))
    assert got.columns.count("removed_lines") == 1 and sorted(r.removed_lines for r in got.collect()) == [0] + [1] * 7
    assert line_dedup.remove_boilerplate(got.limit(0)).count() == 0


def test_short_shared_lines_go(spark):
    shared = ["Read more", "続きを読む", "Home", "News", "Shop"]
    rows = [(i, "\n".join([prose(i, 20), shared[0], prose(50 + i, 20), shared[1], prose(100 + i, 20), *shared[2:], "", prose(150 + i, 20), "Yes.", prose(200 + i, 20)]), f"s{i % 7}") for i in range(14)]
    got = {r.doc_id: r.text.split("\n") for r in line_dedup.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert "\n".join(got[0]) == rows[0][1]
    assert all(got[i] == [x for x in text.split("\n") if x not in shared] for i, text, _ in rows[1:])


def test_quality_separates_noise_and_repetition(spark):
    rows = [(i, prose(i, 60), "en") for i in range(300)] + [(1000, "#$% @@ ** !!" * 30, "en"), (1001, "karun " * 200, None), (1002, None, "en"), (1003, prose(5000, 80), "xx")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.kept for r in quality.judge_quality(documents, documents.where("doc_id < 250").select("doc_id")).collect()}
    assert all(got[i] for i in range(300)) and got[1003] and not (got[1000] or got[1001] or got[1002])
    assert quality.judge_quality(documents, documents.limit(0).select("doc_id")).where("kept").count() == 303


def test_languages_and_spans(spark):
    # Two made-up languages with different syllables, and one in another script.
    other = lambda seed, n: prose(seed, n).translate(str.maketrans("kalomin", "zyxwqub"))
    third = lambda seed, n: prose(seed, n).translate(str.maketrans("kalominerustvdhgt", "каломинеруствдхгт"[:17]))
    texts = [(make(i, 40), lang) for i in range(30) for make, lang in ((prose, "aa"), (other, "bb"), (third, "cc"))]
    model = language.train(spark.createDataFrame([*texts, (None, "aa"), ("x", None)], "text string, lang string"))
    rows = [(1, prose(900, 30)), (2, other(901, 30)), (3, third(902, 30)), (4, f"{prose(903, 40)} {other(904, 20)}"), (5, None), (6, "12 34 !"), (7, "")]
    rows += [(8 + i, text) for i, text in enumerate(["— 12 €", "。、「」", "½ ²", "\U0001f600", "\u00a0"])]
    got = {r.doc_id: r for r in language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert [got[i].lang_pred for i in range(1, 13)] == ["aa", "bb", "cc", "aa", *["und"] * 8]
    assert all(got[i].score == 0 and not got[i].spans for i in range(5, 13))
    first, second = got[4].spans
    # Words of letters that both languages share may fall on either side of the border.
    assert (first.lang, second.lang, first.first_word, second.last_word) == ("aa", "bb", 0, 59) and abs(second.first_word - 40) <= 2
