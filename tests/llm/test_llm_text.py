"""Operators on texts against brute-force versions, over small rows built here."""

from __future__ import annotations

import re
import time
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tableworks.llm import bpe, decontaminate, pii, quality, simhash, substring_dedup, token_store
from tableworks.llm.components import components
from tableworks.llm.vocabulary import tokenizer_file

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, row string, words string"
ODD = ["it's DON'T 'S we'll", "a<|endoftext|>b <|endof", "É ΑΣ İ ß ́x", "a b\x1cc\x85d", "日本 ４5 ½", "x" * 900, "ab" * 700,
       "😀👩‍👧 !!! ###", "", " \n\t ", None, "same text", "same text", "�\x00b"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts, one of them twice, beside columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(ODD)], SCHEMA)


def test_bpe_matches_the_tokenizers_library(odd_docs):
    path = tokenizer_file()
    library = Tokenizer.from_file(path)
    rows = bpe.decode(bpe.encode(odd_docs, path), path).collect()
    assert len(rows) == len(ODD)
    for row in rows:
        expected = library.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == expected
        assert row.text == library.decode(expected, skip_special_tokens=False)


def test_long_unbroken_words_take_seconds(spark):
    draw = np.random.default_rng(6)
    texts = ["".join(draw.choice(list("abcdefghijklmnop"), 200_000)), "ab" * 100_000, "=" * 50_000, "é" * 30_000 + "1a" * 9_000]
    library = Tokenizer.from_file(tokenizer_file())
    started = time.monotonic()
    rows = bpe.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), tokenizer_file()).collect()
    assert time.monotonic() - started < 60
    assert {r.doc_id: r.ids for r in rows} == {k: library.encode(t, add_special_tokens=False).ids for k, t in enumerate(texts)}


def test_stored_tokens_read_back(spark, odd_docs, tmp_path):
    library, start = Tokenizer.from_file(tokenizer_file()), 0
    token_store.write_tokens(odd_docs.repartition(3), f"{tmp_path}/store", tokenizer_file(), end_id=2)
    for row in sorted(token_store.read_tokens(spark, f"{tmp_path}/store").collect()):
        ids = [*library.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert zlib.crc32(row.token_bytes) == zlib.crc32(np.array(ids, "<u4").tobytes())
        if row.doc_id % 4 == 0:
            assert token_store.read_token(spark, f"{tmp_path}/store", start + len(ids) // 2) == ids[len(ids) // 2]
        start += len(ids)
    with pytest.raises(IndexError):
        token_store.read_token(spark, f"{tmp_path}/store", start)


def test_documents_without_an_id_are_stored_first(spark, tmp_path):
    library, start = Tokenizer.from_file(tokenizer_file()), 0
    docs = [(None, None), (None, "a text"), (None, "no id"), (-3, "below zero"), (4, "one"), (4, "two")]
    token_store.write_tokens(spark.createDataFrame(docs[::-1], "doc_id long, text string").repartition(3),
                             f"{tmp_path}/store", tokenizer_file(), end_id=2)
    rows = sorted(token_store.read_tokens(spark, f"{tmp_path}/store").collect(), key=lambda r: r.start)
    assert len(rows) == len(docs)
    for row, (doc_id, text) in zip(rows, docs):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.token_bytes) == (doc_id, start, np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_packed_ids_give_any_token():
    ids = np.random.default_rng(1).choice([3, 300, 70_000, 2 ** 32 - 1], 3_000)
    levels = token_store.pack(ids)
    assert token_store.unpack(levels).tolist() == ids.tolist()
    assert [token_store.token_at(levels, i) for i in range(len(ids))] == ids.tolist()
    assert len(token_store.unpack(token_store.pack(ids[:0]))) == 0


def kept_words(texts: dict[int, str | None], width: int) -> dict[int, str]:
    words = {d: WORD.findall(t or "") for d, t in texts.items()}
    least: dict[tuple, int] = {}
    for d in sorted(words, reverse=True):
        least.update({tuple(words[d][i:i + width]): d for i in range(len(words[d]) - width + 1)})
    kept = {}
    for d, own in words.items():
        gone = {k for i in range(len(own) - width + 1) if least[tuple(own[i:i + width])] < d for k in range(i, i + width)}
        kept[d] = " ".join(w for k, w in enumerate(own) if k not in gone)
    return kept


@pytest.mark.parametrize("part_bytes", [1 << 23, 2_000])
def test_repeats_go_from_later_documents(spark, monkeypatch, part_bytes):
    draw = np.random.default_rng(7)
    source, texts = draw.choice(list("abcdefgh"), 300), dict(enumerate(ODD))
    for d in range(100, 250):
        parts = []
        for kind in draw.integers(0, 3, 6):
            at, n = draw.integers(0, 260), draw.integers(1, 40)
            parts += list((source[at:at + n], ["a"] * n, draw.choice(list("abcdefghijkl"), n))[kind])
        texts[d] = " ".join(parts)
    monkeypatch.setattr(substring_dedup, "PART_BYTES", part_bytes)
    docs = spark.createDataFrame([(d, t, "x", None) for d, t in texts.items()], SCHEMA)
    expected = kept_words(texts, substring_dedup.WINDOW)
    rows = substring_dedup.remove_repeats(docs).collect()
    assert {r.doc_id: r.kept for r in rows} == expected
    assert all(r.n_words - r.n_removed == len(WORD.findall(r.kept)) for r in rows)
    assert sum(r.n_removed for r in rows) > 1_000


def reached(values: list[int], reach: int) -> list[int]:
    labels = list(range(len(values)))
    for _ in values:
        new = [min(labels[j] for j, w in enumerate(values) if (v ^ w).bit_count() <= reach) for v in values]
        if new == labels:
            break
        labels = new
    return labels


def test_simhash_groups_are_exact(spark, odd_docs):
    rows = sorted(simhash.near_duplicates(odd_docs).collect())
    assert [r.component_id for r in rows] == reached([int(r.fingerprint, 16) for r in rows], 2)
    firsts = simhash.first_of_each_group(odd_docs)
    assert firsts.columns == odd_docs.columns
    assert {r.doc_id for r in firsts.collect()} == {r.component_id for r in rows}


def test_rows_without_id_are_cleaned_too(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(None, text, 1), (None, text, 1), (7, "other words here", 2), (7, "other words here", 3), (None, None, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a.b` int")
    kept = simhash.first_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(r["a.b"] for r in kept.collect()) in ([1, 2, 4], [1, 3, 4])
    tests = spark.createDataFrame([(1, text)], "item_id int, text string")
    clean = decontaminate.without_tests(docs, tests)
    assert clean.columns == docs.columns and sorted(r["a.b"] for r in clean.collect()) == [2, 3, 4]
    assert pii.redact(docs).columns == quality.keep_prose(docs).columns == docs.columns


def test_tiling_ends_where_runs_are_hard_to_tell_apart():
    names = np.array([3, 2 ** 64 - 5], np.uint64)
    turns = np.array([k.bit_count() % 2 for k in range(2_048)])
    assert decontaminate.tile(names[turns], names[1 - turns], 5).mean() > 0.9


def test_words_ending_in_nul_have_names_of_their_own(spark):
    shared = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"{shared} a\x00"), (2, f"{shared} b")], "doc_id long, text string")
    assert [r.n_removed for r in substring_dedup.remove_repeats(docs).collect()] == [0, 0]


def test_vantage_point_trees_find_every_link():
    draw = np.random.default_rng(3)
    base = draw.integers(0, 2 ** 63, 500).astype(np.uint64)
    points = np.unique(np.concatenate([base, base[:200] ^ np.uint64(3), base[:100] ^ np.uint64(15)]))
    expected = reached(points.tolist(), 2)
    nodes = simhash.shard_tree(points[::3], 4, 2)
    rows, shards = simhash._deal(points, nodes, 2)
    labels = list(range(len(points)))
    for shard in np.unique(shards):
        own = rows[shards == shard]
        for a, b in zip(*simhash.close_links(points[own], 2)):
            a, b = sorted((labels[own[a]], labels[own[b]]))
            labels = [a if x == b else x for x in labels]
    assert labels == expected


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = dict(components(spark.createDataFrame(edges, "u long, v long")).collect())
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}


def test_reordered_benchmark_passages_are_found(spark):
    words = [f"w{i}" for i in range(40)]
    tests = spark.createDataFrame([(1, " ".join(words)), (2, None), (3, "too short")], "item_id int, text string")
    turned = " ".join(["before", *words[20:], "between", *words[:20]]).upper() + "!"
    docs = spark.createDataFrame([(1, turned), (2, " ".join(words[:10])), (3, None), (4, "too short")], "doc_id long, text string")
    assert [tuple(r) for r in decontaminate.contaminated(docs, tests).collect()] == [(1, 1, 40, 1.0)]
    assert {r.doc_id for r in decontaminate.without_tests(docs, tests).collect()} == {2, 3, 4}
    assert decontaminate.contaminated(docs, tests.limit(0)).count() == 0


def test_contaminated_pairs_match_a_comparison_of_all_pairs(spark):
    draw = np.random.default_rng(11)
    common = [f"c{i}" for i in range(6)]  # a phrase that most items and documents share
    items = [[*common, *(f"i{k}w{i}" for i in draw.integers(0, 30, draw.integers(3, 60)))] for k in range(40)]
    items += [items[0], ["few", "words"], []]
    docs = []
    for k in range(120):
        words = [f"d{i}" for i in draw.integers(0, 50, 30)] + common
        for item in draw.integers(0, len(items), 2):
            start = draw.integers(0, len(items[item]) + 1)
            words += items[item][start:start + draw.integers(0, 50)] + ["x"] + items[item][:start // 2]
        docs.append(words)
    docs += [docs[0], [], ["few", "words"]]
    expected = []
    for d, doc in enumerate(docs):
        for t, item in enumerate(items):
            numbers = {word: k for k, word in enumerate(dict.fromkeys(doc + item))}
            ours, theirs = (np.array([numbers[w] for w in words], np.uint64) for words in (doc, item))
            if item and (matched := int(decontaminate.tile(ours, theirs, 5).sum())) >= 0.5 * len(item):
                expected.append((d, t, matched))
    found = decontaminate.contaminated(
        spark.createDataFrame([(d, " ".join(doc)) for d, doc in enumerate(docs)], "doc_id long, text string").repartition(3),
        spark.createDataFrame([(t, " ".join(item)) for t, item in enumerate(items)], "item_id int, text string"))
    assert len(expected) > 20
    assert sorted((r.doc_id, r.item_id, r.n_matched) for r in found.collect()) == expected


def test_bitmap_of_runs_knows_all_its_runs(spark):
    draw = np.random.default_rng(12)
    runs = draw.integers(-2 ** 63, 2 ** 63, 40_000)
    own = decontaminate.RunBitmap(spark.createDataFrame([(int(r),) for r in runs[:2_000]], "run long"))
    found = own.find(runs.view(np.uint64))
    assert found[:2_000].tolist() == list(range(2_000)) and len(found) < 2_020


def test_personal_data_is_found_and_replaced(spark):
    # Made-up addresses and numbers.
    text = "é a.b@c.org, 10.0.0.1 999.1.1.1, 4539 5787 6362 1486, 4539578763621487, +1 (743) 555-3824 call (743) 555-3825"
    docs = spark.createDataFrame([(1, text, "x", None), (2, None, "x", None)], SCHEMA)
    found = {r.doc_id: [(s.kind, text[s.start:s.end], s.plain) for s in r.spans] for r in pii.personal_data(docs).collect()}
    assert found == {2: [], 1: [("email", "a.b@c.org", True), ("ip", "10.0.0.1", True), ("card", "4539 5787 6362 1486", True),
                                ("phone", "+1 (743) 555-3824", True), ("phone", "(743) 555-3825", False)]}
    assert pii.redact(docs).first().text.endswith("[PHONE] call [PHONE]")


#: Made-up sentences, written without regard to the patterns, with the personal data that each holds.
LOOSE = [
    ("You can reach the office by phone: 020 7946 0958, weekdays only.", "020 7946 0958"),
    ("Ring me on 0161 496 0123 tonight", "0161 496 0123"), ("Tel. 01 23 45 67 89 (Paris)", "01 23 45 67 89"),
    ("Telefon: 030/12345678", "030/12345678"), ("My mobile number is 07700 900123.", "07700 900123"),
    ("call (555) 014-2398 now", "(555) 014-2398"), ("Fax 555.014.7766", "555.014.7766"),
    ("The host 2001:db8::1 did not answer", "2001:db8::1"), ("client fe80::1ff:fe23:4567:890a connected", "fe80::1ff:fe23:4567:890a"),
    ("ping 2001:db8:85a3:0:0:8a2e:370:7334", "2001:db8:85a3:0:0:8a2e:370:7334"),
    ("write to jane.doe (at) example (dot) com", "jane.doe (at) example (dot) com"), ("contact: sales[at]example.org", "sales[at]example.org"),
    ("paid with card 4539.5787.6362.1486", "4539.5787.6362.1486"),
]
HARMLESS = ["Call number 12-34 in the catalogue", "It ran from 1990-2004.", "Order 555-014-2398 shipped", "use a::b in the code", "std::vector",
            "Ring 5 of 10 000 bells", "We met [at] noon. Then we left", "part no. 0161 496 0123", "at 12:30:45 the call ended", "score 21 19 21"]


def test_loosely_written_personal_data():
    found = {text: [text[a:b] for _, a, b, _ in pii.find_spans(text)] for text in [text for text, _ in LOOSE] + HARMLESS}
    missed = [text for text, span in LOOSE if span not in found[text]]
    assert len(missed) <= 1, missed
    wrong = [text for text in HARMLESS if found[text]]
    assert len(wrong) <= 1, wrong


def test_texts_full_of_numbers_take_seconds():
    started = time.monotonic()
    text = "".join(f"call (555) {k % 900 + 100}-{k % 9_000 + 1_000}, " for k in range(50_000))
    assert len(pii.find_spans(text)) == 50_000
    assert time.monotonic() - started < 30


def test_personal_data_ensemble_on_held_out_examples():
    ensemble, thresholds = pii.trained()
    hits = []
    for text, real in pii.training_texts(1_000, seed=9):
        for span in pii.proposed_spans(text):
            score = ensemble.score(np.array([pii._features(text, *span)], int))[0]
            hits.append((score >= thresholds[span[0]], real))
    chosen = [real for hit, real in hits if hit]
    assert np.mean(chosen) > 0.95 and len(chosen) > 0.8 * sum(real for _, real in hits)


def test_quality_counts_match_a_plain_count(spark):
    prose = " ".join(f"The cat{i} of house{i} and dog{i} went{i} to garden{i}, where{i} birds{i} sang{i} in trees{i}." for i in range(9))
    texts = [*ODD, "a b c a b c a b c", "x\nx\n\n\n x\nx y", prose, "SHOUT!! " * 60,
             " ".join(f"Word{i}###" for i in range(80))]
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA)
    rows = quality.measure(docs).collect()
    for r in rows:
        text = r["row"].text or ""
        words = WORD.findall(text)
        runs = list(zip(words, words[1:], words[2:]))
        often = {run for run, n in Counter(runs).items() if n > 1}
        repeated = len({k for i, run in enumerate(runs) if run in often for k in (i, i + 1, i + 2)})
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated)
        assert r.base_failed == (len(words) < 50 or 100 * repeated > 50 * len(words))
    kept = quality.keep_prose(docs)
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.collect()] == [len(texts) - 3]


def character_shares(text: str) -> list[float]:
    counts = [sum(c.isupper() for c in text), len(re.findall(r"[#*$%&|<>]", text)), len(re.findall(r"[.,;:!?'\"()\-]", text)),
              len(text) - sum(map(len, WORD.findall(text)))]
    return [c / max(len(text), 1) for c in [*counts, len(text) - sum(counts)]]


def jensen_shannon(p: list[float], q: list[float]) -> float:
    middle = [(a + b) / 2 for a, b in zip(p, q)]
    return max(sum(x * np.log2(x / m) for own in (p, q) for x, m in zip(own, middle) if x > 0) / 2, 0) ** 0.5


def test_quality_references_and_distances_match_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(quality, "MIN_EXAMPLES", 10)
    draw = np.random.default_rng(4)
    rows = []
    for d in range(60):
        lang = ("xx", "yy", "zz", None)[min(d // 16, 3)] if d < 52 else "zz"
        words = [("the", "dot.b", "É", "`q`")[k] if k < 4 else f"{lang}{k}" for k in draw.geometric(0.12, 40 + d) - 1]
        rows.append((d, " ".join(words) + ("." if d % 2 else " $\n"), lang))
    rows += [(100, None, "xx"), (101, "", "xx"), (102, "few words", "xx"), (None, "no id " * 40, "xx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = [(d, int(d % 8 != 3), int(d == 5)) for d, _, _ in rows if d is not None and d < 48] + [(1, 1, 0), (100, 1, 0), (None, 1, 0)]
    found = quality.fit_references(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))

    good = {d for d, fine, toxic in labels if fine and not toxic}
    for lang in ("xx", "yy", "zz"):
        texts = [t for d, t, own in rows if own == lang and d in good and len(WORD.findall(t or "")) >= 50]
        if len(texts) < 10:
            assert lang not in found
            continue
        assert found[lang].characters == pytest.approx(np.mean([character_shares(t) for t in texts], axis=0), abs=1e-5)
        shares = Counter()
        for t in texts:
            shares.update({w: n / len(WORD.findall(t)) / len(texts) for w, n in Counter(WORD.findall(t)).items()})
        assert sorted(found[lang].words.values()) == pytest.approx(sorted(shares.values())[-8:], abs=1e-5)
        assert found[lang].words == pytest.approx({w: shares[w] for w in found[lang].words}, abs=1e-5)
    assert {"yy", "zz"} <= set(found) and found["en"] == quality.PROSE["en"]

    for row in quality.measure(docs, found).collect():
        text = row["row"].text or ""
        words = WORD.findall(text)
        distances = []
        for characters, shares in found.values():
            own = [words.count(w) / max(len(words), 1) for w in shares]
            distances.append(jensen_shannon(character_shares(text), characters)
                             + jensen_shannon([*own, 1 - sum(own)], [*shares.values(), 1 - sum(shares.values())]))
        assert row.distance == pytest.approx(min(distances), abs=1e-6)
        assert row.kept == (not row.base_failed and min(distances) <= quality.MAX_DISTANCE)
    assert quality.fit_references(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")) == quality.PROSE


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for result in (bpe.encode(docs, tokenizer_file()), pii.personal_data(docs), quality.keep_prose(docs),
                   simhash.near_duplicates(docs), substring_dedup.remove_repeats(docs)):
        assert result.count() == 0


def test_marks_after_letters_are_pieces_without_splitting(monkeypatch):
    text = "Well, (this) is... it?! He said 'so' end.' a<b x> y~"
    plain = "Well, is... it?! so' end.' x> y~"
    tokenizer = Tokenizer.from_file(tokenizer_file())
    definition = Path(tokenizer_file()).read_text(encoding="utf-8")
    assert token_store._encoder(definition).encode([text])[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    encoder = token_store._encoder.__wrapped__(definition)
    monkeypatch.setattr(encoder, "_split", lambda words: [[] for _ in words])
    assert encoder.encode([plain])[0].tolist() == tokenizer.encode(plain, add_special_tokens=False).ids
