"""Training examples made from texts, search and scoring against brute-force versions."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest

from pyspark.sql import functions as F

from tableworks.llm import fill_middle, language_model, ranked_search

SCHEMA = "doc_id long, text string, n long, form string"
ODD = ["one\ntwo\nthree\n", "\n\n\n", "no line feed", "é\n日本\n😀x", "has <P> inside\nb", "", None, "same\ntext", "same\ntext",
       "<\nP>\n<S\n>", "a\r\nb\x00\n" * 3, "\n".join("x" * (k * 37 % 500) for k in range(4_000))]


def example(doc_id: int, text: str | None, rate: int = 100) -> tuple:
    text, digest = text or "", hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(lines), "plain", None, None, text
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    form = "spm" if h[3] % 100 < 50 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(lines), form, len(prefix), len(middle), output


def test_middles_match_a_plain_cut_and_can_be_restored(spark):
    texts = dict(enumerate(ODD * 8))
    docs = spark.createDataFrame([(d, t, 0, "x") for d, t in texts.items()], SCHEMA)
    for rate in (100, 60):
        found = fill_middle.fill_in_middle(docs, rate=rate)
        rows = found.withColumn("back", fill_middle.original_text(found.output, found.form)).collect()
        assert {r.doc_id: tuple(r)[1:6] for r in rows} == {d: example(d, t, rate) for d, t in texts.items()}
        assert all(r.back == (texts[r.doc_id] or "") for r in rows)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_middle_job_gives_digests(spark, tmp_path):
    spark.createDataFrame([(d, t, 0, "x") for d, t in enumerate(ODD)], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    for r in fill_middle.middle_examples_job(spark, str(tmp_path)).collect():
        *counts, output = example(r.doc_id, ODD[r.doc_id])
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == tuple(counts)
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((ODD[r.doc_id] or "").encode()).hexdigest()


def test_middles_of_rows_without_id_and_of_no_rows(spark):
    docs = spark.createDataFrame([(None, "a\nb", 0, "x"), (None, None, 0, "x")], SCHEMA)
    assert sorted(r.n for r in fill_middle.fill_in_middle(docs).collect()) == [0, 2]
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_rank_index_is_exact_for_any_line_lengths():
    draw = np.random.default_rng(5)
    for steps in (np.full(5_000, 80), draw.integers(1, 200, 5_000), (draw.pareto(1, 5_000) * 50 + 1).astype(int), np.array([9]), []):
        offsets = np.concatenate([[0], np.cumsum(np.array(steps, np.int64))])
        index = fill_middle.RankIndex(offsets)
        assert index.at(np.arange(len(offsets))).tolist() == offsets.tolist()
    assert len(fill_middle.RankIndex(np.arange(0, 800_000, 80)).starts) == 1


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]


def ranking(texts: list[tuple], queries: dict[int, str | None], top: int = 10) -> set[tuple]:
    bags = [(d, Counter(terms(text))) for d, text in texts]
    lengths = [sum(bag.values()) for _, bag in bags]
    n_docs, total = sum(n > 0 for n in lengths), sum(lengths)
    holders = Counter(term for _, bag in bags for term in bag)
    found = set()
    for item, text in queries.items():
        scored = []
        for (d, bag), n in zip(bags, lengths):
            m = 10 + 90 * n * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) *
                        (1_000_000_000 * bag[t] // (1000 * bag[t] + 8 * m)) for t in set(terms(text)) if t in bag)
            if score > 0:
                scored.append((-score, d))
        found |= {(item, k + 1, d, -score) for k, (score, d) in enumerate(sorted(scored)[:top])}
    return found


@pytest.mark.parametrize("block_chars", [4 << 20, 60])
def test_search_ranks_like_a_plain_scan(spark, monkeypatch, block_chars):
    draw = np.random.default_rng(2)
    words = [*"abcdefghij", "É", "ß9", "Zoo", "x-ray", "日本"]
    shares = np.arange(len(words), 0, -1) / sum(range(len(words) + 1))
    texts = [" ".join(draw.choice(words, draw.integers(1, 30), p=shares)) for _ in range(300)]
    texts += ["j zoo"] * 40 + texts[:50] + ["", None, "...", "j " * 20_000, "É é"]
    queries = {1: "J zoo", 2: "ray É É", 3: None, 4: "nowhere", 5: "a b c d. e!", 6: "日本 x", 7: "é"}
    monkeypatch.setattr(ranked_search, "BLOCK_CHARS", block_chars // 3)
    monkeypatch.setattr(ranked_search, "_SCORES", 200)
    docs = spark.createDataFrame([(d, t, 0, "x") for d, t in enumerate(texts)], "doc_id long, text string, m int, bag string")
    items = spark.createDataFrame([*queries.items(), (5, "a b")], "item_id int, text string")
    rows = ranked_search.search(docs.repartition(5), items).collect()
    assert {tuple(r) for r in rows} == ranking(list(enumerate(texts)), queries)
    assert len(rows) == len({(r.item_id, r["rank"]) for r in rows})


def test_search_without_documents_queries_or_terms(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None), (2, "b"), (2, "b")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a")], "item_id string, text string")
    assert [(r.item_id, r["rank"], r.doc_id) for r in ranked_search.search(docs, items).collect()] == [(None, 1, None), (None, 2, None)]
    for few_docs, few_items in ((docs.limit(0), items), (docs, items.limit(0)), (docs.where("doc_id = 1"), items)):
        assert ranked_search.search(few_docs, few_items).count() == 0


def word_scores(texts: dict[int, str | None], held_out: set[int]) -> dict[int, tuple]:
    tokens = {d: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[^\x20\x09-\x0D]+", t or "")] + [""]
              for d, t in texts.items()}
    counts = Counter(w for d, own in tokens.items() if d not in held_out for w in own)
    total = sum(counts.values())
    return {d: (d in held_out, len(own), sum(counts[w] > 0 for w in own), total,
                pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))) for d, own in tokens.items()}


def made_up_speech(draw: np.random.Generator, words: int) -> str:
    """Words of which every other one depends on the one before it."""
    heads = draw.integers(0, 30, words // 2)
    return " ".join(f"Head{h} tail{h % 10}" for h in heads.tolist())


@pytest.mark.parametrize("frequent", [1 << 17, 12])
def test_word_scores_and_gain_on_held_out_texts(spark, monkeypatch, frequent):
    draw = np.random.default_rng(4)
    texts = dict(enumerate([*ODD, *(made_up_speech(draw, 400) for _ in range(200)), "Unseen words only", "É é"]))
    held_out = {d for d in texts if d % 5 == 1} | {len(texts) - 2}
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", frequent)
    docs = spark.createDataFrame([(d, t, d, "x") for d, t in texts.items()], "doc_id long, text string, row long, word string").repartition(3)
    rows = language_model.score_texts(docs, F.col("doc_id").isin(*held_out)).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == word_scores(texts, held_out)
    speech = [r for r in rows if r.held_out and r.n_tokens == 401]
    assert len(speech) > 30 and all(r.score > r.base_score + 20 for r in speech)


def test_probabilities_of_all_words_sum_to_one():
    counts = [max(1, 5_000 // (k + 1)) for k in range(300)]
    classes = language_model.Classes([b"w%d" % k for k in range(300)], counts, sum(counts) + 70, 300 + 60)
    assert np.exp(classes.prior).sum() == pytest.approx(1, abs=1e-5)
    in_class = np.bincount(classes.of_word[:-1], 10 ** classes.in_class[:-1], language_model.CLASSES)
    assert in_class[:-1] == pytest.approx(1)
    # The last class holds 60 other words with 70 tokens, and one for all unseen words.
    assert (70 + 60 + 1) * 10 ** classes.in_class[-1] == pytest.approx(1)


def test_word_scores_without_training_or_any_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (2, None)], "doc_id string, text string")
    rows = language_model.score_texts(docs, F.lit(True)).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in rows) == [(1, 0, 0, 0, 0), (3, 0, 0, 0, 0), (3, 0, 0, 0, 0)]
    assert language_model.score_texts(docs.limit(0), F.lit(None).cast("boolean")).count() == 0
