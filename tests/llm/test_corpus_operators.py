"""The corpus operators against brute-force versions, libraries and round trips."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from strata.llm import (exact_dedup, html_text, language_id, language_model, neighbours, packing,
                        piece_bpe, preferences, sharding, simhash)
from strata.llm.common import tokenizer_file


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_exact_duplicates(odd_docs, no_docs):
    texts, groups = texts_of(odd_docs), defaultdict(list)
    for i, t in texts.items():
        groups[hashlib.sha256(t.encode().lower()).hexdigest()].append(i)
    for bits in (1 << 27, 1 << 16):
        found = exact_dedup.exact_duplicates(odd_docs, max_bits=bits).collect()
        assert len(found) == len(texts)
        for r in found:
            same = groups[r.text_sha256]
            assert r.doc_id in same
            assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
    kept = exact_dedup.drop_exact_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(g) for g in groups.values())
    assert exact_dedup.exact_duplicates(no_docs).count() == exact_dedup.drop_exact_duplicates(no_docs).count() == 0


def test_repeated_rows_leave_one(spark):
    docs = spark.createDataFrame([(7, "same"), (7, "same"), (None, "same"), (None, None)],
                                 "doc_id long, text string")
    found = exact_dedup.exact_duplicates(docs).collect()
    assert sorted((r.group_size, r.kept) for r in found) == [(1, True), (3, False), (3, False), (3, True)]
    assert exact_dedup.drop_exact_duplicates(docs).count() == 2


def test_near_duplicates_equal_brute_force(odd_docs, no_docs):
    def fingerprint(text):
        words = text.encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + 4]), 42)
                  for k in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts_of(odd_docs).items()}
    root = {i: i for i in prints}
    for _ in root:
        for a in prints:
            root[a] = min(root[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(odd_docs).collect()}
    assert found == {i: (f"{p:016x}", root[i]) for i, p in prints.items()}
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == set(root.values())
    assert simhash.near_duplicates(no_docs).count() == 0


def test_repeated_ids_lose_only_near_duplicates(spark):
    first, second = " ".join(f"stone{k}" for k in range(40)), " ".join(f"river{k}" for k in range(40))
    docs = spark.createDataFrame([(3, first), (5, first), (5, second), (7, second), (None, first)],
                                 "doc_id long, text string")
    kept = simhash.drop_near_duplicates(docs).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(3, first), (5, second), (None, first)}


def test_repeated_ids_join_no_components(spark):
    first, second = " ".join(f"stone{k}" for k in range(40)), " ".join(f"river{k}" for k in range(40))
    docs = spark.createDataFrame([(3, first + " pebble"), (5, first), (5, second), (7, second)],
                                 "doc_id long, text string")
    found = simhash.near_duplicates(docs).collect()
    assert len({r.fingerprint for r in found}) == 3
    assert sorted((r.doc_id, r.component_id) for r in found) == [(3, 3), (5, 3), (5, 5), (7, 5)]
    kept = simhash.drop_near_duplicates(docs).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(3, first + " pebble"), (5, second)}


def test_rows_without_an_id_link_others(spark):
    """Three texts in a chain, of which only the middle one, which has no id, is near both others."""
    words = [f"stone{k}" for k in range(60)]
    texts = [" ".join(words[:k] + [f"river{n}" for n in range(k, 60)]) for k in range(60, 0, -1)]
    prints = [int(r.fingerprint, 16) for r in sorted(simhash.near_duplicates(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect())]
    near = lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4
    a, b, c = next((a, b, c) for a in range(60) for b in range(60) for c in range(a)
                   if near(a, b) and near(b, c) and not near(a, c))
    docs = spark.createDataFrame([(1, texts[a]), (None, texts[b]), (3, texts[c])], "doc_id long, text string")
    assert {r.component_id for r in simhash.near_duplicates(docs).collect()} == {1}
    assert simhash.drop_near_duplicates(docs).count() == 2


@pytest.mark.parametrize("distance", [1, 4])
def test_gray_index_finds_chains_and_clusters(distance):
    draw = np.random.default_rng(5)
    centres = draw.integers(0, 2 ** 63, 40, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 64, (3, 600)).astype(np.uint64))
    prints = np.unique(np.r_[centres, centres[draw.integers(0, 40, 600)] ^ flips])
    found = simhash.GrayIndex(np.zeros(len(prints), np.int64), prints).links(distance)
    label = np.arange(len(prints))
    near = np.bitwise_count(prints[:, None] ^ prints) <= distance
    while True:
        new = np.where(near, label, len(label)).min(axis=1)
        if (new == label).all():
            break
        label = new
    groups = lambda x: {frozenset(np.flatnonzero(x == v)) for v in set(x.tolist())}
    assert groups(found) == groups(label)


def test_masks_agree_for_any_two_within_distance():
    draw = random.Random(1)
    for rows in (10, 10 ** 6, 10 ** 9):
        masks = simhash.upper_masks(rows, 4)
        for _ in range(300):
            flipped = sum(1 << b for b in draw.sample(range(64), 4))
            assert any(not m & flipped for m in masks)


def test_packing_round_trip(odd_docs, no_docs):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    found = packing.pack_documents(odd_docs, path, capacity=128).collect()
    import zlib
    pieces = {(r.doc_id, r.piece): r for r in found}
    assert len(pieces) == len(found)
    for i, text in texts_of(odd_docs).items():
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 0], dtype="<u4")
        own = [pieces[i, k] for k in range(-(-len(ids) // 128))]
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert all(r.length == 128 for r in own[1:]) and sum(r.length for r in own) == len(ids)
        assert all(zlib.crc32(ids[r.start:r.start + r.length]) == r.ids_crc32 for r in own)
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 128
    assert len(sequences) <= math.ceil(sum(r.length for r in found) / 128) * 1.1 + 1
    assert packing.pack_documents(no_docs, path).count() == 0


def test_plan_uses_every_piece_once():
    draw = np.random.default_rng(2)
    counts = np.r_[0, draw.integers(0, 40, 64)]
    used = Counter()
    for lengths, times in packing.plan_sequences(counts):
        assert sum(lengths) <= 64 and times > 0
        for n in lengths:
            used[n] += times
    assert [used[n] for n in range(65)] == counts.tolist()


def test_plan_takes_no_length_more_often_than_it_is_left():
    # 8 is filled up by 6 + 4 + 2; 6 + 6 would need a second 6.
    plan = packing.plan_sequences(np.bincount([8, 6, 5, 4, 3] + [2] * 7, minlength=21))
    assert [(sum(lengths), times) for lengths, times in plan] == [(20, 1), (20, 1)]


def test_shards_are_contiguous_and_even(odd_docs, no_docs):
    sizes = sharding.text_sizes(odd_docs)
    rows = sorted(sharding.byte_shards(sizes, 5).collect(), key=lambda r: r.doc_id)
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    slots, total, largest = Counter(), Counter(), max(r.size for r in rows)
    for r in rows:
        assert r.slot == slots[r.shard]
        slots[r.shard] += 1
        total[r.shard] += r.size
    target = sum(total.values()) / 5
    assert all(abs(n - target) <= largest for n in total.values())
    assert sharding.byte_shards(sharding.text_sizes(no_docs)).count() == 0


def test_pieces_equal_the_library(odd_docs):
    path = tokenizer_file("piece_bpe_32k.model")
    codec, library, draw = piece_bpe.piece_codec(path), SentencePieceProcessor(model_file=path), random.Random(8)
    # Made-up character sequences with runs of spaces, unknown characters and mark-up.
    parts = [" ", "  ", "\n", "\t", "a", "the", "ing", "é", "漢", "😀", ".", "▁", "<s>", "<0x0A>", "ﬁ", "\r", "0"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(4000)]
    for text in [*texts, *texts_of(odd_docs).values()]:
        ids = library.encode(text)
        assert codec.encode(text) == ids
        assert codec.decode(ids) == library.decode(ids)
    found = {r.doc_id: r for r in piece_bpe.piece_round_trip(odd_docs, path).collect()}
    for i, text in texts_of(odd_docs).items():
        ids = library.encode(text)
        digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
        assert (found[i].n_tokens, found[i].ids_sha256, found[i].decoded_sha256) == (
            len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))


def test_long_words_are_encoded_in_linear_time():
    draw = random.Random(1)
    text = "".join(draw.choices("的一是不了人我在有他", k=100_000)) + "no" * 50_000
    codec = piece_bpe.piece_codec(tokenizer_file("piece_bpe_32k.model"))
    library = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    assert codec.encode(text) == library.encode(text)


def test_language_model_counts(odd_docs, no_docs):
    learned = F.col("doc_id") % 3 != 0
    found = {r.doc_id: r for r in language_model.score_texts(odd_docs, learned).collect()}
    tokens = {i: [*t.encode().lower().split(), None] for i, t in texts_of(odd_docs).items()}
    counts = Counter(w for i, ws in tokens.items() if i % 3 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    for i, words in tokens.items():
        r = found[i]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert language_model.score_texts(no_docs, learned).count() == 0


def test_weights_follow_the_better_estimate():
    # Pairs are certain in bucket 3 and never seen in bucket 1.
    weights = language_model.learn_weights(np.array([[3, 0, 40, 100], [1, -1, 8, 100]]), 1e-6)
    assert weights[3][0] > 0.99 and weights[1][1] > 0.99
    assert np.allclose(weights.sum(axis=1), 1)


def test_languages_on_held_out_text(spark, sf001, no_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    sample = language_id.training_sample(docs.where(~language_id.held_out(2)))
    assert sum(map(len, sample.values())) <= 4 * language_id.SAMPLE_ROWS * (language_id.USUAL_CHARS + 1)
    found = language_id.identify_languages(docs, sample).join(docs, "doc_id").where(language_id.held_out(2))
    right = found.where("lang_pred = lang").count() / found.where("lang IS NOT NULL").count()
    assert right > 0.97 and found.where("score < 0 OR score > 1").count() == 0
    assert language_id.identify_languages(no_docs, sample).count() == 0


def test_unreadable_text_has_no_language(odd_docs):
    sample = {"en": "the stone of the river", "fr": "une pierre dans la rivière"}
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(odd_docs, sample).collect()}
    texts = texts_of(odd_docs)
    assert {i for i, lang in found.items() if lang == "und"} == {
        i for i, t in texts.items() if not any(c.isalpha() for c in t)}
    kept = language_id.drop_unidentified(odd_docs, sample)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, lang in found.items() if lang != "und"}


def test_numerals_are_no_letters(spark):
    docs = spark.createDataFrame([(1, "½ ¾"), (2, "2² ①"), (3, "½ stone")], "doc_id long, text string")
    found = language_id.identify_languages(docs, {"en": "the stone of the river"}).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "und", 2: "und", 3: "en"}


def test_labelled_texts_are_learnt_whole(spark):
    rows = [(k, f"start{k} " + "river " * 400 + f"end{k}", "en") for k in range(40)] + [(99, "x" * 20_000, "en")]
    sample = language_id.training_sample(spark.createDataFrame(rows, "doc_id long, text string, lang string"), rows=5)
    assert sum(f"start{k} " in sample["en"] and f"end{k}" in sample["en"] for k in range(40)) == 5
    assert "xx" not in sample["en"]


def test_unlabelled_texts_stay(odd_docs):
    sample = language_id.training_sample(odd_docs.withColumn("lang", F.lit(None).cast("string")))
    kept = language_id.drop_unidentified(odd_docs, sample)
    assert {r.doc_id for r in kept.collect()} == {
        i for i, t in texts_of(odd_docs).items() if any(c.isalpha() for c in t)}


def test_phrases_are_longest_matches():
    parser = language_id.CrossParser((("aa", "abcabd"),))
    # "abcab" and "dabc" hold as far as the labelled text goes on: abcab|c|abd, then an unseen letter.
    assert parser.phrases(["abcabcabdz"])[0][0] * 10 / parser.norms[0] == pytest.approx(3)


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "</p>";</script></head><body class="home">
<header class="site"><a href="/">Daily</a></header><nav><ul><li><a href="/a">News</a></ul></nav>
<div class="cookie-notice">This site keeps cookies, which you may accept or refuse at any time you like.</div>
<div class="has-sidebar"><div class="post-content"><h1>Rivers &amp; stones</h1><p>A long river&nbsp;ran
 past <b>old</b> stones, and <a href="/x">nobody</a> watched it.<p>Short.
<div class="ad-slot">Buy a boat today for less than you think, only here and only now.</div><p>The end.</div>
<aside>More stories that you might want to read after this one.</aside>
<section id="comments"><p>What a fine article, I have read it twice and will read it again.</p></section></div>
<form><label>Your name</label></form><footer>&copy; nobody</footer></body></html>"""


def test_page_text_without_boilerplate(spark):
    # The page is made up for the test.
    expected = "Rivers & stones A long river ran past old stones, and nobody watched it. Short. The end."
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", "<nav>x</nav>")],
                                  "page_id long, url string, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_pages(pages).collect()}
    assert found == {1: (expected, len(expected)), 2: ("", 0), 3: ("", 0)}


@pytest.mark.parametrize(("page", "expected"), [
    # Made-up pages without an article element.
    ("Just text", "Just text"),
    ("<p>Only this.</p>", "Only this."),
    ("<p>One.</p><div class='ad'>Buy</div><p>Two.</p><div class='ad'>Buy</div><p>Three.</p>", "One. Two. Three."),
    ("<div><a href='1'>Home</a> | <a href='2'>News</a></div><h1>Stones</h1><ul><li>grey<li>round</ul>",
     "Stones grey round"),
    ("<header class='site-header'><p>Site</p></header><div class='post'><header><h1>Stones</h1></header>Grey.</div>",
     "Stones Grey."),
])
def test_page_text_without_article(page, expected):
    assert html_text.main_text(page) == expected


@pytest.mark.parametrize(("page", "expected"), [
    # Made-up pages that leave out end tags.
    ("<html><head><title>T</title><meta charset='utf-8'><p>Grey stones.</p>", "Grey stones."),
    ("<head><title>T</title><body><p>Grey stones.</p>", "Grey stones."),
    ("<p>One stone.</p><video src='x'><p>Two stones.</p>", "One stone. Two stones."),
    ("<p>One.</p><object data='x'><p>Two.</p><object>no</object><p>Three.</p>", "One. Two. Three."),
    ("<p>One.</p><svg><svg>no</svg>no</svg><p>Two.</p>", "One. Two."),
    ("<p>One.</p><script>var a = 1;<p>", "One."),
])
def test_unclosed_elements_keep_the_page(page, expected):
    assert html_text.main_text(page) == expected


def test_long_pages_are_read_whole():
    page = "<section><p>On it goes.</p><div class='ad'>Buy</div></section>" * 20_000
    assert html_text.main_text(f"<article>{page}</article>") == " ".join(["On it goes."] * 20_000)


def test_minimum_cut_is_minimal():
    draw = random.Random(4)
    for _ in range(60):
        n = draw.randint(1, 8)
        evidence = [draw.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, draw.uniform(0, 2)) for a in range(n) for b in range(a) if draw.random() < 0.5]

        def cost(keep):
            return (sum(abs(e) for e, k in zip(evidence, keep) if k != (e > 0))
                    + sum(w for a, b, w in edges if keep[a] != keep[b]))

        best = min(cost([m >> k & 1 == 1 for k in range(n)]) for m in range(1 << n))
        assert cost(html_text.minimum_cut(evidence, edges)) == pytest.approx(best)


def test_neighbours_recall(spark):
    draw = np.random.default_rng(6)
    vectors = np.r_[draw.standard_normal((900, 16)), np.ones((100, 16))]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    # Vectors that take no part.
    rows += [(1000, None), (1100, [0.0] * 16), (1200, [math.nan] * 16), (1300, [None] * 16), (1400, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    assert set(found) == set(range(0, 1000, 50))
    hits = 0
    for q, got in found.items():
        far = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(1000), far)) if i != q][:10]
        hits += len({i for i, _ in got} & set(order))
        assert [s for _, s in got] == sorted(s for _, s in got) and len(got) == 10
        assert all(s == pytest.approx(far[i]) for i, s in got)
    assert hits >= 0.95 * 10 * len(found)
    assert [i for i, _ in found[950]] == list(range(900, 910))  # ties go to the smaller id
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_repeated_queries_keep_all_neighbours(spark):
    rows = [(i, [float(i), 1.0]) for i in range(30)] + [(5, [5.0, 1.0]), (20, [40.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(table, F.col("vec_id").isin(5, 20)).collect():
        found[r.query_id].append((r.rank, r.vec_id))
    assert sorted(found[5]) == list(enumerate([4, 6, 3, 7, 2, 8, 1, 9, 0, 10], 1))
    assert sorted(found[20]) == sorted([*enumerate([19, 21, 18, 22, 17, 23, 16, 24, 15, 25], 1),
                                        *enumerate([*range(29, 20, -1), 19], 1)])


def test_preferences_share_one_prompt(spark):
    # Made-up chat turns.
    schema = "conv_id long, turn long, role string, text string, side int"
    chosen = spark.createDataFrame([
        (1, 0, "user", "Hi", 0), (1, 1, "assistant", "Hello", 0), (1, 2, "user", "Why?", 0),
        (1, 3, "assistant", "Because.", 0), (1, 3, "assistant", "Because.", 0), (2, 0, "user", None, 0),
        (3, 0, None, "x", 0), (None, 0, "user", "lost", 0)], schema)
    rejected = spark.createDataFrame([
        (1, 0, "user", "Hi", 0), (1, 1, "assistant", "Hello", 0), (1, 2, "user", "Why?", 0),
        (1, 3, "assistant", "No", 0), (2, 0, "user", None, 0)], schema)
    found = {r.conv_id: r for r in preferences.format_preferences(chosen, rejected).collect()}
    one = found[1]
    assert one.prompt_turns == 3 and one.prompt.endswith("<|user|>\nWhy?<|end|>\n")
    assert (one.chosen, one.rejected) == ("<|assistant|>\nBecause.<|end|>\n", "<|assistant|>\nNo<|end|>\n")
    spans = [[text[s.start:s.start + s.length] for s in loss] for text, loss in
             ((one.chosen, one.chosen_loss), (one.rejected, one.rejected_loss))]
    assert spans == [["Because.<|end|>\n"], ["No<|end|>\n"]]
    assert (found[2].prompt, found[2].chosen, found[2].rejected) == ("<|user|>\n<|end|>\n", "", "")
    assert (found[3].prompt, found[3].chosen, found[3].rejected) == ("", "<|unknown|>\nx<|end|>\n", "")
    assert set(found) == {1, 2, 3}


def test_pipeline_keeps_one_of_each(spark, sf001):
    import corpus_pipeline

    packed = corpus_pipeline.run(spark, os.path.join(os.path.dirname(sf001), "sf0.001"))
    assert packed.where("piece = 0").count() == packed.select("doc_id").distinct().count() > 100
