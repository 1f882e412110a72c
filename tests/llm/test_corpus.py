"""The corpus operators against plain computations over small, made-up rows."""

from __future__ import annotations

import base64
import collections
import hashlib
import os
import random
import tracemalloc
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from murmur.llm import byte_pairs, language, licenses, matching, packing, pages, quality, recompress, simhash, vectors
from murmur.llm.encoding import SPLIT_PATTERN

DOCS = "doc_id long, text string, lang string, n_words string, key string"
LONG = " ".join(f"word{i % 97} and{i % 13}" for i in range(4000))

# Nulls in every column, empty and very long texts, repeated rows, and columns named like the operators' own.
ODD = [(None, "a b c", None, None, None), (1, None, "en", "x", "k"), (2, "", "en", None, "k"), (3, " \n\t ", None, "x", None),
       (4, LONG, "en", "x", "k"), (5, LONG, "en", "x", "k"), (5, LONG, "en", "x", "k"), (6, "one", "fr", None, None)]

# Spaces beside other white space, as in text taken from web pages.
MIXED_SPACES = [" \u00a0", "\u00a0 ", " \n", " \t ", "  ", " \x1c", " \u2003\u0085"]


def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_simhash_groups_match_all_pairs(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(500)]
    base = [[rng.choice(words) for _ in range(400)] for _ in range(15)]
    texts = [" ".join(b[:i] + ["x"] * bool(i) + b[i:]) for b in base for i in (0, 7, 90, 200)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in simhash.near_duplicates(df).collect()}
    prints = np.array([int(got[i].fingerprint, 16) for i in range(len(texts))], np.uint64)
    label = np.arange(len(texts))
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    for _ in label:
        label = np.where(near, label, len(texts)).min(axis=1)
    assert [got[i].component_id for i in range(len(texts))] == label.tolist()
    assert len(set(label.tolist())) < len(texts)


def test_simhash_odd_rows(spark):
    found = simhash.near_duplicates(odd(spark)).collect()
    assert len(found) == len(ODD)
    got = {r.doc_id: r for r in found}
    assert got[1].fingerprint == got[2].fingerprint == got[3].fingerprint == "0" * 16
    assert got[3].component_id == 1 and got[5].component_id == 4
    kept = simhash.keep_one(odd(spark))
    assert kept.columns == odd(spark).columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [1, 4, 6]


def test_quality_counts_and_verdicts(spark):
    clean = " ".join(f"plain{i} word" for i in range(40))
    rows = [(1, clean), (2, "a b c a b c"), (3, clean.replace(" ", "### ")), (4, clean.upper()), (5, None), (6, "x\nx\n\ny z")]
    got = {r.doc_id: r for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].kept for i in range(1, 7)] == [True, False, False, False, False, False]
    assert (got[2].n_words, got[2].word_chars, got[2].n_repeat_words, got[2].base_failed) == (6, 6, 6, True)
    assert (got[6].n_dup_lines, got[6].n_words, got[5].n_words) == (1, 4, 0)
    assert quality.judge(odd(spark)).count() == len(ODD)


def test_quality_runs_without_python(spark):
    plan = quality.judge(odd(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan


def test_byte_pairs_equal_tiktoken(spark):
    tiktoken = pytest.importorskip("tiktoken")
    path = tokenizer("byte_bpe_50k.tiktoken")
    ranks = byte_pairs.BytePairs(path).ids
    reference = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(2)
    texts = ["".join(rng.choice("aabehtin  's.\n漢é🙂0") for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    texts += ["ab" * 3000, " " * 300 + "x", "<|endoftext|>", None, ""]
    texts += ["one" + space * n + end for space in MIXED_SPACES for n in range(1, 5) for end in ("", " ", "two", " two")]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    coded = df.select("i", byte_pairs.encode(F.col("text"), path).alias("ids"))
    for r in coded.select("*", byte_pairs.decode(F.col("ids"), path).alias("back")).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == reference.encode_ordinary(texts[r.i] or "")
        assert bytes(r.back).decode() == (texts[r.i] or "")


def test_round_trip_digests_repeated_rows_and_empty_table(spark):
    path = tokenizer("byte_bpe_50k.tiktoken")
    got = odd(spark).select("text", byte_pairs.encode(F.col("text"), path).alias("ids"), byte_pairs.round_trip(F.col("text"), path).alias("r")).collect()
    assert len(got) == len(ODD)
    for r in got:
        assert tuple(r.r) == (len(r.ids) // 4, hashlib.sha256(r.ids).hexdigest(), hashlib.sha256((r.text or "").encode()).hexdigest())
    assert odd(spark).limit(0).select(byte_pairs.round_trip(F.col("text"), path)).count() == 0


def chance(history, context, byte):
    """Partial matching for one byte, straight from all (context, byte) pairs of the training texts."""
    ruled, p = set(), 1.0
    for order in range(matching.ORDER, -1, -1):
        end = context[len(context) - order:]
        seen = collections.Counter(b for c, b in history if c[len(c) - order:] == end and b not in ruled)
        total = sum(seen.values()) + len(seen)
        if byte in seen:
            return p * seen[byte] / total
        p *= len(seen) / total if seen else 1
        ruled |= set(seen)
    return p / (256 - len(ruled))


def test_text_scores_match_plain_partial_matching(spark):
    edge = b"\xff" * matching.ORDER
    rows = [(1, "Abracadabra abra", True), (2, "abcabcabd", True), (3, None, True), (4, "", True), (5, "abracadabra", False),
            (6, "rbdaacarbaa \u00e9", False), (7, None, False), (5, "abracadabra", False)]

    def steps(text):
        whole = edge + (text or "").encode().lower() + b"\xff"
        return [(whole[i - matching.ORDER:i], whole[i]) for i in range(matching.ORDER, len(whole))]

    history = [s for _, text, learn in rows if learn for s in steps(text)]
    df = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    for block_bytes in (10, 1_000_000):
        got = matching.score_texts(df, F.col("learn"), block_bytes=block_bytes).collect()
        assert len(got) == len(rows)
        score = {r.doc_id: r.score for r in got}
        for i, text, _ in rows:
            assert abs(score[i] - sum(np.log10(chance(history, *s)) for s in steps(text))) < 1e-9
    assert abs(sum(chance(history, b"dabra", b) for b in range(256)) - 1) < 1e-9


def test_word_baseline(spark):
    rows = [(1, "A a b", True), (2, "a zz", False), (3, None, True)]
    df = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    got = {r.doc_id: r for r in matching.score_texts(df, F.col("learn")).collect()}
    # Counted: a twice, b once, two ends.
    want = np.log10([2.5, 0.5, 2.5]).sum() - 3 * np.log10(5 + 0.5 * 4)
    assert abs(got[2].base_score - want) < 1e-9
    assert (got[2].n_tokens, got[2].n_known, got[2].train_tokens, got[3].n_tokens) == (3, 2, 5, 1)


def test_counting_contexts_takes_little_memory():
    # Made-up texts of 8 million characters in all, in one batch.
    texts = pd.DataFrame({"text": ["river stone cloud " * 11_000] * 40, "learn": [True] * 40})
    tracemalloc.start()
    counts = pd.concat(matching.counted_codes(iter([texts])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counts["n"].sum() == 40 * (11_000 * (18 + 3) + 2) and counts["code"].is_unique
    assert peak < 150_000_000


def test_word_chances_sum_all_segmentations(spark, tmp_path):
    pieces = {b" the", b"the", b"he", b" t", b"abcdefghijklmnop", b"mnop", b"op the", "\u0436\u0438".encode(), "\u0438\u0437\u043d\u044c".encode(), b"aa", b"aaaa"}
    (tmp_path / "pieces").write_bytes(b"".join(base64.b64encode(p) + b" %d\n" % i for i, p in enumerate(pieces)))
    texts = [("the thethe other abcdefghijklmnop", "en"), ("\u0436\u0438\u0437\u043d\u044c aaaaaa", "ru"), ("THE", "en")]
    model = language.train(spark.createDataFrame(texts, "text string, lang string"), str(tmp_path / "pieces"))
    pieces |= {bytes([b]) for b in range(256)}
    nodes = sorted({p[:n] for p in pieces for n in range(1, len(p) + 1)}, key=lambda p: (len(p), p))
    chances = dict(zip(nodes, np.exp(model.log_chances), strict=True))
    assert np.allclose(sum(chances[p] for p in pieces), 1)

    def all_cuts(word):
        return sum(chances[word[:n]] * all_cuts(word[n:]) for n in range(1, len(word) + 1) if word[:n] in pieces) if word else 1.0

    found = [b"the", b"thethe", b"aaaaaaaa", b"xabcdefghijklmnopthe", "\u0436\u0438\u0437\u043d\u044c".encode(), b"\0", b"q"]
    got = model.word_scorer()(found)
    for word, logs in zip(found, got, strict=True):
        assert np.allclose(logs, np.log(all_cuts(b" " + word)))
    assert np.isfinite(model.word_scorer()([b"ab" * 5000, b"a" * 3000])).all()


def test_language_held_out(spark):
    texts = {"en": "the house and the garden with this weather", "de": "der garten und das haus mit diesem wetter",
             "fr": "la maison et le jardin avec ce temps"}
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(t.split(), k=12)), k) for k, t in texts.items() for i in range(40)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(df.filter("doc_id < 20"))
    found = df.filter("doc_id >= 20").select("lang", language.predict(F.col("text"), model).alias("p")).collect()
    assert all(r.lang == r.p.lang_pred and 0.3 < r.p.score <= 1 for r in found)
    blank = odd(spark).filter("doc_id in (1, 2, 3)").select(language.predict(F.col("text"), model).alias("p")).collect()
    assert {(r.p.lang_pred, r.p.score) for r in blank} == {("und", 0.0)}
    signs = spark.createDataFrame([("\u00bd \u00b2 \u2460 \u2167 12 _",)], "text string").select(language.predict(F.col("text"), model).alias("p"))
    assert signs.first().p.lang_pred == "und"


def test_licenses_own_and_inherited(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", "no notice here"), ("a/b/c/LICENSE.txt", "Licensed under CC BY-NC 4.0."),
            ("a/b/c/d/y.py", None), ("z.py", "code\nLicensed under the Apache License, Version 2.0.\ncode"), ("q/r.py", ""), (None, "text")]
    got = {r.path: (r.license, r.inherited_from) for r in licenses.scan(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("MIT", None), "a/b/x.py": ("MIT", "a"), "a/b/c/LICENSE.txt": ("CC-BY-NC-4.0", None),
                   "a/b/c/d/y.py": ("CC-BY-NC-4.0", "a/b/c"), "z.py": ("Apache-2.0", None), "q/r.py": (None, None), None: (None, None)}


def test_licenses_by_full_texts_and_headers(spark):
    full = licenses.long_templates()
    # Made-up owners and file names around the real licence texts.
    rows = [(f"{name}/LICENSE", f"Copyright (c) 2020 Jane Doe\n\n{texts[0]}", name) for name, texts in full.items()]
    rows += [(f"{name}/{i}.c", f"/*\n * {i}.c - sorts lists\n *\n * Copyright 2020 Jane Doe\n *\n * " + header.replace(". ", ".\n *\n * ")
              + "\n */\nint main() { return 0; }\n", name) for name, texts in full.items() for i, header in enumerate(texts) if len(header) < 1500]
    rows += [(f"{name}/below/x.py", "x = 1", name) for name in full]
    got = {r.path: r.license for r in licenses.scan(spark.createDataFrame([r[:2] for r in rows], "path string, text string")).collect()}
    assert got == {path: name for path, _, name in rows}


def repeats(texts, window):
    split = [(t or "").encode().split() for t in texts]
    times = collections.Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    for w in split:
        gone = {j for i in range(len(w) - window + 1) if times[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone)
        yield len(w), len(gone), hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("window", [18, 35])
def test_repeats_match_counting_every_window(spark, window):
    rng = random.Random(window)
    texts = [None, "", "a b"]
    for i in range(250):
        alphabet = rng.choice([["a"], ["a", "b"], [str(n) for n in range(10)], [str(n) for n in range(1000)]])
        text = rng.choices(alphabet, k=rng.choice([window - 1, window, window + 1, 80]))
        if i % 3 == 0:
            other = (rng.choice(texts) or "").split()
            text = text[:9] + other[:rng.choice([window - 1, window, 60])] + text[9:]
        texts.append(" ".join(text))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in recompress.remove_repeats(df, window=window).collect()}
    assert [got[i] for i in range(len(texts))] == list(repeats(texts, window))


def test_repeats_keep_rows_and_columns(spark):
    found = recompress.remove_repeats(odd(spark)).collect()
    assert len(found) == len(ODD)
    assert {r.doc_id: r.text for r in found if r.doc_id in (1, 2, 5)} == {1: None, 2: "", 5: ""}


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    points = np.concatenate([centres + rng.normal(size=centres.shape) * s for s in (0, 0.05, 0.1, 0.2, 0.3, 0.4)])
    rows = [(i, p.tolist(), i % 2) for i, p in enumerate(points)] + [(900, points[0].tolist(), 0), (901, None, 0), (902, [0.0] * 16, 0),
            (903, [float("nan")] * 16, 0), (904, points[0].tolist(), None)]
    got = {r.vec_id: r for r in vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), part_rows=8).collect()}
    usable = [r for r in rows if r[0] < 901]
    unit = np.array([r[1] for r in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in usable])
    near = ((unit[:, None] * unit).sum(axis=2) >= 0.93) & (labels[:, None] == labels)
    group = np.array([r[0] for r in usable])
    for _ in usable:
        group = np.where(near, group, 10**6).min(axis=1)
    assert [got[r[0]].n_links for r in usable] == (near.sum(axis=1) - 1).tolist()
    assert [got[r[0]].component_id for r in usable] == group.tolist()
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(901, 905))


def test_packing_covers_every_id_once(spark):
    path = tokenizer("byte_bpe_50k.json")
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    rows = [(i, " ".join(["word", "  two", "\n"][k % 3] for k in range(i * 37 % 3000))) for i in range(60)] + [(60, None), (61, "")]
    rows += [(100 + i, f"one{space * 3} two {space}three ") for i, space in enumerate(MIXED_SPACES)]
    found = packing.pack(spark.createDataFrame(rows, "doc_id long, text string"), path).toPandas()
    for doc_id, text in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        mine = found[found.doc_id == doc_id].sort_values("start")
        assert mine.length.sum() == len(ids) == mine.doc_tokens.iloc[0]
        assert mine.start.tolist() == (mine.length.cumsum() - mine.length).tolist()
        assert mine.ids_crc32.tolist() == [zlib.crc32(np.array(ids[s:s + n], "<u4").tobytes()) for s, n in zip(mine.start, mine.length, strict=True)]
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence.length.sum() <= 2048
        assert sequence.offset.tolist() == (sequence.length.cumsum() - sequence.length).tolist()
    assert packing.pack(odd(spark), path).agg(F.countDistinct("doc_id")).first()[0] == 6


def test_page_text(spark):
    # Made-up pages of one template.
    page = ('<html><body><nav><ul><li><a href="/">Home &amp; more</a></li></ul></nav><div class="ad">Buy {0}</div><article><h1>Title {0}</h1>'
            "<p>First &lt;b&gt;<b>bold</b>\n  text<br>goes on<p>Second</p><script>var a='</p>'</script></article>"
            '<div class="comments"><p>I disagree</p></div><footer>&copy; {0}</footer></body></html>')
    rows = [(i, f"http://h.example/{i}", page.format(i)) for i in range(4)] + [(8, "http://h.example/8", None), (9, None, "<p>alone")]
    got = {r.page_id: r.main_text for r in pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title {i}\nFirst <b>bold text goes on\nSecond" for i in range(4)} | {8: "", 9: "alone"}


@pytest.mark.parametrize("page", [
    '<body class="single no-sidebar"><article class="post has-comments"><div class="entry-header"><h1>Title</h1></div><p>Text</article>',
    '<body class="sidebar"><div class="header">Shop</div><article><div class="header"><h1>Title</h1></div><p>Text</p></article>',
    '<form id="page"><div class="menu"><a href="/">Home</a></div><h1>Title</h1><p>Text</p></form>',
    '<div class="widget"><main><h1>Title</h1><p>Text</p></main></div><div id="comments" class="thread"><article>No!</article></div>'])
def test_page_text_despite_class_names(page):
    # Made-up pages whose containers are named partly or wholly like asides.
    blocks = {}
    for _, aside, _, block, text in pages.texts(page):
        if not aside:
            blocks[block] = blocks.get(block, "") + text
    assert list(blocks.values()) == ["Title", "Text"]


def test_page_text_keeps_all_parts_of_an_article(spark):
    # Made-up pages of one template.
    page = ('<body><div class="top">Shop {0}</div><article><header><h1>Title {0}</h1></header><div class="body"><p>A long text of page {0}</p></div>'
            '<section class="faq"><p>Answer {0}</p><ul><li><a href="/">Source {0}</a></ul></section></article></body>')
    df = spark.createDataFrame([(i, f"http://h.example/{i}", page.format(i)) for i in range(4)], "page_id long, url string, html string")
    got = {r.page_id: r.main_text for r in pages.extract(df).collect()}
    assert got == {i: f"Title {i}\nA long text of page {i}\nAnswer {i}\nSource {i}" for i in range(4)}


def test_page_text_without_what_the_template_repeats(spark):
    # Made-up pages: a notice in its own container on some, an advert, a menu without a telling name, and a line of the article on all.
    def page(i):
        notice = '<div class="x7"><p>This page is old.</p></div>' if i % 3 == 0 else ""
        return (f'<body><div class="top"><a href="/">Start</a></div><article><h1>Title {i}</h1>{notice}<p class="ad">Buy {i}</p>'
                f"<p>The long and only text of page {i}, of which no other page has a copy</p><p>Write to us.</p></article>")

    texts = {i: f"Title {i}\nThe long and only text of page {i}, of which no other page has a copy\nWrite to us." for i in range(12)}
    copies = {i: "Copied\nOne text that is on several pages" for i in range(12, 16)}
    rows = [(i, "http://h.example/", page(i)) for i in texts] + [
        (i, "http://g.example/", f"<article><h1>Copied</h1><p>One text that is on several pages</article><!-- {i} -->") for i in copies]
    got = {r.page_id: r.main_text for r in pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == texts | copies


def test_page_text_from_the_template_alone(spark):
    # Made-up recipes in containers without telling names: a menu, a sidebar and a last line frame the page; headings recur inside.
    page = ('<div class="a"><div class="b"><ul><li><a href="/">Start</a><li>Recipes</ul></div><div class="c"><h1>Dish {0}</h1>'
            '<div class="d"><h2>Ingredients</h2><ul><li>{0} eggs<li>Salt</ul></div><div class="e"><h2>Method</h2><p>Stir {0} times.</div></div>'
            '<div class="f"><div class="g"><p>All about</p></div>our kitchen</div></div><div class="h">Made with care</div>')
    rows = [(i, "http://h.example/", page.format(i), "x") for i in range(6)] + [(0, "http://h.example/", page.format(0), None)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, frame string")
    found = pages.extract(df).collect()
    assert len(found) == 7
    assert {(r.page_id, r.main_text) for r in found} == {(i, f"Dish {i}\nIngredients\n{i} eggs\nSalt\nMethod\nStir {i} times.") for i in range(6)}


def test_very_long_and_deep_pages():
    # Made-up pages: many paragraphs, and containers that are never closed.
    assert pages.main_text("<p>word " * 50_000, [1]) == "\n".join(["word"] * 50_000)
    assert pages.main_text("<div>word " * 2_000, [1]) == "\n".join(["word"] * 2_000)
    assert len(pages.tokens("<div>word " * 2_000)) == 2_001


@pytest.mark.parametrize("operator", [
    simhash.near_duplicates, simhash.keep_one, quality.judge, recompress.remove_repeats, packing.pack])
def test_empty_documents(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0


def test_other_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert docs.select(language.predict(F.col("text"), language.train(docs))).count() == 0
    assert matching.score_texts(docs, F.lit(True)).count() == 0
    assert vectors.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    assert pages.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert licenses.scan(spark.createDataFrame([], "path string, text string")).count() == 0
