"""Operators on single texts: round trips, held-out accuracy and written-out results. All texts and data are made up."""

from __future__ import annotations

import math
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlake.llm import bpe, html_text, lang_id, license_scan, likelihood, mixing, surrogates
from ledgerlake.llm.common import read_table

ODD = ["", None, " ", "\n\n  x", "don't we'll 'S", "naïve Übung 12345 ½", "日本語 テキスト", "a" * 5000, "\x00  \x85", "🙂🙂 !!?"]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_multi_50k.tiktoken")


def test_bpe_equals_the_library_and_decodes_back(spark, ranks):
    docs = spark.createDataFrame([(k // 2, t, "x") for k, t in enumerate(ODD)], "doc_id long, text string, ids string").repartition(3)
    encoder = tiktoken.Encoding("all", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    got = bpe.decode_documents(bpe.encode_documents(docs, ranks), ranks).collect()
    want = sorted((k // 2, encoder.encode_ordinary(t or ""), (t or "").encode()) for k, t in enumerate(ODD))
    assert sorted((r["doc_id"], list(r["ids"]), bytes(r["data"])) for r in got) == want


def test_language_of_held_out_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents").where("length(text) > 100")
    found = lang_id.identify_language(docs.where(lang_id.held_out()), lang_id.train_prototypes(docs.where(~lang_id.held_out())))
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.98
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string")
    assert {(r["lang_pred"], r["score"]) for r in lang_id.identify_language(odd, lang_id.train_prototypes(docs)).collect()} == {("und", 0.0)}


def test_vectors_do_not_depend_on_the_other_texts():
    texts = ["the cat and the hat", "the end", None, "", "12 !?", "Ünder the Brücke", "x", "\U0001d4d0\ud800b", *(f"the word {chr(97 + k) * 3}" for k in range(26))]
    together, known = lang_id.Profiles().vectors(texts)
    alone = [lang_id.Profiles().vectors([t]) for t in texts]
    assert np.array_equal(together, np.concatenate([v for v, _ in alone]))
    assert known.tolist() == [bool(k[0]) for _, k in alone] and known.sum() == len(texts) - 3


def test_license_phrases_and_notices_with_edits():
    finders = [license_scan.NoticeFinder(n, label) for n, label in license_scan.NOTICES]
    scan = lambda text: license_scan.scan_text(text, license_scan.PHRASES, finders)
    assert scan(None)[:7] == (0, 0, None, None, "", "", 0.0)
    assert scan("See the MIT-License; mit  license. permit license")[:7] == (8, 2, 2, 4, "mit", "mit", 1.0)
    words, base, *_, labels, score, spans = scan("x y Licenced under the Apach Licence, Version 2.0 z")
    assert (words, base, labels) == (11, 0, "apache") and 0.9 < score < 1
    assert [(s["first_word"], s["n_words"], s["edits"]) for s in spans] == [(2, 8, 3)]
    spans = scan("x Licenced under the Apach Licence, Version 2.0 licensed under the apache license version 2.0")[7]
    assert [(s["first_word"], s["edits"]) for s in spans] == [(1, 3), (9, 0)]


def test_main_text_of_a_page():
    page = """<html><head><title>T</title><style>p{}</style></head><body class="page"><nav><a href=1>Home</a></nav><div class="ad">Buy</div>
    <article><h1>A &amp; B</h1><p><b>One<br>two<p>Short.</p><div class="comments"><p>I think so</p></div></article>
    <footer>&copy; us</footer></body></html><foo"""
    assert html_text.main_text(page) == "A & B\n\nOne two\n\nShort."
    assert html_text.main_text(None) == html_text.main_text("<p") == ""
    long = "It is the story of the town and of the people that live in it, as it was told to us by them. " * 3
    assert html_text.main_text(f"<div><a href=1>menu</a></div><p>{long}</p><p>So it is.</p><p>{long}</p>").count("\n\n") == 2


def test_mix_meets_its_targets(spark):
    rows = [(k, "w " * (k % 7), s, 9) for s, n in (("a", 300), ("b", 30), (None, 90), ("c", 200)) for k in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    mix = mixing.mix_sources(docs, rows_per_range=50)
    by = {r["source"]: r for r in mix.groupBy("source").agg(F.sum("__size").alias("n"), F.first("__target").alias("t"), F.sum("__taken").alias("got")).collect()}
    assert abs(sum(r["t"] for r in by.values()) - sum(r["n"] for r in by.values())) < 1e-6
    assert by["b"]["t"] == 3 * by["b"]["n"] and all(abs(r["got"] - r["t"]) <= 0.5 for r in by.values())
    shares = {s: by[s]["t"] / w for s, w in (("a", 5), ("c", 1), (None, 5))}
    assert max(shares.values()) - min(shares.values()) < 1e-6
    assert mix.where("__taken > 3 * __size").count() == 0
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_likelihood_prefers_word_order(spark):
    random.seed(3)
    lines = ["the cat sat on the mat", "a dog ran to the park", "we ate rice with fish"]
    docs = [" ".join(random.choice(lines) for _ in range(40)) for _ in range(120)]
    train = spark.createDataFrame([(k, t) for k, t in enumerate(docs)], "doc_id long, text string")
    vocabulary = likelihood.Vocabulary({w: k for k, w in enumerate(likelihood.count_words(train))})
    weights = likelihood.train_network(train, vocabulary)
    mixed = docs[0].split()
    random.shuffle(mixed)
    test = spark.createDataFrame([(1, docs[0]), (2, " ".join(mixed)), (3, None)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in likelihood.score_documents(test, vocabulary, weights).collect()}
    assert got[1]["log_likelihood"] > got[2]["log_likelihood"]
    assert got[3]["n_words"] == 0 and got[3]["mean_log_likelihood"] is None


def test_surrogates_keep_format_identity_and_distinctness(spark):
    texts = ["Mr. John Smith and Mrs Anna Smith: +1 (017) 555-7713, 4111 1111 1111 1111, 10.0.0.255", "Mr. Smith a.b@mail.com A.B@MAIL.COM c@mail.com",
             None, "", "nothing here", "password=hunter22 +1 (017) 555-7713"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, entity string")
    got = {r["doc_id"]: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    assert [got[k]["n_replaced"] for k in range(6)] == [5, 4, 0, 0, 0, 2]
    assert [got[k]["text"] for k in (2, 3, 4)] == texts[2:5]
    first, second, last = (got[k]["text"] for k in (0, 1, 5))
    assert not any(x in first + second + last for x in ("John", "Smith", "555-7713", "4111 1111", "10.0.0.255", "a.b@", "hunter22"))
    family = second.split()[1]
    assert first.split()[2] == first.split()[6].strip(":") == family and first.split()[5].endswith("na")
    assert last.split(" ", 1)[1] in first and second.split()[2].upper() == second.split()[3] != second.split()[4].upper()
    numbers = spark.range(3000).select(F.format_string("%04d 0000 0000 0000", "id").alias("n"))
    assert numbers.select(surrogates.Surrogates("k").digits("number", F.col("n"))).distinct().count() == 3000


def test_pipeline_on_odd_rows(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, odd_dir)
        assert docs.columns == before.columns
    assert corpus_pipeline.run(spark, odd_dir).where("size(ids) = 0").count() == 0


def test_every_word_of_a_text_is_trained(spark):
    text = "one two three four five six seven eight"
    docs = spark.createDataFrame([(k, text) for k in range(2000)], "doc_id long, text string")
    vocabulary = likelihood.Vocabulary({w: k for k, w in enumerate(likelihood.count_words(docs))})
    target, around, _ = likelihood.windows(pa.chunked_array([[text]]), vocabulary)
    before, after = (likelihood.WindowNetwork(w).log_probabilities(around, target) for w in (None, likelihood.train_network(docs, vocabulary)))
    assert (after > before + 1).all()


def test_words_that_share_an_id_have_their_own_probability(spark):
    common, rare = "w0", next(w for w in (f"w{k}" for k in range(1, 9999)) if likelihood.Vocabulary()[w] == likelihood.Vocabulary()["w0"])
    docs = spark.createDataFrame([(1, common), (2, rare), (3, f"{common} {common}"), (4, " ")], "doc_id long, text string")
    found = likelihood.score_documents(docs, likelihood.Vocabulary(), likelihood.WindowNetwork().weights)
    got = {r["doc_id"]: r["log_likelihood"] for r in found.collect()}
    assert got[1] - got[2] == pytest.approx(math.log(3)) and got[4] == 0 and len(got) == 4


def test_likelihood_equals_a_plain_sum_over_words(spark, monkeypatch):
    monkeypatch.setattr(likelihood, "BLOCK", 60)  # several blocks in one task
    random.seed(5)
    texts = [" ".join(random.choice("abcdefgh") * random.randint(1, 3) for _ in range(random.randint(0, 12))) for _ in range(60)] + [None, " ", "a " * 3000]
    docs = spark.createDataFrame([(k % 50, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, ids string").coalesce(2)
    counts = Counter(w for t in texts for w in (t or "").split())
    vocabulary = likelihood.Vocabulary({w: k for k, w in enumerate(sorted(counts, key=lambda w: (-counts[w], w))[:5])})
    group = Counter()
    for w, n in counts.items():
        group[vocabulary[w]] += n
    network = likelihood.WindowNetwork()
    expected = []
    for k, t in enumerate(texts):
        words, total = (t or "").split(), 0.0
        for at, w in enumerate(words):
            near = [vocabulary[words[at + d]] if 0 <= at + d < len(words) else likelihood.WORDS for d in likelihood.WINDOW]
            share = 1 if w in dict(vocabulary) else counts[w] / group[vocabulary[w]]
            total += network.log_probabilities(np.array(near)[:, None], np.array([vocabulary[w]]))[0] + math.log(share)
        expected.append((k % 50, len(words), pytest.approx(total, rel=1e-4)))
    got = likelihood.score_documents(docs, vocabulary, network.weights).collect()
    assert sorted((r["doc_id"], r["n_words"], r["log_likelihood"]) for r in got) == sorted(expected, key=lambda r: (r[0], r[1], r[2].expected))
    assert likelihood.pseudo_likelihood(docs.where("doc_id < 0")).count() == 0


def test_marks_do_not_remove_the_main_element():
    for page in ('<main class="site-main has-sidebar"><article>Text</article></main>', '<article class="post category-social-media">Text</article>',
                 '<main class="content share"><article class="post social"><p>Text</p><article class="comment">No</article></article></main>',
                 '<article><div class="with-sidebar">Text</div><div class="has-menu sidebar">No</div></article>'):
        assert html_text.main_text(page) == "Text"


def test_main_text_in_languages_without_listed_stop_words():
    for text in ("Город стоит на берегу реки, и летом сюда приезжают гости из соседних областей, чтобы посмотреть старую крепость.",
                 "Nella piazza del mercato si vendono ogni mattina frutta, verdura e formaggi che arrivano dai paesi vicini alla costa.",
                 "A cidade fica perto do rio, e no verão muitas pessoas vêm de longe para ver as casas antigas e comer peixe fresco."):
        page = f"<div><a href=1>{text}</a></div><p>{text}</p><p>{text * 2}</p><div class=footer>{text}</div>"
        assert html_text.main_text(page) == f"{text}\n\n{text * 2}"


def test_whole_names_their_mentions_and_quoted_secrets_are_replaced(spark):
    # names and passwords are made up for the test
    texts = ["Bà Nguyễn Thị Minh Khai", "Mr John F. Kennedy's car", "Señora María del Carmen García", "Smith! Mr John Smith met SMITH, and Smith's dog.",
             "password: hunter22", 'password="hunter22"', '{"api_key": "hunter22"}', "The secret: nobody knew", "Mr J F Kennedy"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    got = [rows[k]["text"] for k in range(len(texts))]
    for word in ("Nguyễn", "Minh", "Khai", "John", "F.", "Kennedy", "María", "Carmen", "García", "Smith", "SMITH", "hunter22"):
        assert not any(word in t for t in got)
    assert got[1].endswith("'s car") and " del " in got[2] and got[7] == texts[7]
    family = got[3].split("!")[0]
    assert got[3].split()[3] == family and f"met {family.upper()}, and {family}'s dog." in got[3] and rows[3]["n_replaced"] == 4
    assert got[8].split()[3] == got[1].split()[3].removesuffix("'s")


def test_neighbouring_licenses_keep_their_own_labels():
    finders = [license_scan.NoticeFinder(n, label) for n, label in license_scan.NOTICES]
    for text, labels in (("released under the BSD license", "bsd"), ("x released under the ISC license.", "isc"), ("released under the GPL license", "gpl"),
                         ("released under the new license", ""), ("relesed under the MIT licence", "mit"), ("licensed under CC BY-SA 4.0", "cc-by-sa"),
                         ("licensed under CC BY-ND 4.0", "cc-by-nd"), ("licenced under CC BY-NC 4.0", "cc-by-nc"), ("licensed under CC BY 4.0", "cc-by"),
                         ("licensed under CC BY-NC-SA 4.0", "cc-by-nc-sa"), ("licensed under a Creative Commons Attribution 4.0", "cc-by"),
                         ("licensed under a Creative Commons Attribution-NonCommercial 4.0", "cc-by-nc"),
                         ("licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0", "cc-by-nc-sa"),
                         ("released under the BSD license released under the MIT license", "bsd,mit")):
        assert license_scan.scan_text(text, license_scan.PHRASES, finders)[5] == labels, text


def test_main_text_of_pages_with_left_out_end_tags():
    assert html_text.main_text("<article><p class=ad>Buy<p>One<ul><li class=share>Tweet<li>Two</ul><table><tr><td class=promo>Now<td>Three<tr><td>Four</table></article>") == "One\n\nTwo\n\nThree\n\nFour"
    assert html_text.main_text("<template><article>No</article></template><article>Yes<p><a href=1>" + "linked words " * 8 + "</a></article>").startswith("Yes\n\nlinked")


def test_main_text_without_article_elements():
    long = "It is the story of the town and of the people that live in it, as it was told to us by them. " * 3
    field, foot = "<p>Your name <input> is needed for the list of the readers</p>", "<p>\N{COPYRIGHT SIGN} 2024 by the town</p>"
    assert html_text.main_text(f"<form><p>{long}</p>{foot}</form>") == long.strip()
    assert html_text.main_text(f"<p>{long}</p><form>{field * 5}</form><p>\N{COPYRIGHT SIGN} {long}</p>{foot}") == f"{long.strip()}\n\n\N{COPYRIGHT SIGN} {long.strip()}"
    # stop words: a list of names is no text, a short line between two paragraphs belongs to them
    names = "Anna Berg, Carl Dahl, Eva Falk, Gerd Holm, Ida Jung, Karl Lind, Mia Nord, Otto Palm, Rita Sand, Tom Ulm, " * 3
    assert html_text.main_text(f"<p>{long}</p><p>So it was.</p><p>{long}</p><div>{names}</div><div>{names}</div>") == f"{long.strip()}\n\nSo it was.\n\n{long.strip()}"


def test_main_text_takes_time_in_proportion():
    for part in ("<p>x", "<b>x", "<div>x", "</i>x", "<a href=1>x"):
        import time
        took = []
        for n in (10_000, 40_000):
            start = time.perf_counter()
            html_text.main_text("<article>" + part * n)
            took.append(time.perf_counter() - start)
        assert took[1] < 12 * took[0] + 0.5, part


def test_extracted_pages(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "<article>A</article>", "x"), (3, "<article>A</article>", "x"), (4, "<article>" + "word " * 200_000 + "</article>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    assert [(r["page_id"], len(r["text"])) for r in html_text.extract_main_text(pages).orderBy("page_id").collect()] == [(1, 0), (2, 0), (3, 1), (3, 1), (4, 999_999)]
    assert html_text.extract_main_text(pages.where("false")).count() == 0


def test_accounts_streets_birthdays_and_introduced_names(spark):
    # all of it is made up
    long = "a1" * 200
    texts = ["Dr. Anna Jones called 555-123-4567 and 0171 555 7713.", "My name is John Smith. Smith lives at 12 Oak Street, or Lindenstraße 7.", "Pay to DE89 3704 0044 0532 0130 00 now",
             "She was born on 1984-03-12 in Hull", f"password={long} {'ab12' * 30}", "Kind regards,\nPaul Weber",
             "In 1984 it cost 12 dollars; see 10.5 and page 0300. The Main Street was long. Version 2024-03-12."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    got = [rows[k]["text"] for k in range(len(texts))]
    for word in ("Anna", "Jones", "555-123", "555 7713", "John", "Smith", "Oak", "Linden", "3704", "1984-03-12 in", "a1a1", "ab12ab12", "Paul", "Weber"):
        assert not any(word in t for t in got), word
    assert got[6] == texts[6] and [len(got[k]) for k in (2, 3, 4)] == [len(texts[k]) for k in (2, 3, 4)]
    assert " Street, or " in got[1] and "straße " in got[1] and got[2].startswith("Pay to DE") and got[5].startswith("Kind regards,\n")
    assert got[1].split()[4].strip(".") == got[1].split()[5]
    assert surrogates.replace_personal_data(docs.where("false"), "key").count() == 0
