"""Rules, personal data, quality, language, pages and mixing on small made-up rows."""

import random
import re
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from feedworks.llm import html_text, language, mixing, personal_data, quality_model, rules
from tests.conftest import data_dir


def test_measures_equal_their_definitions():
    rng = random.Random(1)
    texts = ["", " a\n a\na\na\n\n \n", "a b c a b c", "a a a a", "x\x1cy\x85 z"]
    texts += [" ".join(rng.choice(["a", "b", "é#", "c\n", "\t", "$"]) for _ in range(rng.randrange(60))) for _ in range(300)]
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        often = {w for w, n in Counter(windows).items() if n > 1}
        repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert rules.measure(text)[:5] == want


def test_ablations_count_what_one_rule_alone_rejects(spark):
    texts = ["one two", "### " * 60, " ".join(f"w{i}" for i in range(80)), None]
    rows = rules.ledger(spark.createDataFrame([(t, 1) for t in texts], "text string, failed int"))
    assert [r.kept for r in rows.select(rules.passes("v2").alias("kept")).collect()] == [False, False, True, False]
    found = {r.rule: (r.n_broken, r.n_only) for r in rules.ablations(rows, "v2").collect()}
    assert found["few_words"] == (2, 2) and found["repeated_words"] == (1, 0) and found["symbols"] == (1, 0)
    assert rules.ablations(rows.limit(0), "v2").count() == 0


def test_personal_data_of_odd_texts(spark):
    # Made-up addresses and the well-known test numbers of cards and accounts.
    texts = [None, "", "write a.b@c.example.org, now", "pay 4111 1111 1111 1111 or 4111 1111 1111 1112", "1.2.3.4 999.1.1.1",
             "😀 tel +44 20 7946 0958", "DE89 3704 0044 0532 0130 00 DE88 3704 0044 0532 0130 00", "call 555-123-4567", "see 555-123-4567",
             "a" * 100_000, "1 " * 30_000, "a@b" + ".c" * 30_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "i int, text string, spans string")
    got = {r.i: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert [got[i] for i in range(9)] == [
        [], [], [("email", 6, 23)], [("card", 4, 23)], [("ip", 0, 7)], [("phone", 6, 22)], [("iban", 0, 27)], [("local_phone", 5, 17)], []]
    assert got[9] == got[10] == [] and len(got[11]) == 1
    clean = {r.i: r.text for r in personal_data.redact(docs).collect()}
    assert clean[0] is None and clean[3] == "pay <CARD> or 4111 1111 1111 1112" and clean[5] == "😀 tel <PHONE>"
    assert personal_data.redact(docs.limit(0)).columns == docs.columns


def test_quality_of_held_out_documents(spark):
    folder = data_dir("sf0.01")
    scores = quality_model.quality_scores(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = scores.join(labels, "doc_id").where("held_out")
    assert held.where("predicted = quality").count() / held.count() > 0.95
    assert scores.where("score between 0 and 1").count() == spark.read.parquet(f"{folder}/documents.parquet").count()


def test_quality_without_examples_scores_one_half(spark):
    texts = spark.createDataFrame([(None, None), ("", 3), ("some words", None)], "text string, label int")
    assert {r.score for r in quality_model.score(texts, quality_model.train(texts)).collect()} == {0.5}


def test_language_by_text_markup_and_host(spark):
    english, german = "the house and the garden of this town", "das haus und der garten von dieser stadt"
    rows = [(i, (english, german)[i % 2], ("en", "DE ")[i % 2], f"h{i % 2}") for i in range(40)]
    rows += [(40, german, "en", "h1"), (41, "ok", None, "h1"), (42, "123 ###", "en", "h0"), (43, None, "de", None), (44, "", None, None)]
    docs = spark.createDataFrame(rows, "i int, text string, lang string, language string")
    found = language.identify(docs, language.fit(docs.where("i < 40")), declared=F.col("lang"), host=F.col("language"))
    got = {r.i: r for r in found.collect()}
    assert len(got) == len(rows)
    assert all(got[i].language == ("en", "de")[i % 2] and got[i].accepted for i in range(40))
    assert got[40].language == "de" and got[41].language == "de"  # text beats markup; the host decides a short text
    assert [got[i].language for i in (42, 43, 44)] == [None] * 3 and not any(got[i].accepted for i in (42, 43, 44))
    nothing = language.identify(docs.limit(0), language.fit(docs.limit(0)))
    assert nothing.count() == 0


def test_every_declared_language_is_told_apart(spark):
    # Made-up languages, each with its own words; the last are declared least and by region.
    rng = random.Random(5)
    words = [["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(12)] for _ in range(90)]
    names = ["l" + a + b for a in "abcdefghi" for b in "abcdefghij"]
    declared = lambda i, k: names[i] if i < 80 else (f"{names[i].upper()}-AA", f"{names[i]}_bb")[k % 2]
    rows = [(i, " ".join(rng.choices(words[i], k=20)), declared(i, k)) for i in range(90) for k in range(4 if i < 80 else 2)]
    docs = spark.createDataFrame(rows, "i int, text string, lang string")
    model = language.fit(docs)
    assert model.languages == names
    found = language.identify(docs, model, declared=F.col("lang")).collect()
    assert len(found) == len(rows) and all(r.language == names[r.i] and r.accepted for r in found)


def test_names_that_are_no_language_codes_declare_nothing(spark):
    # Made-up texts and names.
    real = [(i, ("the cat sat on the mat and then it left", "der Hund liegt auf dem Sofa und dann geht er")[i % 2] + f" {i}", ("en", "de")[i % 2]) for i in range(40)]
    junk = [(100 + i, f"the cat sat on mat {i}", f"junk{i}") for i in range(5000)]
    schema = "i int, text string, lang string"
    clean, mixed = (language.fit(spark.createDataFrame(rows, schema)) for rows in (real, real + junk))
    assert mixed.languages == clean.languages == ["de", "en"] and (mixed.table == clean.table).all()
    found = language.identify(spark.createDataFrame(real + junk, schema), mixed, declared=F.col("lang")).collect()
    assert all(r.language == ("en" if r.i >= 100 else r.lang) for r in found)


def test_page_evidence(spark):
    pages = spark.createDataFrame([("https://WWW.a.example.de:80/x", '<html class="x" lang="de-AT">')], "url string, html string")
    assert tuple(pages.select(*language.page_evidence().values()).first()) == ("de", "www.a.example.de", "de")
    tags = ['<html data-x="%s" lang=fr>' % ("a > b " * 200), "<html xml:lang='es' title='x lang=en' LANG = 'de'>", "<html><p lang='de'>", "<html " * 50_000]
    pages = spark.createDataFrame([(i, "", t) for i, t in enumerate(tags)], "i int, url string, html string")
    found = pages.select("i", language.page_evidence()["declared"].alias("declared")).collect()
    assert [r.declared for r in sorted(found)] == ["fr", "de", "", ""]


def test_languages_of_documents_and_pages(spark, tmp_path):
    english, german = "the house and the garden of this town", "das haus und der garten von dieser stadt"
    docs = [(i, (english, german)[i % 2], ("en", "de")[i % 2], "books") for i in range(40)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    page = "<html lang='{}'><body><article><p>{}</p></article></body></html>"
    pages = [(i, f"http://h{i}.example.de/", page.format("de", german)) for i in range(20)]
    pages += [(20, "http://new.example.de/", page.format("", "ok")), (21, "http://new.example.com/", page.format("en", "ok")), (22, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    rows = language.document_languages(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.language for r in rows if r.doc_id is not None} == {i: ("en", "de")[i % 2] for i in range(40)}
    got = {r.page_id: r.language for r in rows if r.page_id is not None}
    assert got == {**{i: "de" for i in range(21)}, 21: "en", 22: None}  # suffix and markup decide the short pages


PAGE = """<html><head><title>T</title></head><body><header>Site</header><nav><ul><li><a href="/">Menu</a></ul></nav>
<div class="cookie-notice">We use cookies</div><main><article class="post-{n}"><header><h1>News &amp; more</h1></header>
<p>First<br>line of  text.<p>Second with a <a href="x">link</a>.<script>var a = "</p>";</script><form>Sign up</form>
<section id="comments"><p>{talk}</p></section></article></main><aside>Side</aside><footer>Foot</footer></body></html>"""


def test_main_text_without_its_surroundings(spark):
    rows = [(i, "http://a.example/x", PAGE.format(n=i, talk="Long reader comment. " * 30)) for i in range(3)]
    rows += [(3, None, None), (4, "http://a.example/y", ""), (5, "odd", "plain <b>text</b> < 3"), (6, "http://a.example/z", "<div><p>Else</div>")]
    pages = spark.createDataFrame([(*r, "old") for r in rows], "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in html_text.extract(pages).collect()}
    want = "News & more\nFirst line of text.\nSecond with a link."
    assert got == {0: want, 1: want, 2: want, 3: "", 4: "", 5: "plain text < 3", 6: "Else"}
    assert html_text.extract(pages.limit(0)).count() == 0


def test_class_words_do_not_drop_the_article():
    text, other = "A sentence of the article. " * 9, "Something else. " * 3
    read = lambda html: html_text.main_text(html, None)
    for around in ('class="has-sidebar"', 'class="no-sidebar"', 'id="content-with-nav"', 'class="comments-open"'):
        for tag in ("article", "main", "div"):
            page = f'<body><div {around}><{tag}><p>{text}</p></{tag}><div class="sidebar">{other}</div></div></body>'
            assert read(page) == text.strip()
    card = f'<div class="related"><article><p>{other}</p></article></div>'
    talk = f'<div id="comments"><article class="comment"><p>{text * 5}</p></article></div>'
    assert read(f"<body><div><p>{text}</p>{card}{talk}</div></body>") == text.strip()


def test_parts_of_an_article_stay_whatever_one_word_of_their_class_says():
    text, other = "A sentence of the article. " * 9, "Something else. " * 3
    parts = ['<div class="social-history"><p>{}</p></div>', '<h2 id="related-work">{}</h2>', '<p id="menu">{}</p>', '<section class="adReview">{}</section>']
    gone = ['<div class="social-share">{}</div>', '<div class="ad-slot">{}</div>', '<div id="newsletterSignup">{}</div>', '<ul class="related-reading"><li><a href="x">{}</a></ul>']
    for part in parts + gone:
        page = f"<body><article><p>{text}</p>{part.format(other)}<p>{text}</p></article></body>"
        want = [text.strip(), *([other.strip()] if part in parts else []), text.strip()]
        assert html_text.main_text(page, None) == "\n".join(want), part


def test_titles_and_parts_beside_the_longest_one_stay(spark):
    layouts = [
        '<div class="wrap"><div class="line">Call us now</div><div class="post"><h1>{t}</h1><div class="body"><p>{x}</p></div></div></div>',
        "<header>Site</header><main><h1>{t}</h1><article><p>{x}</p></article></main><div>Imprint</div>",
        '<div class="post"><div class="head">{t}</div><div class="body">{x}</div></div><div class="end">Imprint</div>',
        '<h1>{t}</h1><div class="body">{x}</div>',
    ]
    want = {(k, i): (f"Title {i}", f"Sentence {i} of the article. " * 40) for k in range(4) for i in range(3)}
    rows = [(k, i, f"http://h{k}.example/{i}", f"<html><body>{layouts[k].format(t=t, x=x)}</body></html>") for (k, i), (t, x) in want.items()]
    pages = spark.createDataFrame(rows, "k int, i int, url string, html string")
    got = {(r.k, r.i): r.text for r in html_text.extract(pages).collect()}
    assert got == {key: f"{t}\n{x.strip()}" for key, (t, x) in want.items()}
    assert [html_text.main_text(r[3], None) for r in rows if r[0]] == [got[r[:2]] for r in rows if r[0]]


def test_mix_reaches_its_weights(spark):
    rows = [(i, "big" if i % 10 else ("small" if i % 20 else None), 100 + i % 7, "x") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n int, position string")
    mixed = mixing.mix(docs, F.col("source"), F.col("n"), repeats=3.0).toPandas()
    assert set(mixed.doc_id) == set(range(6000)) and not mixed.duplicated(["doc_id", "pass"]).any()
    share = mixed.groupby("source", dropna=False).n.sum() / mixed.n.sum()
    weight = mixed.groupby("source", dropna=False).source_weight.first()
    assert ((share / weight - 1).abs() < 0.01).all() and mixed["pass"].max() == 2
    half = mixing.mix(docs, F.col("source"), F.col("n"), entropy=0.9, budget=300_000).agg(F.sum("n")).first()[0]
    assert half == pytest.approx(300_000, rel=0.01)
    assert mixing.mix(docs.limit(0), F.col("source"), F.col("n"), repeats=2.0).count() == 0


def test_texts_without_spaces_count_by_their_tokens(spark, tmp_path):
    rows = [(i, "語の間に空白がない文" * 30, "ja") for i in range(20)] + [(i, "some words of a text " * 5, "en") for i in range(20, 40)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    weights = {r.source: r.source_weight for r in mixing.source_mix(spark, str(tmp_path)).select("source", "source_weight").distinct().collect()}
    assert weights["ja"] > weights["en"]


def test_blocks_of_a_pass_follow_each_other_without_gaps(spark):
    blocks = spark.range(3000).selectExpr("if(id % 3 = 0, null, 'a') source", "cast(id % 2 as int) pass", "cast(id as int) block", "id % 7 + 1 size")
    starts = {(r["source"], r["pass"], r.block): r.before for r in mixing.block_starts(blocks, 1).collect()}
    for (source, turn), rows in groupby(sorted(blocks.collect(), key=lambda r: (str(r.source), r["pass"], starts[r.source, r["pass"], r.block])), key=lambda r: (r.source, r["pass"])):
        at = 0
        for r in rows:
            assert starts[source, turn, r.block] == at
            at += r["size"]
