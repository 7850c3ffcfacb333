"""Main text, benchmark passages and the learned classifiers, on made-up rows and by held-out accuracy."""

from __future__ import annotations

import math
import random
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adtally.llm import languages, quality, secrets, toxicity
from adtally.llm.benchmark_overlap import benchmark_passages
from adtally.llm.frames import held_out, read
from adtally.llm.main_text import extract_main_text, main_text
from conftest import data_dir

PROSE = "The river rose in the night, and by morning the lower fields, the road and the mill were under water. "
COMMON = "the of and to in a is that it was for on with as by at from this be are".split()


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.1")


def test_article_without_page_furniture():
    page = f"""<!DOCTYPE html><html><head><title>t</title><style>p {{}}</style></head><body>
      <header><h2>Site name</h2></header><nav><ul><li><a href=/>Home</a></ul></nav>
      <div class="cookie-notice">We use cookies, and more cookies, for your own good and ours, of course.</div>
      <div id=page><div class="sidebar"><p>{PROSE * 3}</p></div><div class="post"><h1>Flood &amp; fire</h1>
      <p>{PROSE}<br>Second&nbsp;line<p>Short one.<div class=ad><p>{PROSE}</div><ul><li>One<li>Two</ul><p>{PROSE}</p></div>
      <section id="comments"><p>{PROSE * 4}</p></section></div>
      <script>if (a < b) document.write("<p>{PROSE}</p>")</script><footer>&copy; us</footer></body></html>"""
    prose = PROSE.strip()
    assert main_text(page) == "\n".join(["Flood & fire", f"{prose} Second line", "Short one.", "One", "Two", prose])


@pytest.mark.parametrize("wrapper", [
    '<div style="overflow:hidden">', '<div class="overflow-hidden">', '<div class="content has-sidebar">', "<form>", '<div class="widget">',
])
def test_wrappers_keep_their_article(wrapper):
    end = f"</{wrapper[1:].split()[0].strip('>')}>"
    side = f'<div hidden><p>{PROSE}</div><div class="sidebar"><p>{PROSE}</div>'
    for article in (f"<p>{PROSE}<p>{PROSE}<p>{PROSE}", f"<article><p>{PROSE}<p>{PROSE}<p>{PROSE}</article>"):
        assert main_text(f"<body>{wrapper}{article}{end}{side}</body>") == "\n".join([PROSE.strip()] * 3)


def test_long_comments_stay_out():
    comments = f'<section id="comments"><article class="comment"><p>{PROSE * 9}</article></section>'
    assert main_text(f"<body><div><p>{PROSE}<p>{PROSE}</div>{comments}</body>") == "\n".join([PROSE.strip()] * 2)


def test_long_footer_of_a_short_article_stays_out():
    assert main_text(f"<body><article><p>{PROSE}</article><footer>{PROSE * 3}<p>{PROSE * 3}</footer></body>") == PROSE.strip()


def test_captions_belong_to_the_article():
    page = f"<body><article><p>{PROSE}<figure><img src=a><figcaption>The mill, at noon.</figcaption></figure><p>{PROSE}</article></body>"
    assert main_text(page) == f"{PROSE.strip()}\nThe mill, at noon.\n{PROSE.strip()}"


def test_headings_and_short_sections_beside_the_article_stay():
    body = f"<p>{PROSE}<p>{PROSE}<p>{PROSE}"
    menu = "<div><a href=a>One of the other pages here</a> <a href=b>And another one of them</a></div>"
    page = f"<body><h1>Flood</h1><div><h2>At night</h2><div>{body}</div><div><h2>Later</h2><p>The water fell again by noon.</div>{menu}</div></body>"
    prose = [PROSE.strip()] * 3
    assert main_text(page).split("\n") == ["Flood", "At night", *prose, "Later", "The water fell again by noon."]
    assert main_text(f"<main><h1>Flood</h1><article>{body}</article></main>").split("\n") == ["Flood", *prose]
    assert main_text(f"<h1>Site</h1><article>{body}</article>").split("\n") == prose


def test_deep_pages_and_open_markup():
    menu = "<nav><a href=/>Home</a></nav>"
    deep = "<div>" * 3000 + f"{menu}<p>{PROSE}<p>Short one." + "</div>" * 3000
    assert main_text(f"<body>{deep}</body>") == f"{PROSE.strip()}\nShort one."
    start = time.perf_counter()
    for opened in ("<!", "<script ", "<a ", "<div>", "<b>", "</p><b>"):
        main_text(f"<p>{PROSE}</p>" + opened * (1_000_000 // len(opened)))
    assert time.perf_counter() - start < 60  # about ten; looking ahead from each tag would take hours


def test_odd_pages(spark):
    odd = {None: "", "": "", "<div></div>": "", "plain text": "plain text", "<p>a<p>b</div>": "a\nb", "<b>" * 3000 + "deep": "deep",
           "<p>1 < 2 &lt; 3</p>": "1 < 2 < 3", "<!-- open": ""}
    rows = spark.createDataFrame([(k, None, html, "clash") for k, html in enumerate(odd)], "page_id bigint, url string, html string, text string")
    got = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(rows).collect()}
    assert got == {k: (text, len(text)) for k, text in enumerate(odd.values())}
    assert extract_main_text(rows.limit(0)).count() == 0


def test_passages_are_found_whole_cased_and_slightly_changed(spark):
    items = {k: " ".join(f"item{k}word{j}" for j in range(60)) for k in range(3)} | {3: "too short"}
    filler = " ".join(f"filler{j}" for j in range(200))
    changed = items[2].replace("item2word30", "other")
    docs = [(1, f"{filler} {items[0]} {filler}"), (2, items[1].upper().replace(" ", ", ")), (3, f"{filler}\n{changed}"), (4, filler),
            (5, " ".join(items[0].split()[:30])), (6, None), (7, ""), (8, "too short"), (None, items[0]), (1, f"{filler} {items[0]} {filler}")]
    got = benchmark_passages(spark.createDataFrame(docs, "doc_id bigint, text string"),
                             spark.createDataFrame(list(items.items()), "item_id bigint, text string")).collect()
    assert {(r.doc_id, r.item_id, r.start) for r in got} == {(1, 0, 200), (2, 1, 0), (3, 2, 200), (None, 0, 0), (8, 3, 0)}
    assert len(got) == 5 and all(0.8 <= r.similarity <= 1 for r in got)


def test_passages_with_another_ending_are_all_found(spark):
    items = [(k, " ".join(f"w{(k * 7919 + j * j * 31 + j) % 5003}" for j in range(50))) for k in range(400)]
    docs = [(k, " ".join(text.split()[:46] + [f"end{k}x{j}" for j in range(4)])) for k, text in items]
    got = benchmark_passages(spark.createDataFrame(docs, "doc_id bigint, text string"),
                             spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(k, k) for k, _ in items}


def test_passages_equal_a_search_of_all_windows(spark):
    rng = random.Random(8)
    word = lambda: rng.choice(COMMON) if rng.random() < 0.5 else f"w{rng.randrange(3000)}"
    items = [(k, " ".join(word() for _ in range(rng.randrange(5, 90)))) for k in range(150)]
    items += [(150, items[0][1]), (None, "no id but seven words in it"), (151, None), (152, "")]

    def edited(text):
        words = text.split()
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(words))
            words[at : at + rng.randrange(2)] = [word()] * rng.randrange(2)
        return " ".join(words)

    filler = lambda: " ".join(word() for _ in range(rng.randrange(60)))
    docs = [(k, f"{filler()} {edited(rng.choice(items[:152])[1])} {filler()}") for k in range(300)]
    got = benchmark_passages(spark.createDataFrame([(*doc, "clash") for doc in docs], "doc_id bigint, text string, item string"),
                             spark.createDataFrame(items, "item_id bigint, text string"))
    got = {(r.doc_id, r.item_id): r.similarity for r in got.collect()}

    def shingles(words):
        return {tuple(words[at : at + 5]) for at in range(max(1, len(words) - 4))}

    sets = {(k, text): shingles(text.split()) for k, text in items if text}
    held = Counter(x for own in sets.values() for x in own)
    weight = lambda own: sum(math.log1p(len(sets) / held[x]) if held[x] else math.log1p(len(sets)) for x in own)
    want = {}
    for doc_id, text in docs:
        words = text.split()
        for (k, item), own in sets.items():
            if own & shingles(words):
                size = len(item.split())
                windows = (shingles(words[max(at, 0) : at + size]) for at in range(1 - size, len(words)))
                best = max(weight(own & x) / weight(own | x) for x in windows)
                if best >= 0.8 - 1e-9:
                    want[doc_id, k] = best
    assert len(want) > 150 and len(got.keys() & want.keys()) >= 0.97 * len(want)
    assert all(key in want and value <= want[key] + 1e-9 for key, value in got.items())
    assert benchmark_passages(spark.createDataFrame(docs[:0], "doc_id bigint, text string"),
                              spark.createDataFrame(items[:1], "item_id bigint, text string")).count() == 0


def test_language_of_held_out_documents(spark, folder):
    docs = read(spark, folder, "documents")
    model = languages.learn(docs)
    found = languages.predict_languages(docs.where(held_out()), model).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    texts = {r.lang: r.text for r in docs.where("length(text) > 1500").dropDuplicates(["lang"]).collect()}
    mixed = model.shares(texts["en"][:1500] + " " + texts["de"][:1500])
    assert set(mixed) == {"en", "de"} and 0.3 < mixed["en"] < 0.7
    assert [model.predict(text) for text in (None, "", "12 % 7", "½ ²")] == [("und", 0.0)] * 4


def test_toxicity_of_held_out_documents(spark, folder):
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    lexicon = toxicity.learn(docs, labels)
    scored = toxicity.toxicity(docs.where(held_out()), lexicon).join(labels, "doc_id")
    right = {r.toxic: r.right for r in scored.groupBy("toxic").agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int")).alias("right")).collect()}
    assert right[0] > 0.99 and right[1] > 0.9  # some documents labelled toxic hold no toxic word
    matcher, entry = lexicon.automaton(), next(word for word in lexicon.weights if "o" in word and word.isascii())
    hidden = entry.replace("o", "0").replace("e", "е")
    assert lexicon.strength(matcher, f"such a {hidden} thing") == lexicon.strength(matcher, f"such a {entry} thing") > 0
    lexicon.exceptions.add(f"{entry} thing")
    assert lexicon.strength(lexicon.automaton(), f"such a {entry} thing") == 0 == lexicon.strength(matcher, None)


def test_rare_and_short_toxic_words_are_learned(spark):
    # Made-up words stand in for insults: each in 1 % of the toxic documents, one of them of three letters.
    insults = ["zug"] + [f"{a}{b}orgel" for a in "bdfgklmnprst" for b in "aeiou"] + [f"{a}ikkel" for a in "bdfgklmnprst"]
    draw = random.Random(7)
    plain = ["w" + "".join(draw.choices("abcdefgh", k=5)) for _ in range(500)]
    rows = [(k, " ".join(draw.choices(plain, k=20) + [insults[k // 2 % len(insults)]] * (k % 2)), k % 2) for k in range(5000)]
    made = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    lexicon = toxicity.learn(made.select("doc_id", "text"), made.select("doc_id", "toxic"))
    tests = spark.createDataFrame([(k, f"you {word} there") for k, word in enumerate(insults)] + [(99, "you zugspitze there")], "doc_id bigint, text string")
    assert {r.doc_id for r in toxicity.toxicity(tests, lexicon).where("predicted = 1").collect()} == set(range(len(insults)))


def test_disguised_words_fold_to_plain_ones():
    # A made-up word in full-width and accented letters, with look-alikes and with invisible characters.
    for disguised in ("ｚｏｒｇｅｌ", "zórgèl", "Z0RG3L", "zоrgеl", "zor\u200bg\u00adel", "𝐳𝐨𝐫𝐠𝐞𝐥"):
        assert toxicity.fold(f"a {disguised}!") == " a zorgel "
    assert toxicity.fold("한국어 텍스트") == " 한국어 텍스트 "


def test_no_toxic_word_is_left_out_of_a_large_lexicon(spark):
    # 2,600 made-up insults, each in 30 of 2,000 toxic documents.
    insults = [f"{a}{b}{c}{d}rgel" for a in "bdfgklmnprstz" for b in "aeiou" for c in "bdfgklmnpr" for d in "aeio"]
    draw = random.Random(5)
    chosen = [draw.sample(range(2000), 30) for _ in insults]
    held = [[word for word, docs in zip(insults, chosen) if k in docs] for k in range(2000)]
    rows = [(2 * k + 1, " ".join(words), 1) for k, words in enumerate(held)]
    rows += [(2 * k, " ".join(draw.choices(COMMON, k=12)) + f" plain{k}", 0) for k in range(2000)]
    made = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    matcher = toxicity.learn(made.select("doc_id", "text"), made.select("doc_id", "toxic"))
    automaton = matcher.automaton()
    assert all(matcher.strength(automaton, word) > 0 for word in insults)


def test_quality_of_held_out_documents(spark, folder):
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = quality.learn(docs, labels)
    scored = quality.quality(docs, model).where(held_out()).join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(None, None, None, None, None), (1, "", "s", "en", 0)], docs.select("doc_id", "text", "source", "lang", "n_chars").schema)
    assert quality.quality(odd, model).where("score between 0 and 1").count() == 2


def test_repetition_counts_wherever_it_stands():
    at = quality.TEXT_FEATURES.index("distinct")
    varied = " ".join(f"word{k}" for k in range(200))
    assert quality.text_features(varied)[at] == quality.text_features(f"{varied} {varied}")[at] == 1
    assert quality.text_features(varied + " buy it now" * 1000)[at] < 0.1


def test_learning_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b c", "en", "s", 5)], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert toxicity.toxicity(docs, toxicity.learn(docs, labels)).first().predicted == 0
    assert quality.quality(docs, quality.learn(docs, labels)).first().score == 0.5
    assert languages.predict_languages(docs, languages.learn(docs.limit(0))).first().lang_pred == "und"


def test_secrets_are_told_from_look_alikes(spark):
    # Made-up credentials and look-alikes for the test.
    code = F.sha2(F.col("id").cast("string"), 256)
    made = spark.range(600).select(
        "id", (F.col("id") % 2).cast("int").alias("secret"),
        F.when(F.col("id") % 2 == 1, F.concat(F.lit("then password="), F.substring(code, 1, 24), F.lit(" was set")))
        .otherwise(F.concat(F.lit("see commit "), F.substring(code, 1, 40), F.lit(" there"))).alias("text"), F.lit("x").alias("path"))
    model = secrets.learn(made.where("id < 400"), ["password", "commit"])
    later = made.where("id >= 400").select(F.col("id").alias("doc_id"), "text", F.lit(None).cast("string").alias("source"), "secret")
    found = secrets.find_secrets(later.unionByName(later.limit(1).withColumn("text", F.lit(None).cast("string"))), model, ["password"])
    assert {r.doc_id for r in found.collect()} == set(range(401, 600, 2))


def test_quality_views_teach_each_other_on_all_documents(spark):
    # Made-up pages: only the last unlabelled ones come from "late", and their texts are plainly bad.
    rows = [(k, PROSE * 5 if k % 2 else "BUY!!! $$$ NOW " * 30, f"site{k % 2}", "en", 500, "clash") for k in range(400)]
    rows += [(k, "BUY!!! $$$ NOW " * 30, "late", "en", 500, "clash") for k in range(400, 460)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string, n_chars int, quality string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(200)], "doc_id bigint, quality int")
    scores = {r.doc_id: r for r in quality.quality(docs, quality.learn(docs, labels)).collect()}
    assert scores[459].page_score < 0.3 and scores[459].predicted == 0 and scores[399].predicted == 1


def test_forest_on_labelled_findings_held_out(spark, folder):
    from adtally.llm.jobs import labelled_findings

    findings = labelled_findings(spark, folder).withColumn("aside", F.pmod(F.xxhash64("text", "finding"), F.lit(4)) == 0)
    dictionary = secrets.common_words(read(spark, folder, "documents"))
    model = secrets.learn(findings.where("not aside"), dictionary)
    aside = findings.where("aside").select(F.col("finding_id").alias("doc_id"), "text", F.col("path").alias("source"), "finding", "secret")
    scores = secrets.find_secrets(aside, model, dictionary, least=0.0)
    judged = aside.join(scores, "doc_id").where("candidate = finding")
    right = judged.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("secret")).cast("int"))).first()[0]
    assert judged.count() > 0.8 * aside.count() and right > 0.8, (judged.count(), aside.count(), right)


def test_every_secret_of_a_word_and_every_assigned_value_is_a_candidate(spark):
    # Made-up credentials and look-alikes for the test.
    code, token = "9fceb02d0ae598e95dc970b74767f19372d61af8", "abcd1234efgh5678ijkl"
    texts = {
        f'{{"commit":"{code}","token":"{token}"}}': {(code, 'commit":"'), (token, '"token":"')},
        f"https://a.example/x?commit={code}&token={token} end": {(code, "commit="), (token, "token=")},
        f"{code},{token}": {(code, ""), (token, "")},
        "then password=S3cr3t!pass was": {("S3cr3t!pass", "then password=")},
        "pwd=hunter2hunter": {("hunter2hunter", "pwd=")},
        'password = "two words" ok': {("two words", 'password = "')},
        f'note: "{token} is it"': {(f"{token} is it", 'note: "'), (token, 'note: "')},
        r'{\"token\":\"abc!1\",\"n\":\"x\"}': {("abc!1", r'"token\":\"'), ("x", r'"n\":\"')},
    }
    rows = spark.createDataFrame([(k, text, "s") for k, text in enumerate(texts)], "doc_id int, text string, source string")
    found = {k: set() for k in range(len(texts))}
    for row in secrets.candidates(rows, ["doc_id"]).collect():
        found[row.doc_id].add((row.candidate, row.before.strip()))
    for k, (text, wanted) in enumerate(texts.items()):
        assert {value for value, _ in wanted} <= {value for value, _ in found[k]}, (text, found[k])
        for value, before in wanted:
            assert any(v == value and b.endswith(before) for v, b in found[k]), (text, found[k])
