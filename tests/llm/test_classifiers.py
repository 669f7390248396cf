"""Held-out accuracy of the trained operators, and rules that can be read by hand."""

import math
import re

import pytest
from pyspark.sql import functions as F

from crawlcat.llm import language, main_text, quality


def test_quality_on_held_out_documents(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    found = quality.document_quality(spark, sf01).where("held_out").join(labels, "doc_id").toPandas()
    assert len(found) > 50 and found.score.between(0, 1).all()
    assert (found.predicted == found.quality).mean() > 0.95


def test_statistics_of_odd_texts(spark):
    texts = [None, "", " \n\t ", "\n\na b\r\na\x0bB\n", "É! 1]2[3 ^-\\ \u00a0ß", "Да! 漢字 😀😀\t😀", "NO! NO!\nNO! NO!", "word", "word"]
    rows = [(i if i < 7 else None, text) for i, text in enumerate(texts)]
    found = quality.statistics(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id").collect()
    expected = []
    for key, text in rows:
        text = text or ""
        words = [w for w in re.split(r"[ \t\n\x0b\f\r]+", text) if w]
        lines = [x for x in text.split("\n") if x]
        shares = [
            sum(c in chars for c in text) / max(len(text), 1)
            for chars in (quality._CAPITALS, "0123456789", "#$%&*+/<=>@\\^_`{|}~", ".,;:?!", "!", " \n\t")
        ]
        per = [(len(set(words)), words), (len(text), words), (len(set(lines)), lines), (len(words), lines)]
        expected.append((key, math.log1p(len(text)), *shares, *[n / len(of) if of else 0.0 for n, of in per]))
    order = lambda row: (row[0] is None, row[0] or 0)
    for row, wanted in zip(sorted(found, key=order), sorted(expected, key=order), strict=True):
        assert row[0] == wanted[0] and row[1:] == pytest.approx(wanted[1:], rel=1e-12)


def test_texts_are_cut_into_words_and_lines_once(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    plan = quality.statistics(docs, "doc_id")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 2 and "translate(coalesce(" not in plan


def test_tree_paths_become_rules():
    printed = """DecisionTreeClassificationModel: depth=2
  If (feature 0 <= 0.5)
   If (feature 1 <= 2.0E-4)
    Predict: 0.0
   Else (feature 1 > 2.0E-4)
    Predict: 1.0
  Else (feature 0 > 0.5)
   Predict: 1.0
"""
    low, high = ("a", False, 0.5), ("a", True, 0.5)
    expected = [(low,), (low, ("b", False, 0.0002)), (low, ("b", True, 0.0002)), (high,)]
    assert quality.tree_rules(printed, ["a", "b"]) == expected


def test_languages_and_rejection(spark, sf01):
    found = language.document_languages(spark, sf01)
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    right = found.join(docs, "doc_id").agg(F.avg((F.col("language") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.98
    strange = [(10**6, "漢字仮名交じり文の例です " * 20, "en", "src1", 1), (10**6 + 1, "12 34 !!", "en", "src1", 1)]
    kept = language.keep_known_languages(docs.union(spark.createDataFrame(strange, docs.schema)))
    assert kept.where("doc_id >= 1000000").count() == 0 and kept.count() > 0.99 * docs.count()


def test_rare_languages_are_learned(spark):
    rows = [(i, f"the house of the dog {i}", "en") for i in range(3000)]
    rows += [(None, f"talon koira {i}", "fi") for i in range(3)] + [(7, "hunden i huset", "sv")] * 50
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language.fit_trigrams(docs, "lang", sample=20)[0] == ["en", "fi", "sv", "und"]


def test_nothing_is_rejected_without_marks(spark):
    rows = [(1, "the house of the dog", None, "a"), (2, "der hund im haus", None, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert language.keep_known_languages(docs).count() == 2
    assert language.keep_known_languages(docs.withColumn("lang", F.lit("und"))).count() == 2


def test_rejected_rows_leave_others_of_their_id(spark):
    prose = "the cat of the house is in the garden and it was not on the roof "
    rows = [(None, prose * 3, "en", "a"), (None, "", "en", "a"), (None, None, None, None), (4, prose, "en", "a"), (4, "12", "en", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert sorted(r.text for r in language.keep_known_languages(docs).collect()) == [prose, prose * 3]


def test_pages_agree_with_their_declared_language(spark, sf01):
    found = language.page_languages(spark, sf01)
    assert found.where("declared = language").count() > 0.98 * found.count()


def test_article_without_its_surroundings():
    prose = "The fox is in the house of the dog and it was not on the roof for a day."
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header>
    <nav><ul><li><a href=/a>One</a></li></ul></nav><div class="cookie-notice">{prose}</div>
    <article><header><h1>A &amp; B</h1></header><p>{prose}<br><p>Yes.<script>x="<p>no</p>"</script></p>
    <div class=ad>{prose}</div><p>a  <b>b</b>c&nbsp;d</article>
    <section id="comments"><article><p>{prose}</p></article></section><footer>&copy; us</footer>"""
    assert main_text.main_text(page) == f"A & B\n{prose}\nYes.\na bc d"


def test_wrappers_of_the_article_are_kept():
    prose = "The fox is in the house of the dog and it was not on the roof for a day."
    other = f"<div class='comments-area'>{prose * 9}</div><div class='sidebar left'>{prose}</div>"
    for tag, attributes in (
        ("div", "class='layout has-sidebar'"),
        ("main", "class='no-comments'"),
        ("main", "class='widget'"),
        ("section", "id='related-work'"),
        ("div", "class='widget'"),
        ("form", "action='/'"),
    ):
        page = f"<{tag} {attributes}><p>{prose}</p><p>{prose}</p><div class=ad>{prose[:70]}</div></{tag}>"
        assert main_text.main_text(page + other.replace("sidebar left", "comment")) == f"{prose}\n{prose}", attributes
    page = f"<div class='widget'><article><p>{prose}{prose}</p></article></div><p>{prose}</p>" + other * 2
    assert main_text.main_text(page) == f"{prose}{prose}\n{prose}"


def test_short_blocks_follow_their_neighbours():
    prose = "The fox is in the house of the dog and it was not on the roof for a day."
    page = f"<div><p>{prose}</p><p>Yes.</p></div><div><a href=x>Home</a></div><div>Top</div>"
    assert main_text.main_text(page) == f"{prose}\nYes."
    assert main_text.main_text("<p>Hello") == "" and main_text.main_text(None) == ""


def test_articles_without_known_stop_words_or_article_tags():
    """Made-up pages whose article text is marked by hand."""
    polish = "Wczoraj wieczorem rada miasta przyjęła nowy budżet, który przewiduje wyższe wydatki. Burmistrz dziękował mieszkańcom."
    terse = "Stocks fell sharply Monday. Oil rose three percent, gold slipped. Traders blamed weak factory data, higher rates."
    greek = "Το δημοτικό συμβούλιο ενέκρινε χθες τον νέο προϋπολογισμό, που προβλέπει υψηλότερες δαπάνες για σχολεία."
    chinese = "市议会昨晚通过了新的预算，其中包括增加学校和道路的支出。市长感谢居民的耐心，并表示工程将于春季开始。委员会还讨论了新的公共汽车路线，以及老图书馆的修缮计划和明年的节日安排。"
    menu = "<ul>" + "".join(f"<li><a href=/{i}>Section {i} News And More</a>" for i in range(9)) + "</ul>"
    for text in (polish, terse, greek, chinese):
        assert main_text.main_text(f"<body>{menu}<div>{text}</div><div>{text}</div></body>") == f"{text}\n{text}"
    prose = "The fox is in the house of the dog and it was not on the roof for a day."
    page = f"<p title=it's>{prose}</p><p>{prose}</p><p title=isn't>{prose}</p><script data-a='>' b=it's>no</script>"
    assert main_text.main_text(page) == "\n".join([prose] * 3)
