"""Classifiers by their accuracy on documents that they did not learn from."""

import os

from pyspark.sql import functions as F

from logdelta.llm import language, quality, queries
from logdelta.tables import read_table

ROOT = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
ODD = [None, "", " ", "1 2 3", "é", "x" * 100_000, "\n\n"]


def _odd(spark):
    return spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(ODD)], "doc_id long, text string, score double")


def test_quality_of_held_out_documents(spark):
    labels = read_table(spark, ROOT, "labels").where("quality is not null")
    scored = queries.quality_scores(spark, ROOT).where("held_out").join(labels, "doc_id")
    right = scored.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("share"))
    assert all(r.share > 0.9 for r in right.collect())


def test_quality_of_odd_texts_and_without_labels(spark):
    texts = read_table(spark, ROOT, "documents").join(read_table(spark, ROOT, "labels"), "doc_id").withColumn("pick", F.col("doc_id"))
    for rows in (texts, texts.where("quality = 1"), texts.limit(0)):
        scores = [r[0] for r in _odd(spark).select(quality.train(spark, rows).score(F.col("text"))).collect()]
        assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)


def test_language_of_held_out_documents(spark):
    known = read_table(spark, ROOT, "documents").select("doc_id", "lang")
    found = queries.document_languages(spark, ROOT).where("held_out and lang_pred <> 'und'").join(known, "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_odd_texts(spark):
    texts = read_table(spark, ROOT, "documents").withColumn("pick", F.col("doc_id"))
    model = language.train(spark, texts, per_language=50)
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(spark, _odd(spark), model).collect()}
    assert all((got[i] == ("und", 0.0)) == (not t or not any(map(str.isalpha, t))) for i, t in enumerate(ODD))
    nothing = language.train(spark, texts.limit(0))
    assert {r.lang_pred for r in language.identify(spark, _odd(spark), nothing).collect()} == {"und"}


def test_code_lengths_are_those_of_a_plain_context_tree(spark):
    from collections import Counter
    from math import log2

    rows = spark.createDataFrame([("a", "abracadabra abba", 1), ("b", "banana bandana", 2)], "lang string, text string, pick int")
    model = language.train(spark, rows)

    def bits(training, text):
        data = f"   {training} "
        seen = Counter(data[i - n : i + 1] for i in range(3, len(data)) for n in range(4))
        total, text = 0.0, f"   {text} "
        for i in range(3, len(text)):
            for n in (3, 2, 1, 0):
                after = {s: c for s, c in seen.items() if len(s) == n + 1 and s[:-1] == text[i - n : i]}
                whole = sum(after.values()) + len(after)
                if text[i - n : i + 1] in after:
                    total += log2(whole / after[text[i - n : i + 1]])
                    break
                total += log2(whole / len(after)) if after else 0
            else:
                total += 8
        return total

    for text in ("abba", "banana", "cab drab", "xyz"):
        want = [bits("abracadabra abba", text), bits("banana bandana", text)]
        assert abs(model.code_lengths(text) - want).max() < 1e-4


def test_languages_of_several_scripts(spark):
    """Languages that share a script but not their letters' order, each too rare to matter in the whole sample."""
    known = {
        "ru": "мы пошли в лес и нашли там старый дом, который стоял у реки много лет",
        "bg": "ние отидохме в гората и намерихме там стара къща, която стоеше край реката",
        "el": "πήγαμε στο δάσος και βρήκαμε εκεί ένα παλιό σπίτι που στεκόταν δίπλα στο ποτάμι",
        "he": "הלכנו ליער ומצאנו שם בית ישן שעמד ליד הנהר שנים רבות",
        "ar": "ذهبنا إلى الغابة ووجدنا هناك بيتا قديما يقف بجانب النهر منذ سنوات",
        "fa": "ما به جنگل رفتیم و آنجا خانه‌ای قدیمی پیدا کردیم که کنار رودخانه بود",
        "th": "เราไปที่ป่าและพบบ้านเก่าหลังหนึ่งที่ตั้งอยู่ริมแม่น้ำมาหลายปี",
        "hi": "हम जंगल गए और वहाँ हमें नदी के किनारे एक पुराना घर मिला",
        "zh": "我们去了森林，在那里发现了一座多年来一直矗立在河边的老房子",
        "ja": "私たちは森へ行き、川のそばに長年立っている古い家を見つけました",
    }
    english = "we went into the forest and found an old house there that had stood by the river for years"
    rows = [("en", f"{english} {i}", i) for i in range(300)] + [(lang, text, i) for i, (lang, text) in enumerate(known.items())]
    model = language.train(spark, spark.createDataFrame(rows, "lang string, text string, pick int"))
    asked = {"ru": "старый лес у дома", "bg": "старата къща край гората", "el": "το παλιό δάσος", "he": "הבית ליד היער", "ar": "البيت القديم في الغابة",
             "fa": "خانه قدیمی کنار جنگل", "th": "บ้านริมป่า", "hi": "नदी के पास जंगल", "zh": "河边的森林", "ja": "川のそばの森", "en": "the house by the forest"}
    assert {lang: model.predict(text)[0] for lang, text in asked.items()} == {lang: lang for lang in asked}
