"""Language identification and the quality classifier by held-out accuracy."""

import random

import pytest
from pyspark.sql import functions as F

from eventide.llm import language, quality
from eventide.llm.common import prepare, read_table


def test_languages_of_held_out_documents(spark, data_dir):
    prepare(spark)
    documents = read_table(spark, f"{data_dir}/sf0.01", "documents")
    held_out = F.col("doc_id") % 3 == 1
    model = language.fit_language_model(documents.where(~held_out))
    found = language.identify_language(documents.where(held_out), model)
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.96


def test_texts_without_language(spark):
    model = language.LanguageModel({"aa": b"alpha beta gamma ", "bb": b"uno dos tres "})
    rows = [(1, None), (2, ""), (3, "12 !!"), (4, "alpha beta"), (4, "alpha beta"), (5, "tres dos " * 30_000)]
    df = spark.createDataFrame(rows, "id int, text string").withColumn("score", F.lit("clash"))
    found = [(r.id, r.lang_pred) for r in language.identify_language(df, model).orderBy("id").collect()]
    assert found == [(1, "und"), (2, "und"), (3, "und"), (4, "aa"), (4, "aa"), (5, "bb")]
    nothing = language.fit_language_model(spark.createDataFrame([(None, "x"), ("a", None)], "text string, lang string"))
    assert nothing.predict("some text") == ("und", 0.0)


def test_languages_with_long_texts_only(spark):
    # Made-up words; the long text begins with a stretch that has no words.
    long = "12 " * 30_000 + "uno dos tres cuatro " * 5_000
    rows = [("alpha beta gamma delta", "aa"), (long, "bb"), ("34 !!", "bb")]
    model = language.fit_language_model(spark.createDataFrame(rows, "text string, lang string"))
    assert [model.predict(t)[0] for t in ("gamma alpha delta", "tres cuatro dos")] == ["aa", "bb"]


def test_quality_learns_symbols_and_repetition():
    # Made-up documents: good ones are plain words, bad ones carry symbols or repeat words.
    draw = random.Random(4)

    def document(good):
        words = ["".join(draw.choices("abcdeiorst", k=draw.randint(2, 8))) for _ in range(draw.randint(20, 80))]
        if not good and draw.random() < 0.5:
            return " ".join(w for w in words[:8] for _ in range(9))
        return " ".join(words if good else [w + "$$$" for w in words])

    labels = [int(draw.random() < 0.8) for _ in range(900)]
    texts = [document(y) for y in labels]
    scores = quality.train(texts[:600], labels[:600]).scorer()(texts[600:])
    assert sum((s >= 0.3) == y for s, y in zip(scores, labels[600:])) >= 294


def test_quality_of_odd_texts(spark):
    model = quality.train(["good words here", "bad$$$ bad$$$"] * 20, [1, 0] * 20)
    rows = [(1, None), (2, ""), (3, "x" * 100_000), (4, "good words"), (4, "good words")]
    df = spark.createDataFrame(rows, "id int, text string").withColumn("predicted", F.lit("clash"))
    found = quality.score_quality(df, model).orderBy("id").collect()
    assert len(found) == 5 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in found)
    assert found[0].score == found[1].score and found[3].score == found[4].score
    assert quality.train([], []).scorer()(["anything"])[0] == pytest.approx(0.5)


def test_quality_sample_joins_labels(spark):
    documents = spark.createDataFrame([(i, "fine text" if i % 2 else "junk### junk###") for i in range(60)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2 if i < 50 else None) for i in range(60)], "doc_id long, quality int")
    score = quality.fit_quality_model(documents, labels).scorer()
    good, bad = score(["fine text", "junk### junk###"])
    assert good > 0.5 > bad
