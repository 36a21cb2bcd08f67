import os

from pyspark.sql import functions as F

from liftlens.llm import language

ENGLISH, GERMAN = "the ship left the harbour with the tide", "das Schiff verließ den Hafen mit der Flut"


def test_unseen_documents_get_their_language(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    unseen = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = language.train(docs.where(~unseen))
    found = language.predict(docs.where(unseen), model, ("doc_id", "lang")).where("lang IS NOT NULL AND lang_pred <> 'und'")
    right, total = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert total > 100 and right / total > 0.95


def test_odd_texts(spark, documents, odd_texts):
    model = language.train(documents([(1, ENGLISH, "en", "a"), (2, GERMAN, "de", "a"), (3, None, "fr", "a"), (4, "x", None, "a")]))
    assert model.languages == ["de", "en"]
    docs = documents([*odd_texts, GERMAN + " ÜBER", ENGLISH])
    rows = {r["doc_id"]: r for r in language.predict(docs, model).collect()}
    assert len(rows) == len(odd_texts) + 2
    assert [rows[i]["lang_pred"] for i in range(4)] == ["und"] * 4 and rows[0]["score"] == 0
    assert rows[4]["lang_pred"] == rows[5]["lang_pred"] and rows[4]["score"] == rows[5]["score"]
    assert [rows[len(odd_texts) + i]["lang_pred"] for i in range(2)] == ["de", "en"]
    assert all(0 <= r["score"] <= 1 for r in rows.values())
    assert language.predict(docs.limit(0), model).count() == 0


def test_nothing_to_learn_from(documents):
    model = language.train(documents([(1, "some text", None, "a")]))
    assert [r["lang_pred"] for r in language.predict(documents(["some text"]), model).collect()] == ["und"]


def test_only_unidentified_documents_go(spark, documents):
    model = language.train(documents([(1, ENGLISH, "en", "a"), (2, GERMAN, "de", "a")]))
    docs = documents([ENGLISH, "123", None, GERMAN]).withColumn("lang_pred", F.lit(7)).withColumn("score", F.lit("x"))
    left = language.identified(docs, model)
    assert left.schema == docs.schema
    assert sorted(r["doc_id"] for r in left.collect()) == [0, 3]
