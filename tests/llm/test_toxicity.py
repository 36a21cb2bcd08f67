import os

from pyspark.sql import functions as F

from liftlens.llm import toxicity


def test_unseen_toxic_documents_are_found(spark, sf01):
    docs, labels = (spark.read.parquet(os.path.join(os.path.dirname(sf01), "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    unseen = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    model = toxicity.train(docs, labels.where(~unseen))
    rows = toxicity.score(docs.where(unseen), model).join(labels, "doc_id").select("toxic", "predicted").collect()
    toxic = [r["predicted"] for r in rows if r["toxic"] == 1]
    clean = [r["predicted"] for r in rows if r["toxic"] == 0]
    assert len(toxic) > 20 and sum(toxic) / len(toxic) > 0.9
    assert sum(clean) / len(clean) < 0.03


def ngrams_of(words):
    ngrams = {}
    for word in words:
        form = f" {word} "
        for size in range(1, toxicity.CONTEXT + 2):
            for i in range(len(form) - size + 1):
                ngrams[form[i: i + size]] = ngrams.get(form[i: i + size], 0) + 1
    return ngrams


def test_disguised_words_are_restored():
    # the insults are made up for the test
    ngrams = ngrams_of(["blorpface", "hello", "harbour", "little"] * 20)
    decoder = toxicity.Decoder(ngrams)
    for written in ["bl0rpf4ce", "b l o r p f a c e", "bloooorpface", "B.L.0.R.P.F.A.C.E", "bl0rpfaaace"]:
        assert decoder.restore(f"you {written} there").split() == ["you", "blorpface", "there"], written
    assert decoder.restore("Hello little harbour") == "hello little harbour"
    scorer = toxicity.Scorer(toxicity.ToxicityModel(-2.0, {" blorpface ": 5.0}, ngrams))
    assert scorer.evidence("you bl0rpf4ce") == 3.0 and scorer.evidence("hello") == scorer.evidence(None) == -2.0


def test_spaced_words_keep_their_boundaries():
    # the insults are made up for the test
    ngrams = ngrams_of(["blorpface", "snurgle", "hello", "harbour", "little", "you", "are", "a"] * 20)
    scorer = toxicity.Scorer(toxicity.ToxicityModel(-2.0, {" blorpface ": 5.0, " snurgle ": 4.0}, ngrams))
    for written, meant, evidence in [("you are a b l o r p f a c e", "you are a blorpface", 3.0),
                                     ("b l o r p f a c e s n u r g l e", "blorpface snurgle", 7.0),
                                     ("hello s n u r g l e  b.l.0.r.p.f.a.c.e a", "hello snurgle blorpface a", 7.0)]:
        assert scorer.decoder.restore(written).split() == meant.split()
        assert scorer.evidence(written) == evidence


def test_all_labelled_documents_are_learned_from(spark):
    docs = spark.range(12_000).select(F.col("id").alias("doc_id"), F.lit("harbour").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    assert toxicity.train(docs, labels).ngrams["harbo"] == 12_000


def test_odd_texts_and_no_labels(spark, documents, odd_texts):
    docs = documents(odd_texts)
    labels = spark.createDataFrame([(None, 1), (1, None)], "doc_id long, toxic int")
    rows = toxicity.score(docs, toxicity.train(docs, labels)).collect()
    assert len(rows) == len(odd_texts) and {r["score"] for r in rows} == {0.5}
    assert toxicity.score(docs.limit(0), toxicity.ToxicityModel(0.0, {" a ": 1.0}, {})).count() == 0
