import math
import os
import tracemalloc
from collections import Counter

from pyspark.sql import functions as F

from liftlens.llm import entropy_lm


def tokens(text):
    return [*entropy_lm.words_of((text or "").encode()), b"\n"]


def test_counts_match_and_unseen_texts_are_likelier_than_by_frequency(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    unseen = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    docs = docs.withColumn("unseen", unseen)
    texts = docs.select("doc_id", "text", "unseen").collect()
    seen = Counter(t for r in texts if not r["unseen"] for t in tokens(r["text"]))
    total, distinct = seen.total(), len(seen)
    rows = {r["doc_id"]: r for r in entropy_lm.learned_scores(docs, ~F.col("unseen")).collect()}
    model = base = 0.0
    for r in texts:
        own, found = tokens(r["text"]), rows[r["doc_id"]]
        assert (found["n_tokens"], found["train_tokens"]) == (len(own), total)
        assert found["n_known"] == sum(t in seen for t in own)
        expected = sum(math.log10((seen[t] + 1) / (total + distinct + 1)) for t in own)
        assert abs(found["base_score"] - expected) < 1e-6 * len(own)
        if r["unseen"]:
            model, base = model + found["score"], base + found["base_score"]
    assert model > 0.985 * base  # both are negative


def test_small_word_table_changes_nothing_but_the_place_of_counts(documents):
    # words that are more frequent than ends of texts push the end token out of a table this small
    docs = documents(["a a a b b b c", "a b b d d d d e e e e f", None])
    counts = entropy_lm.word_counts(docs).cache()
    results = []
    for size in (100, 3):
        v = entropy_lm.vocabulary(counts, size)
        assert len(v.codes) <= size + 1
        rows = entropy_lm.score(docs, counts, v, entropy_lm.Weights.initial(v)).collect()
        assert all(r["n_known"] == r["n_tokens"] for r in rows)
        results.append({r["doc_id"]: (r["n_known"], round(r["base_score"], 9)) for r in rows})
    assert results[0] == results[1]


def test_probabilities_of_the_next_token_sum_to_one(spark, documents):
    docs = documents(["the tide takes the ship", "the ship waits for the tide", "a harbour"] * 5)
    counts = entropy_lm.word_counts(docs).cache()
    v = entropy_lm.vocabulary(counts)
    weights = entropy_lm.train(docs, v)
    everything = [r["word"] for r in counts.collect()]
    # the same context before every word of the vocabulary
    rows = documents([(i, f"the {w.decode()}", "en", "a") for i, w in enumerate(everything) if w != b"\n"] + [(99, "the", "en", "a"), (98, "the zzz", "en", "a")])
    probabilities = {}
    for r in rows.collect():
        stream = entropy_lm.Stream([entropy_lm.words_of(r["text"].encode())], v)
        logs = entropy_lm._predict(weights, stream.features(1, 2), stream.place[1:2])[0]
        probabilities[r["text"]] = math.exp(logs.sum())
    assert abs(sum(probabilities.values()) - 1) < 1e-3


def test_rare_words_and_word_pairs_are_learned(documents):
    # 1,500 words that each follow one other word, and two words that only the pair before them tells apart
    pairs = [f"key{i} value{i}" for i in range(1500)] * 8
    told = ["a x yes", "a y no", "b x no", "b y yes"] * 500
    docs = documents(pairs + told).coalesce(1)
    counts = entropy_lm.word_counts(docs).cache()
    v = entropy_lm.vocabulary(counts)
    weights = entropy_lm.train(docs, v)
    asked = [(f"key{i} value{i}", f"key{i} value{i - 1}") for i in range(1, 1500, 50)] + [("a x yes", "a x no"), ("b x no", "b x yes")]
    found = {r["doc_id"]: r["score"] for r in entropy_lm.score(documents([t for pair in asked for t in pair]), counts, v, weights).collect()}
    assert all(found[2 * i] > found[2 * i + 1] + 0.3 for i in range(len(asked)))


def test_table_and_weights_grow_with_the_text(spark):
    counts = spark.range(400_000).selectExpr("cast(cast(id AS string) AS binary) AS word", "2500L AS n")
    large, small = entropy_lm.vocabulary(counts), entropy_lm.vocabulary(counts.where("id < 10"))
    assert len(large.codes) == 400_000
    assert len(entropy_lm.Weights.initial(large).values) > 5 * len(entropy_lm.Weights.initial(small).values)


def test_weights_sent_stay_in_proportion_to_the_text():
    for tokens in (10 ** 8, 10 ** 9, 10 ** 11):
        rows = int(entropy_lm.ROWS_PER_ROOT * math.sqrt(tokens))
        assert 12 <= entropy_lm.learning_tasks(tokens // 2, rows, 12) <= max(12, tokens / 16 / rows)


def test_large_word_table_takes_little_memory_outside_the_tasks(spark):
    counts = spark.range(300_000).selectExpr("cast(concat('word', id) AS binary) AS word", "id + 1 AS n")
    tracemalloc.start()
    v = entropy_lm.vocabulary(counts)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most < 20_000_000
    assert (v.codes[b"word299999"], v.codes[b"word0"], int(v.counts[1])) == (1, 300_000, 300_000)


def test_odd_texts_and_nothing_to_learn_from(documents, odd_texts):
    docs = documents(odd_texts)
    rows = {r["doc_id"]: r for r in entropy_lm.learned_scores(docs, F.lit(True)).collect()}
    assert [rows[i]["n_tokens"] for i in range(6)] == [1, 1, 1, 5, 2, 2]
    assert all(math.isfinite(r["score"]) and r["score"] <= 0 for r in rows.values())
    rows = entropy_lm.learned_scores(docs, F.lit(False)).collect()
    assert len(rows) == len(odd_texts) and {r["n_known"] for r in rows} == {r["train_tokens"] for r in rows} == {0}
    assert entropy_lm.learned_scores(docs.limit(0), F.lit(True)).count() == 0
