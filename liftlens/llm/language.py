"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language inside the tasks and sums them by
(language, bucket); the result is a matrix of log-probabilities whose size
depends on the number of languages only.  It is broadcast, and texts are scored
in batches by adding up the matrix rows of their n-grams.

Texts are read whole.  A NULL text, or one without a letter, has language
``und`` and score 0.  Rows are independent: repeated rows get equal results.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlens.llm.chargrams import hashed, letters_of, slices

UNDETERMINED = "und"
ORDERS = (1, 2, 3)
BITS = 16  # 65,536 buckets
MAX_DOCS_PER_LANGUAGE = 10_000


@dataclass
class LanguageModel:
    """Languages, their log prior, and log P(bucket | language) as (buckets, languages)."""

    languages: list[str]
    prior: np.ndarray
    table: np.ndarray


def train(labelled: DataFrame, max_docs_per_language: int = MAX_DOCS_PER_LANGUAGE,
          smoothing: float = 0.5) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang``; rows with a NULL in either are left out.

    Of each language about ``max_docs_per_language`` texts are learned from, picked by a hash of the
    text, so reruns agree.  With no labelled rows the model knows no language and answers ``und``.
    """
    rows = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    totals = {r["lang"]: r["n"] for r in labelled.where("text IS NOT NULL AND lang IS NOT NULL")
              .groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((1 << BITS, 0)))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, max_docs_per_language / totals[k]))])
    picked = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    number = {k: i for i, k in enumerate(languages)}

    def count(batches):
        sums = np.zeros((len(languages), 1 << BITS), np.int64)
        for batch in batches:
            texts, langs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for a, b in slices(texts):
                chars, starts, _ = letters_of(texts[a:b])
                which = np.repeat([number[x] for x in langs[a:b]], np.diff(np.append(starts, len(chars))))
                for n in ORDERS:
                    at = (which << BITS) + hashed(chars, n, BITS)
                    sums += np.bincount(at, minlength=sums.size).reshape(sums.shape)
        lang, bucket = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(bucket), pa.array(sums[lang, bucket])],
                                         ["lang", "bucket", "n"])

    counts = (picked.mapInArrow(count, "lang long, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    table = np.full((1 << BITS, len(languages)), smoothing)
    table[counts["bucket"], counts["lang"]] += counts["n"]
    docs = np.array([totals[k] for k in languages], float)
    return LanguageModel(languages, np.log(docs / docs.sum()), np.log(table / table.sum(axis=0)))


def classify(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], list[float]]:
    """Language of each text and the model's probability of it."""
    langs, scores = [], []
    for a, b in slices(texts):
        chars, starts, letters = letters_of(texts[a:b])
        total = np.tile(model.prior, (b - a, 1))
        for n in ORDERS if model.languages else ():
            total += np.add.reduceat(model.table[hashed(chars, n, BITS)], starts, axis=0)
        for row, n in zip(total, letters):
            best = int(row.argmax()) if n and model.languages else -1
            langs.append(model.languages[best] if best >= 0 else UNDETERMINED)
            scores.append(float(1 / np.exp(row - row[best]).sum()) if best >= 0 else 0.0)
    return langs, scores


def predict(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` of ``docs`` with ``lang_pred`` and ``score``, the model's probability of that language."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def batch_of(batches):
        for batch in batches:
            langs, scores = classify(shared.value, batch.column(len(keep)).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                [*keep, "lang_pred", "score"])

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(*keep, "text").mapInArrow(batch_of, f"{schema}, lang_pred string, score double")


def identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language the model can tell, all columns as they are.

    A model that knows no language judges none: then all texts with a letter stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text = docs.columns.index("text")

    def known(batches):
        for batch in batches:
            texts = batch.column(text).to_pylist()
            if shared.value.languages:
                told = [x != UNDETERMINED for x in classify(shared.value, texts)[0]]
            else:
                told = [bool(n) for a, b in slices(texts) for n in letters_of(texts[a:b])[2]]
            yield batch.filter(pa.array(told, pa.bool_()))

    return docs.mapInArrow(known, docs.schema)
