"""Toxicity scores for texts whose insults may be disguised.

Disguised spellings ("1d1ot", "i d i o t", "idiooot") are read as a noisy channel:
each written character is one of a few intended letters, or nothing, and a separator
may also end a word.  The readings of a span form a lattice, and Viterbi decoding
picks the likeliest one under a character language model.  The restored text is then scored by naive Bayes over
words and word beginnings that mark toxic texts.

Both models are learned from all labelled texts.  Every text is scored whole.
A NULL or empty text gets the score of a text without evidence.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlens.llm.storage import written
from liftlens.operators.joins import broadcast_if_small

# A marker has so many uses, is more frequent in toxic texts by so many standard errors, and alone makes
# a text so much likelier toxic than not (log-odds).
MIN_USES, MIN_Z, MIN_RATIO = 10, 6.0, 1.4
PREFIXES = (4, 5, 6)
CONTEXT = 4  # letters that the character model looks back

# Letters that a sign may stand for.
LEET = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b",
        "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e"}
_SEPARATORS = " .*_-"
_SIGN_COST, _DROP_COST, _REPEAT_COST = 1.0, 0.7, 0.3

_LETTERS = re.compile(r"[^\W\d_]+")
_SPACED = re.compile(r"(?<![^\W_])[^\W_](?:[ .*_-]{1,2}[^\W_]){3,}(?![^\W_])")
_SIGNED = re.compile(r"[0134578@$!|+€](?=[^\W\d_])|(?<=[^\W\d_])[0134578@$€]")
_REPEATED = re.compile(r"([^\W\d_])\1\1")


@dataclass
class ToxicityModel:
    """Log-odds of a toxic text before any evidence, those that markers add, and the character model."""

    prior: float
    markers: dict[str, float]
    ngrams: dict[str, int]


class Decoder:
    """Restores disguised words under a character language model with counts of n-grams up to CONTEXT + 1."""

    def __init__(self, ngrams: dict[str, int]):
        self.ngrams = ngrams
        self.letters = sum(n for g, n in ngrams.items() if len(g) == 1) or 1
        self.decode = lru_cache(100_000)(self._decode)

    def log_p(self, context: str, letter: str) -> float:
        """Log probability of a letter, from the longest context that has been seen before it."""
        penalty = 0.0
        while context:
            n = self.ngrams.get(context + letter)
            if n:
                return math.log(n / self.ngrams[context]) + penalty
            context, penalty = context[1:], penalty - 1.0
        return math.log((self.ngrams.get(letter, 0) + 0.1) / self.letters) + penalty

    def _decode(self, span: str) -> str:
        # best reading for each context that later letters can still see
        best = {" ": (0.0, "")}
        before = ""
        for c in span:
            if c.isalpha():
                moves = [(c, 0.0)] + ([("", _REPEAT_COST)] if c == before else [])
            else:
                moves = [(x, _SIGN_COST) for x in LEET.get(c, "")] + [("", _DROP_COST)]
                if c in _SEPARATORS:
                    moves.append((" ", _DROP_COST))
            after: dict[str, tuple[float, str]] = {}
            for context, (score, text) in best.items():
                for letter, cost in moves:
                    if letter == context == " ":  # no word has begun
                        continue
                    s = score - cost + (self.log_p(context, letter) if letter else 0.0)
                    key = " " if letter == " " else (context + letter)[-CONTEXT:]
                    if key not in after or s > after[key][0]:
                        after[key] = (s, text + letter)
            best, before = after, c
        return max((s + self.log_p(k, " "), t) for k, (s, t) in best.items())[1]

    def restore(self, text: str) -> str:
        """``text`` in lower case, with disguised words replaced by their likeliest reading."""
        text = _SPACED.sub(lambda m: self.decode(m[0]), text.lower())
        if _SIGNED.search(text) or _REPEATED.search(text):
            return " ".join(self.decode(w) if _SIGNED.search(w) or _REPEATED.search(w) else w for w in text.split())
        return text


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``text`` of ``docs`` and ``toxic`` (0 or 1) of ``labels``, matched by ``doc_id``.

    A document labelled more than once is toxic if one label says so, and NULL ids or labels are left
    out.  Without labels every text scores one half.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    words = (docs.select("doc_id", "text").where("text IS NOT NULL").join(broadcast_if_small(known), "doc_id")
             .select("toxic", F.split(F.lower("text"), r"[^\p{L}]+").alias("words")))
    counts = [F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")]
    seen = written(words.select("toxic", F.explode("words").alias("word")).where("word <> ''").groupBy("word").agg(*counts),
                   "toxicity-words")
    classes = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    prior = math.log((classes.get(1, 0) + 1) / (classes.get(0, 0) + 1))
    toxic, clean = seen.agg(F.sum("t"), F.sum("c")).first()
    if not toxic or not clean:
        return ToxicityModel(prior, {}, {})
    share = toxic / (toxic + clean)
    both = F.col("t") + F.col("c")
    z = (F.col("t") - both * share) / F.sqrt(both * share * (1 - share))
    odds = F.log((F.col("t") + 0.5) / (F.col("c") + 0.5)) - math.log(toxic / clean)
    stands_out = (both >= MIN_USES) & (z > MIN_Z) & (odds > MIN_RATIO - prior)
    forms = [F.concat(F.lit(" "), "word", F.lit(" ")),
             *[F.concat(F.lit(" "), F.substring("word", 1, n)) for n in sorted(PREFIXES, reverse=True)]]
    # A marker stands out in all texts, and also if its uses count once for each pair of neighbours, so that copies of
    # one text weigh as much as one.  Neighbours are only looked at for words that pass the first test.
    with_forms = seen.select("word", "t", "c", F.explode(F.array_distinct(F.array(*forms))).alias("form"))
    likely = written(with_forms.groupBy("form").agg(F.sum("t").alias("t"), F.sum("c").alias("c")).where(stands_out).select("form"),
                     "toxicity-markers")
    suspects = written(with_forms.join(broadcast_if_small(likely), "form", "left_semi").select("word").distinct(), "toxicity-words")
    used = F.transform("words", lambda w, i: F.struct(
        w.alias("word"), F.xxhash64(F.get("words", i - 1), F.get("words", i + 1)).alias("near")))
    left = written(words.select("toxic", F.explode(used).alias("u")).select("toxic", "u.*").join(broadcast_if_small(suspects), "word")
                   .groupBy("word", "near").agg(F.max("toxic").alias("toxic")).groupBy("word").agg(*counts), "toxicity-words")
    # Whole words first, then ever shorter beginnings of the words that no marker covers yet: one insult
    # does not make every word suspect that begins like it.
    markers: dict[str, float] = {}
    for form in forms:
        left = left.withColumn("form", form)
        found = written(left.join(broadcast_if_small(likely), "form", "left_semi").groupBy("form").agg(
            F.sum("t").alias("t"), F.sum("c").alias("c")).where(stands_out).select("form", odds.alias("odds")), "toxicity-markers")
        markers |= {r["form"]: r["odds"] for r in found.collect()}
        left = left.join(broadcast_if_small(found.select("form")), "form", "left_anti")
    # The character model counts the n-grams of words that are used more than once.
    sizes = F.explode(F.sequence(F.lit(1), F.lit(CONTEXT + 1))).alias("size")
    grams = (seen.where(both >= 3).select(F.concat(F.lit(" "), "word", F.lit(" ")).alias("form"), both.alias("n"), sizes)
             .where("size <= length(form)")
             .select("n", F.expr("explode(transform(sequence(1, length(form) - size + 1), "
                                 "i -> substring(form, i, size)))").alias("gram"))
             .groupBy("gram").agg(F.sum("n").alias("n")).where("n >= 5").collect())
    return ToxicityModel(prior, markers, {r["gram"]: r["n"] for r in grams})


class Scorer:
    """Scores single texts; made once in each task from the broadcast model."""

    def __init__(self, model: ToxicityModel):
        self.prior = model.prior
        self.decoder = Decoder(model.ngrams)
        self.found = ahocorasick.Automaton()
        for form, odds in model.markers.items():
            self.found.add_word(form, (len(form), odds))
        self.found.make_automaton()

    def evidence(self, text: str | None) -> float:
        """Log-odds that the text is toxic; a word counts by its strongest marker."""
        if not text or not len(self.found):
            return self.prior
        plain = f" {' '.join(_LETTERS.findall(self.decoder.restore(text)))} "
        words: dict[int, float] = defaultdict(float)
        for end, (size, odds) in self.found.iter(plain):
            words[end - size] = max(words[end - size], odds)
        return self.prior + sum(words.values())


def score(docs: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` of ``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def batch_of(batches):
        scorer = Scorer(shared.value)
        for batch in batches:
            scores = [1 / (1 + math.exp(-max(-700.0, scorer.evidence(t.as_py())))) for t in batch.column(len(keep))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(scores, pa.float64()), pa.array([int(s >= 0.5) for s in scores], pa.int32())],
                [*keep, "score", "predicted"])

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(*keep, "text").mapInArrow(batch_of, f"{schema}, score double, predicted int")
