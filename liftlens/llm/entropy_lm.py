"""Text scores under a hashed maximum-entropy language model.

The next word is predicted through nested classes: a softmax over up to eight options picks a class, another one a
class within it, and so on down to the word.  The options' weights are added up for hashed features: the previous
word, the two previous words, and the word before the previous one (a skip).  Classes are joined from the rarest
words up (a Huffman tree of the word counts), so a frequent word is a few choices away and the work for a token
hardly grows with the number of words.  All words of the table have places of their own; the rest share one place, in
which a word is as likely as its count says, plus one.  The table and the weights grow with the square root of the
training tokens: they have to fit into the memory of each task.

Training goes through all documents.  In each round every task starts from the broadcast weights and makes
gradient steps over its share of the round's documents; Spark averages the tasks' weights, each by how much the
task has learned about it.  Words are counted over all training documents.  Words of the table are looked up in the
tasks, the others are matched with their counts by a join, in which no word is frequent.

A NULL text counts as empty: one token, its end.  With no training documents every count is zero.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlens.llm.storage import written
from liftlens.llm.words import slices, split

TABLE_WORDS, WORDS_PER_ROOT = 300_000, 40  # at least; for each unit of the square root of the training tokens
ROWS, ROWS_PER_ROOT = 1 << 18, 64  # rows of weights, one weight for each option
OPTIONS = 8
ROUNDS = 2
RATE = 0.2
_STEP = 2048  # tokens in one gradient step or one scoring step
_END = b"\n"  # no word contains white space
_START = 0
_BLOCK = 256  # rows that are averaged together
_TOKENS_PER_ROW = 8  # that a task learns from in a round, at least, for each row of weights that it sends


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all texts; each text has one end token."""

    def count(batches):
        texts = 0
        for batch in slices(batches, 0):
            found = split(batch.column(0)).values.value_counts()
            texts += len(batch)
            yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "n"])
        if texts:
            yield pa.RecordBatch.from_arrays([pa.array([_END], pa.binary()), pa.array([texts], pa.int64())], ["word", "n"])

    return docs.select(F.col("text").cast("binary")).mapInArrow(count, "word binary, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Frequent words by falling count; the code of the first is 1."""

    words: pa.Array
    counts: np.ndarray  # by code; 0 for code 0
    tokens: int  # all training tokens
    distinct: int
    least: int  # words with at least this count are in the table

    @cached_property
    def codes(self) -> dict[bytes, int]:
        """Made in the tasks that look words up: as Python objects, words take many times their size."""
        return {word: code for code, word in enumerate(self.words.to_pylist(), 1)}

    @property
    def others(self) -> int:
        """Training tokens whose words are not in the table."""
        return self.tokens - int(self.counts.sum())


def vocabulary(counts: DataFrame, size: int | None = None) -> Vocabulary:
    """The most frequent words, at most ``size``, and the end token; equal counts are in or out together."""
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    size = size or max(TABLE_WORDS, int(WORDS_PER_ROOT * math.sqrt(tokens)))
    top = counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).limit(size).toArrow()
    fits = int((np.cumsum(top["words"].to_numpy()) <= size).sum())
    least = top["n"][fits - 1].as_py() if fits else 1 << 62
    words = counts.where((F.col("n") >= least) | (F.col("word") == F.lit(_END))).toArrow().sort_by(
        [("n", "descending"), ("word", "ascending")]).combine_chunks()
    return Vocabulary(pa.concat_arrays(words["word"].chunks or [pa.array([], pa.binary())]),
                      np.concatenate([[0], words["n"].to_numpy().astype(np.int64)]), tokens, distinct, least)


@dataclass
class Classes:
    """Choices from the outermost class to each word; place 0 is that of all words outside the table."""

    first: np.ndarray  # of each word's choices
    size: np.ndarray
    choices: np.ndarray  # OPTIONS * class + option
    bias: np.ndarray  # log share of each option in its class, from the counts

    @staticmethod
    def of(v: Vocabulary) -> Classes:
        n = len(v.counts)
        inner = -(-(n - 1) // (OPTIONS - 1))
        weight = np.concatenate([v.counts, np.zeros(inner, np.int64)]).astype(float)
        weight[0] = v.others + 1
        words, weight = np.argsort(weight[:n], kind="stable").tolist(), weight.tolist()
        above, bias = np.zeros(n + inner, np.int32), np.full((inner, OPTIONS), -np.inf, np.float32)
        word, joined = 0, n
        members = 2 + (n - 2) % (OPTIONS - 1)  # of the first class, so that all others are full
        for own in range(n, n + inner):  # joins the lightest; classes come by rising weight
            inside = []
            for _ in range(members):
                if word < n and (joined == own or weight[words[word]] <= weight[joined]):
                    inside.append(words[word])
                    word += 1
                else:
                    inside.append(joined)
                    joined += 1
            above[inside] = OPTIONS * (own - n) + np.arange(members)
            shares = np.array([weight[i] for i in inside])
            weight[own] = float(shares.sum())
            bias[own - n, :members] = np.log(shares / weight[own])
            members = OPTIONS
        levels, at, own = [], np.arange(n, dtype=np.int32), np.arange(n, dtype=np.int32)
        while len(own := own[at < n + inner - 1]):
            at = at[at < n + inner - 1]
            levels.append((own, above[at]))
            at = above[at] // OPTIONS + n
        size = np.zeros(n, np.int64)
        for own, _ in levels:
            size[own] += 1
        first = np.cumsum(size) - size
        choices = np.zeros(size.sum(), np.int32)
        for up, (own, choice) in enumerate(levels):
            choices[first[own] + up] = choice
        return Classes(first, size, choices, bias)


@dataclass
class Weights:
    """Rows of weights for hashed features, and the sum of each row's squared gradients."""

    classes: Classes
    values: np.ndarray
    squares: np.ndarray

    @staticmethod
    def initial(v: Vocabulary) -> Weights:
        """No features yet: words are as likely as they are frequent."""
        rows = max(ROWS, int(ROWS_PER_ROOT * math.sqrt(v.tokens))) // _BLOCK * _BLOCK
        return Weights(Classes.of(v), np.zeros((rows, OPTIONS), np.float32), np.zeros(rows, np.float32))


class Stream:
    """Texts as one run of word codes, two start marks before each text and the end token after it.

    ``rare`` has each text's words that are not in the table.
    """

    def __init__(self, texts: pa.ListArray | list[list[bytes]], v: Vocabulary):
        texts = pa.array(texts, pa.list_(pa.binary()))
        get, ends = v.codes.get, texts.offsets.to_numpy()
        words = texts.values.dictionary_encode()
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        codes = np.array([get(w) or ~crc32(w) for w in different], np.int64)[words.indices.to_numpy()]
        self.codes = np.insert(codes, ends[1:], v.codes.get(_END, -1))
        self.sizes = np.diff(ends).astype(np.int64) + 1
        self.at = np.arange(len(self.codes)) + np.repeat(2 * np.arange(1, len(ends)), self.sizes)
        self.run = np.full(len(self.codes) + 2 * len(self.sizes), _START, np.int64)
        self.run[self.at] = self.codes
        unknown = codes < 0
        self.rare = pa.ListArray.from_arrays(
            pa.array(np.append(0, np.cumsum(unknown))[ends], pa.int32()), texts.values.filter(pa.array(unknown)))
        self.place = np.maximum(self.codes, 0)

    def features(self, a: int, b: int) -> list[np.ndarray]:
        """Hashed features of the tokens from ``a`` to ``b``."""
        one, two = self.run[self.at[a:b] - 1].astype(np.uint64), self.run[self.at[a:b] - 2].astype(np.uint64)
        return [_mixed(one, 1), _mixed(two, 2), _mixed(one * np.uint64(0x9E3779B97F4A7C15) + two, 3)]


def _mixed(x: np.ndarray, salt: int) -> np.ndarray:
    h = (x + np.uint64(salt << 40)) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _predict(w: Weights, features: list[np.ndarray], place: np.ndarray):
    """For every choice on the way to the tokens' words: its log probability, the probabilities of all options, the
    option taken and the rows of weights used; and each token's first choice."""
    size = w.classes.size[place]
    first = np.cumsum(size) - size
    choices = w.classes.choices[np.arange(size.sum()) + np.repeat(w.classes.first[place] - first, size)]
    own, option = choices // OPTIONS, choices % OPTIONS
    salt = own.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    total, used = np.take(w.classes.bias, own, axis=0).astype(np.float32), []
    for f in features:
        h = (np.repeat(f, size) ^ salt) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)
        used.append((h * np.uint64(len(w.values)) >> np.uint64(32)).astype(np.int64))
        total += np.take(w.values, used[-1], axis=0)
    np.minimum(total, 80, out=total)
    taken = total[np.arange(len(option)), option]
    odds = np.exp(total, out=total)
    everything = odds @ np.ones(OPTIONS, np.float32)
    odds /= everything[:, None]
    return taken - np.log(everything), odds, option, used, first


def _step(w: Weights, features: list[np.ndarray], place: np.ndarray, rate: float) -> None:
    """Move the weights of every choice towards the option taken, less the more their row has moved before."""
    _, odds, option, used, _ = _predict(w, features, place)
    gradient = np.negative(odds, out=odds)
    gradient[np.arange(len(option)), option] += 1
    square = np.einsum("ij,ij->i", gradient, gradient)
    pairs, columns = w.values.view(np.complex64).reshape(-1), np.arange(OPTIONS // 2)  # two weights are added at once
    for rows in used:
        np.add.at(w.squares, rows, square)
        move = gradient * (rate / np.sqrt(w.squares[rows] + np.float32(1e-6)))[:, None]
        np.add.at(pairs, (rows[:, None] * (OPTIONS // 2) + columns).ravel(), move.view(np.complex64).ravel())


def learning_tasks(tokens: int, rows: int, cores: int) -> int:
    """Tasks that share a round's tokens: as each sends all its weights, few enough to keep these well below the texts in size."""
    return max(cores, tokens // (_TOKENS_PER_ROW * rows))


def train(docs: DataFrame, v: Vocabulary, rounds: int = ROUNDS, rate: float = RATE) -> Weights:
    """Weights after ``rounds`` rounds, which together go once through all documents."""
    weights = Weights.initial(v)
    context = docs.sparkSession.sparkContext
    if not v.tokens:
        return weights
    fixed = context.broadcast((v, weights.classes))
    tasks = learning_tasks(v.tokens // rounds, len(weights.values), context.defaultParallelism)
    for number in range(rounds):
        shared = context.broadcast((weights.values, weights.squares))

        def descend(batches):
            (words, classes), (values, squares), seen = fixed.value, shared.value, False
            # arrays from a broadcast carry types of their own, and np.add.at is ten times slower if types are not one object
            w = Weights(classes, values.astype(np.float32), squares.astype(np.float32))
            for batch in slices(batches, 0):
                stream, seen = Stream(split(batch.column(0)), words), True
                for a in range(0, len(stream.codes), _STEP):
                    _step(w, stream.features(a, a + _STEP), stream.place[a: a + _STEP], rate)
            if seen:
                moved = (w.values - values).astype(np.float16).reshape(-1, _BLOCK * OPTIONS)
                learned = np.sqrt(w.squares - squares).astype(np.float16).reshape(-1, _BLOCK)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(moved))), *(pa.array([x.tobytes() for x in y], pa.binary()) for y in (moved, learned))],
                    ["block", "moved", "learned"])

        def average(batches):
            sums: dict[int, np.ndarray] = {}
            for batch in batches:
                for block, moved, learned in zip(*(c.to_pylist() for c in batch.columns)):
                    share = np.frombuffer(learned, np.float16).astype(np.float64)[:, None] ** 2
                    part = np.hstack([share * np.frombuffer(moved, np.float16).reshape(-1, OPTIONS), share * share, share])
                    sums[block] = sums[block] + part if block in sums else part
            means = [(x[:, :-1] / np.maximum(x[:, -1:], 1e-30)).astype(np.float32).tobytes() for x in sums.values()]
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array(means, pa.binary())], ["block", "means"])

        turn = docs.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == number).select(F.col("text").cast("binary")).coalesce(tasks)
        blocks = (turn.mapInArrow(descend, "block long, moved binary, learned binary").repartition("block")
                  .mapInArrow(average, "block long, means binary").toArrow())
        values, squares = weights.values.copy(), weights.squares.copy()
        for block, means in zip(blocks["block"].to_pylist(), blocks["means"]):
            at = slice(block * _BLOCK, (block + 1) * _BLOCK)
            means = np.frombuffer(means.as_buffer(), np.float32).reshape(-1, OPTIONS + 1)
            values[at] += means[:, :-1]
            squares[at] += means[:, -1]
        weights = Weights(weights.classes, values, squares)
        shared.destroy()  # each copy takes disk on every executor
    fixed.destroy()
    return weights


def score(docs: DataFrame, counts: DataFrame, v: Vocabulary, weights: Weights,
          keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of every row.

    ``n_known`` tokens occur in training.  ``base_score`` adds up log10((c + 1) / (N + V + 1)) over the tokens,
    where c is a token's count, N all training tokens and V the distinct ones.  ``score`` is the log10 probability
    of the text under the model.
    """
    context = docs.sparkSession.sparkContext
    words, shared = context.broadcast(v), context.broadcast(Weights(weights.classes, weights.values, weights.squares[:0]))
    log_other = math.log10(v.others + v.distinct - len(v.words) + 1)
    log_all = math.log10(v.tokens + v.distinct + 1)

    def batch_of(batches):
        vocabulary, w = words.value, shared.value
        logs = np.log10(vocabulary.counts + 1.0)
        for batch in slices(batches, len(keep)):
            stream = Stream(split(batch.column(len(keep))), vocabulary)
            p = np.zeros(len(stream.codes))
            for a in range(0, len(p), _STEP):
                chosen, *_, first = _predict(w, stream.features(a, a + _STEP), stream.place[a: a + _STEP])
                # a single place takes no choice
                p[a: a + _STEP] = np.add.reduceat(chosen, first, dtype=np.float64) / math.log(10) if len(chosen) else 0
            known = stream.codes > 0
            count_logs = np.where(known, logs[np.maximum(stream.codes, 0)], 0.0)
            p += np.where(known, 0.0, -log_other)
            starts = np.cumsum(stream.sizes) - stream.sizes
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(stream.sizes, pa.int64()),
                 pa.array(np.add.reduceat(known.astype(np.int64), starts)),
                 pa.array(np.add.reduceat(count_logs, starts) - stream.sizes * log_all),
                 pa.array(np.add.reduceat(p, starts)), stream.rare],
                [*keep, "n_tokens", "n_known", "base_score", "score", "rare"])

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    rows = written(docs.select(*keep, F.col("text").cast("binary").alias("text")).mapInArrow(
        batch_of, f"{schema}, n_tokens long, n_known long, base_score double, score double, rare array<binary>")
        .withColumn("row", F.monotonically_increasing_id()), "scored-documents")
    # the counts of words that are not in the table
    found = (rows.select("row", F.explode("rare").alias("word")).join(counts.where(F.col("n") < v.least), "word")
             .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("logs")))
    more, logs = F.coalesce("more", F.lit(0)), F.coalesce("logs", F.lit(0.0))
    return rows.drop("rare").join(found, "row", "left").select(
        *keep, "n_tokens", (F.col("n_known") + more).alias("n_known"), F.lit(v.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + logs).alias("base_score"), (F.col("score") + logs).alias("score"))


def learned_scores(docs: DataFrame, learns, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Learn from the rows of ``docs`` for which ``learns`` holds, and score all rows."""
    training = docs.where(learns)
    counts = written(word_counts(training), "word-counts")
    v = vocabulary(counts)
    return score(docs, counts, v, train(training, v), keep)
