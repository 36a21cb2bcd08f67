"""The operators applied to the tables of a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

Where a model is learned, a fixed part of the documents, picked by a checksum of their ids, is held out
from learning and marked in the result, so that the quality on unseen texts can be read from it.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlens.llm import (contamination, entropy_lm, language, mixing, near_duplicates, nearest, packing,
                          repeated_lines, token_files, toxicity, vector_codes)
from liftlens.operators.joins import broadcast_if_small
from liftlens.session import run_dir
from liftlens.sources.tables import table_path

END_OF_TEXT = 2
# What closes each document in packed sequences of so many tokens
END_OF_PIECE, SEQUENCE_TOKENS = 1, 4096


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer definition in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _fold(folds: int) -> Column:
    """Fold of a document; a missing id counts as empty text."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(folds))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, from a model that has not seen one quarter of them."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text", "lang", (_fold(4) == 2).alias("held_out"))
    return language.predict(docs, language.train(docs.where("NOT held_out")), ("doc_id", "held_out"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates.groups(_read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from labels of four fifths of them."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text", (_fold(5) == 0).alias("held_out"))
    labels = _read(spark, data_dir, "labels").where(_fold(5) != 0)
    return toxicity.score(docs, toxicity.train(docs, labels), ("doc_id", "held_out"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    found = contamination.contamination(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))
    ids = F.array_join(F.sort_array(F.transform("item_ids", lambda x: x.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the lines that ten or more documents share."""
    docs = _read(spark, data_dir, "documents")
    left = repeated_lines.deduplicated(docs, repeated_lines.keep_bitmaps(docs))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents and return the position and checksum of each, from the files."""
    path = run_dir(spark, "token-ids")
    token_files.write_token_ids(_read(spark, data_dir, "documents"), path, tokenizer_file(), END_OF_TEXT)
    return token_files.checksums(token_files.read_token_ids(spark, path))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes."""
    mix = mixing.mix(_read(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target",
                      (F.col("size") * F.size("finish_times")).alias("taken"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest.nearest(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model that has not seen one seventh of them."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text", (_fold(7) == 2).alias("held_out"))
    return entropy_lm.learned_scores(docs, ~F.col("held_out"), ("doc_id", "held_out"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens: the place and checksum of every piece."""
    docs = _read(spark, data_dir, "documents")
    pieces = packing.pieces(docs, tokenizer_file(), END_OF_PIECE, SEQUENCE_TOKENS)
    return packing.packed(pieces, SEQUENCE_TOKENS).select(
        "doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight four-bit codes for every vector, its error and that of all vectors with its label."""
    codes, books = vector_codes.compressed(_read(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    errors = codes.select(
        "vec_id", "label", F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"),
        F.aggregate("distances", F.lit(0).cast("long"), lambda a, b: a + b).alias("error"))
    by_label = broadcast_if_small(errors.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    return errors.join(by_label, errors["label"].eqNullSafe(by_label["of"])).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
