"""From raw documents to token ids: five stages, each over all that the one before has kept.

A stage takes ``(spark, docs, data_dir)``.  All but the last return rows with the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftlens.llm import contamination, language, mixing, near_duplicates, token_files
from liftlens.llm.queries import END_OF_TEXT, tokenizer_file
from liftlens.llm.storage import written
from liftlens.session import run_dir
from liftlens.sources.tables import table_path


def with_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language, such as empty ones and those without letters.

    Languages are learned from the documents that name theirs; if none does, only the latter two kinds go.
    """
    return language.identified(docs, language.train(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints over three-word shingles differ by up to two bits."""
    return near_duplicates.without_near_duplicates(docs, shingle_words=3, max_bits=2)


def without_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return contamination.without_contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mixed_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents so that sources reach their target weights; small sources repeat up to three times."""
    return mixing.mixed(docs)


def as_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token-id files and return their rows: ``doc_id``, ``start``, ``n_tokens`` and ``tokens``."""
    path = run_dir(spark, "token-ids")
    token_files.write_token_ids(docs, path, tokenizer_file(), END_OF_TEXT)
    return token_files.read_token_ids(spark, path)


STAGES = [
    ("language", with_language),
    ("near duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_texts),
    ("mixing", mixed_by_weight),
    ("token ids", as_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each writes its result for the next."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
