import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from liftlens.llm import token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_files_hold_the_ids_of_whole_texts(spark, sf01, documents, odd_texts, tmp_path):
    texts = [r["text"] for r in spark.read.parquet(os.path.join(sf01, "documents.parquet")).limit(300).collect()]
    texts += [*odd_texts, "<|endoftext|> <|startoftext|>x", "don't it's I'LL", "a\x1cb\x85c d　e", "é ﬁ ﾊﾞ"]
    token_files.write_token_ids(documents(texts).repartition(5), str(tmp_path / "ids"), TOKENIZER, end_id=2)
    rows = token_files.read_token_ids(spark, str(tmp_path / "ids"))
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    assert {r["doc_id"]: r["tokens"] for r in rows.collect()} == dict(enumerate(expected))
    sums = sorted(token_files.checksums(rows).collect())
    starts = np.cumsum([0] + [len(x) for x in expected])
    assert sums == [(i, starts[i], len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for i, x in enumerate(expected)]


def test_pages_can_be_read_in_parts(documents, tmp_path):
    token_files.write_token_ids(documents(["some words"] * 50), str(tmp_path / "ids"), TOKENIZER, end_id=2)
    file = next(tmp_path.glob("ids/part-*.parquet"))
    column = pq.ParquetFile(file).metadata.row_group(0).column(0)
    assert column.has_offset_index and column.has_column_index


def test_repeated_missing_ids_and_no_rows(spark, documents, tmp_path):
    docs = documents([(5, "b", "en", "a"), (5, "a", "en", "a"), (5, "a", "en", "a"), (None, "a", "en", "a")])
    token_files.write_token_ids(docs, str(tmp_path / "ids"), TOKENIZER, end_id=2)
    rows = token_files.read_token_ids(spark, str(tmp_path / "ids")).collect()
    assert sorted((r["start"], r["doc_id"]) for r in rows) == [(0, None), (2, 5), (4, 5), (6, 5)]
    token_files.write_token_ids(docs.limit(0), str(tmp_path / "none"), TOKENIZER, end_id=2)
    assert token_files.checksums(token_files.read_token_ids(spark, str(tmp_path / "none"))).count() == 0


def test_new_words_are_encoded_together_and_once(monkeypatch):
    with open(TOKENIZER, encoding="utf-8") as f:
        encoder = token_files.WordEncoder(f.read())
    learned = []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda words: (learned.append(sorted(words)), learn(words)))
    texts = pa.array([b"tide and tide", None, b"Tide, ship"], pa.binary())
    ids, bounds = encoder.encode(texts, 2)
    again, _ = encoder.encode(texts, 2)
    assert learned == [[b",", b"and", b"ship", b"tide"]]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = [tokenizer.encode(t, add_special_tokens=False).ids + [2] for t in ("tide and tide", "", "Tide, ship")]
    assert ids.tolist() == again.tolist() == sum(expected, [])
    assert bounds.tolist() == np.cumsum([0] + [len(x) for x in expected]).tolist()
