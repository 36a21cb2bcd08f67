import re

import pyarrow as pa

from liftlens.llm.words import SLICE_BYTES, slices, split


def test_words_of_a_column_are_those_of_each_text(odd_texts):
    texts = [None if t is None else t.encode() for t in odd_texts] + [b"\xff\x00 \x85B", b".", b"x", b" a.b ,C. D.E", b""]
    column = pa.array([b"skipped", *texts, b"skipped"], pa.binary()).slice(1, len(texts))
    assert split(column).to_pylist() == [(t or b"").lower().split() for t in texts]
    assert split(column, lower=False).to_pylist() == [(t or b"").split() for t in texts]
    parted = [re.sub(rb"(?<=[a-z])([.,;:!?])", rb" \1", (t or b"").lower()).split() for t in texts]
    assert split(column, punctuation=True).to_pylist() == parted
    assert split(column.slice(0, 0)).to_pylist() == []


def test_kept_words_stay_as_they_are_written():
    texts = pa.array([b"A <|End|>B <|end|>", b"C"], pa.binary())
    assert split(texts, keep=[b"<|end|>"]).to_pylist() == [[b"a", b"<|End|>b", b"<|end|>"], [b"c"]]


def test_slices_hold_every_row_once():
    texts = [b"x" * int(part * SLICE_BYTES) for part in (0, 0.6, 0.6, 3, 0, 0.1)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(6)), pa.array(texts, pa.binary())], ["id", "text"])
    found = [part.column(0).to_pylist() for part in slices([batch, batch.slice(0, 0)], 1)]
    assert found == [[0, 1], [2], [3], [4, 5]]
