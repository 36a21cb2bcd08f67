"""Spark's Python workers import the library too, from wherever the tests are started."""

import os
import random

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Makes a table of documents from texts, or from (doc_id, text, lang, source) rows."""

    def make(rows):
        full = [r if isinstance(r, tuple) else (i, r, "en", "web") for i, r in enumerate(rows)]
        return spark.createDataFrame([(*r, len(r[1] or "")) for r in full], DOCUMENT)

    return make


@pytest.fixture
def odd_texts():
    """Texts that trip careless code: missing, empty, blank, without letters, beyond ASCII, repeated and very long."""
    words = random.Random(3).choices(["tide", "harbour", "Çelik", "naïve", "東京", "x1", "the"], k=60_000)
    return [None, "", " \t\r\n\x0b\f", "12 34 -- !!", "a", "a", "\x00\x1f odd \x85\xa0 signs  ", "ÀÉÎ 😀 ẞ İ", " ".join(words)]
