import random
from collections import defaultdict

from liftlens.llm import repeated_lines


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\f\r"))


def test_matches_plain_count(documents, odd_texts):
    rng = random.Random(7)
    lines = ["Menu", " menu\t", "MENU", "", " ", "Ünique", "ünique", "\xa0menu", "footer\r", "$1 \\ line"] + [f"line {i}" for i in range(60)]
    texts = [*odd_texts, *["\n".join(rng.choices(lines, k=rng.randrange(1, 200))) for _ in range(60)]]
    docs = documents(texts)
    for least, min_chars in ((10, 1), (3, 5)):
        seen = defaultdict(set)
        for i, t in enumerate(texts):
            for line in (t or "").split("\n"):
                seen[key(line)].add(i)
        stays = lambda line: len(key(line)) < min_chars or len(seen[key(line)]) < least
        expected = {i: [x for x in (t or "").split("\n") if stays(x)] for i, t in enumerate(texts)}
        rows = repeated_lines.deduplicated(docs, repeated_lines.keep_bitmaps(docs, least, min_chars)).collect()
        assert {r["doc_id"]: r["kept_text"] for r in rows} == {i: "\n".join(x) for i, x in expected.items()}
        assert all(r["n_lines"] - r["n_dropped"] == len(expected[r["doc_id"]]) for r in rows)


def test_first_occurrence_can_stay(documents):
    docs = documents([(i, f"own {i}\nshared\nshared", "en", "a") for i in range(20)])
    rows = repeated_lines.deduplicated(docs, repeated_lines.keep_bitmaps(docs, keep_first=True)).collect()
    assert {r["doc_id"]: r["kept_text"] for r in rows} == {i: f"own {i}\nshared" if i == 0 else f"own {i}" for i in range(20)}


def test_repeated_rows_are_one_document(documents):
    docs = documents([(1, "shared\nown", "en", "a")] * 12 + [(None, "shared", "en", "a")])
    rows = repeated_lines.deduplicated(docs, repeated_lines.keep_bitmaps(docs)).collect()
    assert len(rows) == 13 and {r["n_dropped"] for r in rows} == {0}
    assert repeated_lines.keep_bitmaps(docs.limit(0)).count() == 0
