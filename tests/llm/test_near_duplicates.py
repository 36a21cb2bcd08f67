import random

import xxhash
from pyspark.sql import functions as F

from liftlens.llm import near_duplicates
from liftlens.llm.components import connected_components


def plain_fingerprint(text, size):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\f\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    shingles = [" ".join(words[i: i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    """Component of every node, by comparing all pairs."""
    label = {n: n for n in nodes}
    for a in nodes:
        for b in nodes:
            if label[a] != label[b] and linked(a, b):
                low, high = sorted((label[a], label[b]))
                label = {n: low if x == high else x for n, x in label.items()}
    return label


def test_fingerprints_and_groups_match_all_pairs(documents, odd_texts):
    rng = random.Random(1)
    base = [" ".join(rng.choices("abcdefghijklmnop", k=300)) for _ in range(6)]
    texts = [*odd_texts[:-1], " ".join(odd_texts[-1].split(" ")[:3000]), *base,
             *[b.upper() for b in base], *[b + " q" for b in base], *[b.replace("a", "b", 1) for b in base]]
    rows = {r["doc_id"]: r for r in near_duplicates.groups(documents(texts)).collect()}
    prints = {i: plain_fingerprint(t, 3) for i, t in enumerate(texts)}
    assert {i: r["fingerprint"] % (1 << 64) for i, r in rows.items()} == prints
    expected = smallest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {i: r["component_id"] for i, r in rows.items()} == expected
    assert len(set(expected.values())) < len(texts) - 8


def test_links_keep_every_connection(spark):
    rng = random.Random(2)
    values = {0, (1 << 64) - 1}
    for _ in range(40):  # chains of steps by up to three bits, so that some of them break
        at = rng.getrandbits(64)
        for _ in range(12):
            values.add(at)
            for bit in rng.sample(range(64), rng.choice([1, 2, 2, 3])):
                at ^= 1 << bit
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for bits in (1, 2):
        near = lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= bits
        edges = near_duplicates.links(prints, bits)
        assert all(near(r["a"], r["b"]) for r in edges.collect())
        found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
        assert {v: found.get(v, v) for v in signed} == smallest_reachable(signed, near)


def test_long_chain_is_one_component(spark):
    edges = spark.range(500).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert [r["component"] for r in connected_components(edges).select("component").distinct().collect()] == [0]


def test_one_row_of_each_group_stays(documents):
    text = "one two three four five"
    docs = documents([(7, text, "en", "a"), (7, text, "en", "a"), (3, text.upper(), "en", "b"), (None, text, "en", "c"),
                      (9, "another text that resembles nothing", None, None), (11, None, None, None), (12, "", None, None)])
    docs = docs.withColumn("fingerprint", F.lit("mine")).withColumn("kept", F.lit(1))
    left = near_duplicates.without_near_duplicates(docs)
    assert left.schema == docs.schema
    assert sorted(r["doc_id"] for r in left.collect()) == [3, 9, 11]
    assert near_duplicates.without_near_duplicates(docs.limit(0)).count() == 0


def test_other_columns_may_have_any_name(documents):
    docs = documents(["one text of some words", "one text of some words", None])
    extra = ["_id", "_hash", "_text_hash", "text_hash", "row", "kept_id", "kept"]
    for name in extra:
        docs = docs.withColumn(name, F.concat(F.lit(name), F.col("doc_id").cast("string")))
    rows = near_duplicates.without_near_duplicates(docs).collect()
    assert sorted(r["doc_id"] for r in rows) == [0, 2]
    assert all(r[name] == f"{name}{r['doc_id']}" for r in rows for name in extra)
