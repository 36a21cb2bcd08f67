import hashlib
import random

from liftlens.llm import chat

MESSAGE = "tree_id long, message_id long, parent_id long, role string, text string, score double"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_can_be_read_back(spark):
    # invented turns whose texts imitate the template's control strings
    rng = random.Random(11)
    parts = ["<|im_end|>", "<|im_start|>", "<\\|im_end|>", "<\\\\|", "<", "|", "\\", "\n", "assistant", "%0A", "$1", "é😀", "ok "]
    rows = [(c, t, rng.choice(["user", "assistant", "system", "od\nd%<|im_start|>"]), "".join(rng.choices(parts, k=rng.randrange(8))))
            for c in range(40) for t in range(rng.randrange(1, 9))]
    rows += [(90, 0, "user", None), (90, 1, "assistant", None), (None, 0, "assistant", "x"), (91, 3, None, "y"), (92, 0, "assistant", "r")]
    found = {r["conv_id"]: r for r in chat.conversation_digests(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(found) == {r[0] for r in rows}
    for name, r in found.items():
        turns = [(role or "", text or "") for c, _, role, text in rows if c == name]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert r["n_turns"] == len(turns)
        assert r["turns_sha256"] == digest("".join(f"{a}\n{b}\n" for a, b in turns))
        assert (r["loss_chars"], r["loss_sha256"]) == (len(learned), digest(learned))


def test_every_branch_of_a_tree_is_a_conversation(spark):
    rng = random.Random(13)
    rows = [(t, m, rng.randrange(m) if m else None, "user" if m % 2 else "assistant", f"text {m}", rng.random())
            for t in range(4) for m in range(25)]
    rows += [(9, 1, 7, "user", "parent is missing", None), (9, 2, 2, "user", "own parent", None)]
    messages = spark.createDataFrame(rows, MESSAGE)
    expected = {}
    for t in {r[0] for r in rows}:
        own = {r[1]: r for r in rows if r[0] == t}
        above = {m: r[2] for m, r in own.items() if r[2] in own and r[2] < m}
        branches = []
        for leaf in set(own) - set(above.values()):
            path = [leaf]
            while path[0] in above:
                path.insert(0, above[path[0]])
            scores = [own[m][5] for m in path if own[m][5] is not None]
            branches.append((-sum(scores) / len(scores) if scores else 1, leaf, [own[m][3:5] for m in path]))
        expected |= {(t, leaf): (rank, turns) for rank, (_, leaf, turns) in enumerate(sorted(branches), 1)}
    chats = chat.formatted(messages)
    found = chats.select("tree_id", "leaf_id", "rank", chat.turns_of(chats["chat"]).alias("turns")).collect()
    assert {(r["tree_id"], r["leaf_id"]): (r["rank"], [tuple(t) for t in r["turns"]]) for r in found} == expected
    assert chat.formatted(messages, best=1).count() == 5
    assert chat.formatted(messages.limit(0)).count() == 0


def test_replies_may_have_smaller_ids_than_their_parents(spark):
    rng = random.Random(17)
    parents = {}
    for t in range(3):
        ids = [f"{rng.getrandbits(64):016x}" for _ in range(30)]
        parents |= {(t, m): ids[rng.randrange(max(0, i - 3), i)] if i else None for i, m in enumerate(ids)}
    # circles of one, two and three messages, with replies to two of them
    parents |= {(7, "e"): "e", (7, "b"): "d", (7, "d"): "b", (7, "a"): "d", (7, "c"): "a"}
    parents |= {(8, "x"): "z", (8, "z"): "y", (8, "y"): "x", (8, "w"): "y"}
    firsts = {(7, "e"), (7, "b"), (8, "x")}
    expected = []
    for t, leaf in parents.keys() - {(t, p) for (t, m), p in parents.items() if (t, m) not in firsts}:
        path = [leaf]
        while (t, path[-1]) not in firsts and parents[t, path[-1]]:
            path.append(parents[t, path[-1]])
        expected += [(t, leaf, m, up) for up, m in enumerate(path)]
    rows = [(t, m, p) for (t, m), p in parents.items()]
    found = chat.paths(spark.createDataFrame(rows, "tree_id long, message_id string, parent_id string"))
    assert sorted(tuple(r) for r in found.select("tree_id", "leaf_id", "message_id", "up").collect()) == sorted(expected)
