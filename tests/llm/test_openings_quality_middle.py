"""The tree of conversation openings, quality rules and fill-in-the-middle texts against plain versions, on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from marketyard.llm import id_digests, list_ranking
from marketyard.llm.conversation_trie import build_trie
from marketyard.llm.fill_middle import fill_in_middle, original_text
from marketyard.llm.id_digests import digest_ids
from marketyard.llm.quality import fit_quality, score_quality

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain_tree(conversations):
    """Nodes and ends of the tree by way of a dictionary of all beginnings."""
    members, children, leaves, saved = {}, {}, {}, {}
    for c, turns in conversations.items():
        for k in range(len(turns) + 1):
            members.setdefault(tuple(turns[:k]), []).append(c)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[x] for x in below) or 1
        saved[node] = sum(saved[x] for x in below) + ((len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0)
    nodes = {
        (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children.get(n, [])), leaves[n], saved[n]) for n, m in members.items()
    }
    return nodes, {(c, len(t), min(members[tuple(t)])) for c, t in conversations.items()}


@pytest.mark.parametrize("blocks, last", [(20, 1_000_000), (3, 8)])
def test_tree_of_openings_equals_plain_tree(spark, monkeypatch, blocks, last):
    monkeypatch.setattr(list_ranking, "PART_BITS", blocks)
    monkeypatch.setattr(list_ranking, "LAST_ITEMS", last)
    rng = random.Random(5)
    # Made-up chat turns: few distinct ones, so that openings are shared; one long conversation, and one repeated turn.
    made = {c: [(rng.choice(["user", "assistant"]), rng.choice(["a", "bé", ""])) for _ in range(rng.randint(1, 6))] for c in range(0, 120, 2)}
    made[7] = [("user", "a")] * 6000
    made[9] = [("user", "a")] * 5000 + [("user", "end")]
    rows = [(c, i * 3, role or None, text or None, "clash") for c, turns in made.items() for i, (role, text) in enumerate(turns)]
    rows.append((None, 0, "user", "no conversation", None))
    made[500] = []
    trie = build_trie(spark.createDataFrame(rows, TURNS).repartition(3), spark.createDataFrame([(500,), (500,), (7,), (None,)], "conv_id long"))
    nodes, ends = plain_tree(made)
    got = trie.nodes.collect()
    assert {tuple(r)[:7] for r in got} == nodes and len(got) == len(nodes)
    assert sorted(x for r in got for x in (r["enter"], r["leave"])) == list(range(2 * len(nodes)))
    assert {tuple(r) for r in trie.ends.collect()} == ends


def test_turns_without_a_number_come_first_and_no_turns_give_no_nodes(spark):
    rows = [(1, None, "user", "x", None), (1, 0, "user", "y", None), (2, -5, "user", "x", None), (2, 9000, "user", "y", None)]
    nodes = build_trie(spark.createDataFrame(rows, TURNS)).nodes.collect()
    assert sorted((r["conv_id"], r["depth"], r["n_convs"]) for r in nodes) == [(1, 0, 2), (1, 1, 2), (1, 2, 2)]
    empty = build_trie(spark.createDataFrame([], TURNS))
    assert empty.nodes.count() == 0 and empty.ends.count() == 0


def test_digests_of_ids_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(id_digests, "PIECE", 60)
    rows = [(k % 3, k % 2, i) for k in range(5) for i in range(k * 1000, k * 1000 + [1, 400, 3, 90, 7][k])]
    got = digest_ids(spark.createDataFrame(rows, "a long, b long, i long").repartition(4), ["a", "b"], "i").collect()
    want = {}
    for a, b, i in sorted(rows):
        want.setdefault((a, b), []).append(str(i))
    assert {(r["a"], r["b"]): r["sha256"] for r in got} == {k: hashlib.sha256(",".join(v).encode()).hexdigest() for k, v in want.items()}


def plain_fill(doc_id, text):
    drawn = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(drawn[i : i + 8], 16) for i in range(0, 32, 8)]
    units = UNIT.findall(text)
    one, two = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    p, m, s = ("".join(x) for x in (units[:one], units[one:two], units[two:]))
    if h[3] % 100 < 80:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_fill_in_middle_equals_plain_version_and_can_be_undone(spark):
    rng = random.Random(2)
    signs = " \t\n\r\x0b\x0c\x1f\x0e\x00\x85\xa0aé中𝄞!<PSM>"
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 60))) for _ in range(400)] + ["long words " * 200_000 + " ", "has <M> inside", "", None, " ", "x"]
    rows = [(i, t, "clash", None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, form string, h1 string").repartition(3)
    made = fill_in_middle(docs)
    got = made.withColumn("back", original_text(made["output"], made["form"])).collect()
    assert len(got) == len(rows) + 1 and {"plain", "spm", "psm"} == {r["form"] for r in got}
    for r in got:
        text = texts[r["doc_id"]] or ""
        assert (r["n_units"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == plain_fill(r["doc_id"], text)
        assert r["back"] == text
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_quality_rules_tell_held_out_junk(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(500)]
    rows, labels = [], []
    for i in range(900):
        text = " ".join(rng.choices(words, k=rng.randint(15, 120))) + "."
        junk = i % 4 == 0
        if junk:
            text = [text.upper() + "!!", re.sub(" ", " $$ ", text), "again " * 40][i // 4 % 3]
        rows.append((i, text, "mine", 1))
        labels.append((i, None if i % 50 == 1 else int(not junk)))
    rows += [(900, None, None, 2), (901, "", None, 2), (902, "word " * 100_000, None, 2)]
    docs, marks = spark.createDataFrame(rows, "doc_id long, text string, score string, words int"), spark.createDataFrame(labels, "doc_id long, quality int")
    model = fit_quality(docs, marks.where("doc_id % 5 != 0"))
    got = {r["doc_id"]: r for r in score_quality(docs, model).collect()}
    assert len(got) == len(rows) and got[5]["words"] == 1 and got[900]["score"] == got[901]["score"]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    held = [i for i in range(0, 900, 5)]
    assert np.mean([(got[i]["score"] >= 0.5) == (i % 4 != 0) for i in held]) > 0.95
    assert 0 < len(model.describe()) == len(model.rules) < 60


def test_quality_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert score_quality(docs, fit_quality(docs, none)).first()["score"] == 0.5
    assert score_quality(docs.limit(0), fit_quality(docs.limit(0), none)).count() == 0
