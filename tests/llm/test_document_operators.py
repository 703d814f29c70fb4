"""Document operators against plain versions, on small made-up texts that include odd rows."""

from __future__ import annotations

import hashlib
import json
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketyard.llm import near_vectors, repeated_passages
from marketyard.llm.bpe import WordTable, word_encoder
from marketyard.llm.components import smallest_reachable
from marketyard.llm.fingerprints import compare_with_edits
from marketyard.llm.languages import fit_languages, identify_languages
from marketyard.llm.licenses import NOTICES, TEXTS, scan_licenses
from marketyard.llm.mixing import draw_mix, plan_mix
from marketyard.llm.near_duplicates import group_near_duplicates
from marketyard.llm.packing import best_fit, pack_documents
from marketyard.llm.token_counts import count_tokens, longest_prefix, prefix_counts
from marketyard.llm.toxicity import fit_toxicity, score_toxicity
from marketyard.llm.words import find_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, row string, n_words string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def words_of(text):
    return WORD.findall(text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, edited copies, a shared passage, and empty, null and one-word texts."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)] + ["Été", "naïve,", "don't", "x y", "中文"]
    passage = " ".join(rng.choices(vocabulary, k=60))
    texts = []
    for i in range(40):
        words = rng.choices(vocabulary, k=rng.randint(20, 90))
        if i % 5 == 0:
            words[7:7] = passage.split(" ")
        texts.append("  ".join(words) + "\n")
    for i in range(12):
        words = words_of(texts[1])
        words[i * 4] = "edited"
        texts.append(" ".join(words))
    texts += [texts[2], texts[2], texts[2].upper(), "", None, " \t\n", "one", "One", "a b c", "<|endoftext|> ends"]
    return [(i, t, ["b", "a", None][i % 3], "clash", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_repeated_passages_equal_plain_removal(docs, rows, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CHUNK_BYTES", 3000)
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 9000)
    first = {}
    for i, text, *_ in rows:
        w = words_of(text)
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    got = {r["doc_id"]: r for r in repeated_passages.remove_repeated_passages(docs, one_space=True).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        w = words_of(text)
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(k, k + 13)}
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(w), len(gone))
        assert got[i]["text"] == " ".join(x for j, x in enumerate(w) if j not in gone)
    assert got[0]["row"] == "clash"


def test_untouched_texts_keep_their_blanks(docs, rows):
    kept = {r["doc_id"]: r for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert all(kept[i]["text"] == text for i, text, *_ in rows if not kept[i]["n_removed"])


def test_near_duplicates_equal_plain_groups(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        w = words_of(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    label = {i: i for i in sets}
    linked = [(i, j) for i in sets for j in sets if i < j and sets[i] and 4 * len(sets[i] & sets[j]) >= 3 * len(sets[i] | sets[j])]
    while any(label[i] != label[j] for i, j in linked):
        for i, j in linked:
            label[i] = label[j] = min(label[i], label[j])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in group_near_duplicates(docs).collect()}
    assert got == {i: (len(s), label[i], label[i] == i) for i, s in sets.items()}


def test_copies_that_are_like_nothing_but_their_original(spark):
    """The texts are made up: each copy has its own edits, so that two copies are below the limit to each other."""
    rng = random.Random(11)
    original = [f"w{i}" for i in range(400)]
    copies = []
    for i in range(600):
        copy = list(original)
        for at in rng.sample(range(4, 396, 8), 9):
            copy[at] = f"edit{i}"
        copies.append((i + 1, " ".join(copy)))
    table = spark.createDataFrame([(0, " ".join(original)), *copies], "doc_id long, text string")
    assert {r["component_id"] for r in group_near_duplicates(table).collect()} == {0}


def test_components_of_a_long_chain():
    order = np.random.default_rng(0).permutation(2000)
    nodes, roots = smallest_reachable(order[:-1], order[1:])
    assert len(nodes) == 2000 and not roots.any()


def test_tokens_of_every_prefix_equal_the_library(docs, rows):
    library = Tokenizer.from_file(TOKENIZER)
    for r in count_tokens(docs, TOKENIZER).collect():
        text = r["text"] or ""
        expected = [len(library.encode(text[:i], add_special_tokens=False)) for i in range(len(text) + 1)]
        assert prefix_counts(r["prefix_steps"]).tolist() == expected and r["n_tokens"] == expected[-1]
        assert longest_prefix(r["prefix_steps"], 9) == max(i for i, n in enumerate(expected) if n <= 9)


@pytest.mark.parametrize("word", ["ab" * 90 + "thé" * 20, "!!<|endoftext|>x", "'re", "İstanbul", "éa", "Σας", "''s", "½²", "\x1cq"])
def test_odd_words_equal_the_library(word):
    encoder = word_encoder(open(TOKENIZER, encoding="utf-8").read())
    expected = [encoder.library.encode(word[:i], add_special_tokens=False).ids for i in range(1, len(word) + 1)]
    assert encoder.prefix_counts(word) == [len(x) for x in expected] and encoder.ids(word) == expected[-1]


def test_every_vocabulary_word_equals_the_library():
    encoder = word_encoder(open(TOKENIZER, encoding="utf-8").read())
    whole = [t[:-4] for t in json.load(open(TOKENIZER, encoding="utf-8"))["model"]["vocab"] if t.endswith("</w>") and t[:-4].isascii() and len(t) > 4]
    for word, expected in zip(whole, encoder.library.encode_batch(whole, add_special_tokens=False)):
        assert encoder.ids(word) == expected.ids


def test_packing_places_every_token_once(docs, rows):
    library, length = Tokenizer.from_file(TOKENIZER), 64
    packed = [r.asDict() for r in pack_documents(docs, TOKENIZER, length).collect()]
    for i, text, *_ in rows:
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        mine = sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in packed if r["doc_id"] == i)
        assert mine == [(k, s, len(ids[s : s + length]), zlib.crc32(ids[s : s + length])) for k, s in enumerate(range(0, len(ids), length))]
    ends = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= length and len(ends) <= 1.05 * sum(ends.values()) / length + 1


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_every_capacity(rule):
    lengths = np.random.default_rng(1).integers(1, 60, 500)
    bins, _ = best_fit(lengths, (100.0, 4.0, 4000.0), (1.0, 1.0, 1.0), rule)
    assert np.bincount(bins, lengths).max() <= 100 and np.bincount(bins).max() <= 4 and np.bincount(bins, lengths**2).max() <= 4000


def test_mix_meets_its_targets(docs, rows):
    planned = [r.asDict() for r in plan_mix(docs, (1.0, 2.0, 3.0)).collect()]
    sizes = {s: sum(len(words_of(t)) for _, t, x, *_ in rows if x == s) for s in ("a", "b", None)}
    total = sum(sizes.values())
    for source, weight in (("a", 1), ("b", 2), (None, 3)):
        mine = [r for r in planned if r["source"] == source]
        assert {r["source_size"] for r in mine} == {sizes[source]}
        assert mine[0]["target"] == pytest.approx(min(total * weight / 6, 3 * sizes[source]))
        assert abs(sum(r["taken"] for r in mine) - mine[0]["target"]) <= 5
    assert all(r["taken"] <= 3 * r["size"] for r in planned)
    drawn = draw_mix(docs, (1.0, 2.0, 3.0))
    assert drawn.columns == docs.columns and drawn.count() == sum(len(r["shards"]) for r in planned)


def test_near_vectors_equal_plain_cosines(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", 40)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(30, 16))
    sound = np.concatenate([base, base[:10], base[:20] + rng.normal(0, 0.07, (20, 16)), base[0] + rng.normal(0, 0.08, (40, 16)), 3 * base[:3]]).astype(np.float32)
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate([x.tolist() for x in sound] + odd)), "vec_id long, embedding array<float>")
    unit = sound.astype(float) / np.linalg.norm(sound.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    label = np.arange(len(sound))
    for _ in label:
        label = np.array([label[x].min() for x in linked])
    expected = {i: (int(linked[i].sum()) - 1, int(label[i])) for i in range(len(sound))} | {len(sound) + k: (0, len(sound) + k) for k in range(len(odd))}
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors.group_near_vectors(table).collect()} == expected


def test_edited_copies_are_alike_and_other_texts_are_not(docs, rows):
    got = sorted(compare_with_edits(docs, rarest=0.0, commonest=0.5).collect(), key=lambda r: r["doc_id"])
    assert [r["n_chars"] for r in got] == [len(t or "") for _, t, *_ in rows]
    assert got[2]["fingerprint"] == got[52]["fingerprint"]
    plain = got[:40]
    assert np.mean([r["near_edited"] for r in plain]) > 0.3 > 0.1 > np.mean([r["near_next"] for r in plain])


def test_edits_follow_large_ids_one_by_one(spark):
    # As doubles, these neighbouring ids would all be equal.
    texts = {2**60 + i: f"{'xyz' * (30 - i)} words of {i} " * 3 for i in range(20)}
    got = compare_with_edits(spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(4)).collect()
    ids = sorted(texts)
    for r in got:
        own, following = texts[r["doc_id"]], texts[ids[(ids.index(r["doc_id"]) + 1) % 20]]
        edited = own[: len(own) - len(own) // 4] + following[: len(own) // 4]
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()


def test_very_long_words_with_an_accent_apart():
    encoder, word = word_encoder(open(TOKENIZER, encoding="utf-8").read()), "\u4e2d\u6587" * 50_000 + "e\u0301" + "\u5b57" * 9
    counts = encoder.prefix_counts(word)
    for i in (1, 777, 100_000, 100_001, 100_002, len(word)):
        assert counts[i - 1] == len(encoder.library.encode(word[:i], add_special_tokens=False))


def test_languages_and_toxicity_on_held_out_texts(spark):
    """Sentences are made up from a few words per language; one made-up word stands for an insult."""
    rng = random.Random(5)
    vocabulary = {"en": "the house with green windows stands near this river".split(), "de": "das haus mit grünen fenstern steht nahe am fluss".split()}
    made = [(i, " ".join(rng.choices(vocabulary[x], k=30) + (["zorgling"] * 3 if i % 8 in (0, 2) else [])), x, int(i % 8 in (0, 2))) for i in range(400) for x in [("en", "de")[i // 2 % 2]]]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string, toxic int")
    train, test = table.where("doc_id < 300"), table.where("doc_id >= 300").drop("toxic").unionByName(spark.createDataFrame([(900, None, None), (901, "12 ?!", None)], "doc_id long, text string, lang string"))
    read = {r["doc_id"]: r for r in identify_languages(test, fit_languages(train)).collect()}
    assert all(read[i]["lang_pred"] == x for i, _, x, _ in made[300:]) and read[900]["lang_pred"] == read[901]["lang_pred"] == "und"
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(test, fit_toxicity(train)).collect()}
    assert all((scores[i] >= 0.3) == bool(y) for i, _, _, y in made[300:]) and 0 <= scores[900] < 0.3


def test_licences_come_from_notices_and_the_nearest_directory(spark):
    files = [
        ("p/LICENSE", "Released under the MIT License."), ("p/a/COPYING", "x\nLicensed under the Apache License, Version 2.0."),
        ("p/a/b/c.py", "code"), ("p/z.py", None), ("q/z.py", "a license to fish"), ("p/a/own.py", "# Licensed under CC BY-NC 4.0."), (None, "code"),
    ]
    got = {r["path"]: (r["license"], r["licensed_by"]) for r in scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {
        "p/LICENSE": ("MIT", "p/LICENSE"), "p/a/COPYING": ("Apache-2.0", "p/a/COPYING"), "p/a/b/c.py": ("Apache-2.0", "p/a"),
        "p/z.py": ("MIT", "p"), "q/z.py": (None, None), "p/a/own.py": ("CC-BY-NC-4.0", "p/a/own.py"), None: (None, None),
    }


def test_equally_good_licence_files_tie_and_empty_tables_have_no_licences(spark):
    files = [("d/LICENSE-1", "Released under the MIT License"), ("d/LICENSE-2", "Licensed under the Apache License, Version 2.0"), ("d/x", "code"), ("d/y", "")]
    got = {r["path"]: (r["license"], r["score"]) for r in scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got["d/x"] == got["d/y"] == ("MIT", 1.0) and got["d/LICENSE-2"] == ("Apache-2.0", 1.0)
    empty = scan_licenses(spark.createDataFrame([], "path string, text string, license int"))
    assert empty.columns == ["path", "text", "license", "score", "licensed_by"] and empty.count() == 0


def test_notice_scores_equal_plain_cosines(spark):
    """Each made-up line scores as a dictionary version of the cosine says, and nothing below the limit is reported."""

    def terms(text):
        return re.findall(r"[a-z0-9]+(?:\.[0-9]+)*", text.lower())

    def vector(text):
        raw = {t: (math.log(n) + 1) * rarity.get(t, unseen) for t, n in Counter(terms(text)).items()}
        length = math.sqrt(sum(x * x for x in raw.values()))
        return {t: x / length for t, x in raw.items()}

    spread = Counter(t for _, x in NOTICES for t in set(terms(x)))
    rarity, unseen = {t: math.log((len(NOTICES) + 1) / (n + 1)) + 1 for t, n in spread.items()}, math.log(len(NOTICES) + 1) + 1
    draw = random.Random(5)
    lines = []
    for _, notice in NOTICES * 4:
        words = notice.split()
        lines.append(" ".join(x for w in words for x in draw.choice([[w], [w], [w], [w, w], [], ["other"]])))
    got = {r["path"]: r["score"] for r in scan_licenses(spark.createDataFrame(list(enumerate(lines)), "path string, text string")).collect()}
    known = [vector(x) for _, x in NOTICES]
    for i, line in enumerate(lines):
        mine = vector(line)
        best = max(sum(w * k.get(t, 0.0) for t, w in mine.items()) for k in known)
        assert (got[str(i)] is None) == (best < 0.6) and (best < 0.6 or abs(got[str(i)] - best) < 1e-8), line


def test_standard_headers_tags_and_whole_licences(spark):
    gnu = "# This {} is free software; you can redistribute it and/or modify\n# it under the terms of the GNU {} as published by\n# the Free Software Foundation; either version {} of the License, or\n# (at your option) any later version.\n#\n# This program is distributed in the hope that it will be useful,\nimport os\n"
    creative = "This work is licensed under the Creative Commons {} 4.0\nInternational License. To view a copy of this license, visit\nhttp://creativecommons.org/licenses/{}/4.0/.\n"
    headers = {
        "GPL-2.0": gnu.format("program", "General Public License", 2), "GPL-3.0": gnu.format("program", "General Public License", 3),
        "LGPL-2.1": gnu.format("library", "Lesser General Public License", 2.1), "LGPL-3.0": gnu.format("library", "Lesser General Public License", 3),
        "AGPL-3.0": gnu.format("program", "Affero General Public License", 3),
        "MPL-2.0": "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/. */\nint x;",
        "Apache-2.0": '// Copyright 2020 Someone\n//\n// Licensed under the Apache License, Version 2.0 (the "License");\n// you may not use this file except in compliance with the License.\n// You may obtain a copy of the License at\n',
        "MIT": "Copyright (c) 2020 Someone\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction, including without limitation the rights\n",
        "BSD-3-Clause": " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that the following conditions\n * are met:\n",
        "CC-BY-4.0": creative.format("Attribution", "by"), "CC-BY-NC-4.0": creative.format("Attribution-NonCommercial", "by-nc"),
        "CC0-1.0": "To the extent possible under law, the author(s) have dedicated all copyright\nand related and neighboring rights to this software to the public domain\nworldwide. This software is distributed without any warranty.\n",
    }
    assert set(headers) == {x for x, _ in NOTICES}
    files = [(f"header/{x}", text, x) for x, text in headers.items()] + [(f"tag/{x}", f"# SPDX-License-Identifier: {x}\ncode", x) for x in headers]
    files += [(f"whole/{x.stem}/LICENSE", x.read_text(), x.stem) for x in TEXTS.glob("*.txt")]
    files += [("tag/later", "/* SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0 */", "GPL-2.0"), ("prose", "The terms of the work were published.", None)]
    got = {r["path"]: r["license"] for r in scan_licenses(spark.createDataFrame(files, "path string, text string, expected string")).collect()}
    assert got == {path: x for path, _, x in files}


def test_empty_tables_give_empty_results(docs):
    none = docs.where("doc_id < 0")
    for result in (
        repeated_passages.remove_repeated_passages(none), group_near_duplicates(none), count_tokens(none, TOKENIZER), pack_documents(none, TOKENIZER),
        plan_mix(none, (1.0,)), compare_with_edits(none), identify_languages(none, fit_languages(none.withColumn("lang", F.lit("en")))),
    ):
        assert result.count() == 0


def test_a_worker_remembers_words_in_little_memory():
    table, texts = WordTable(lambda word: [len(word), int(word)]), [" ".join(map(str, range(a, a + 20_000))) for a in range(0, 100_000, 10_000)]
    tracemalloc.start()
    for text in texts:
        size, numbers = table.look_up(find_words(pa.array([text, "7 7"])))
        assert size.tolist() == [2] * 20_002
        assert numbers.tolist() == [x for word in [*text.split(), "7", "7"] for x in (len(word), int(word))]
    del size, numbers
    assert tracemalloc.get_traced_memory()[0] < 50 * 110_000
    tracemalloc.stop()
