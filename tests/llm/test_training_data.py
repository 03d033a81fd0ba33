"""The training-data operators on small tables, with nulls, blanks, repeated rows and clashing columns.

All texts, numbers and addresses here are made up for the tests.
"""

import gc
import os
import re
import weakref
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordweave.llm import (fingerprints, language, licences, mixing, near_duplicates, neighbours, packing, pseudonyms,
                             quality, relevance, shingles, worker_tables)

SCHEMA = "doc_id long, text string, lang string, source string, size long, entry string, label int"
WORDS = [f"w{i}" for i in range(200)]
ROWS = [
    (1, " ".join(WORDS), "en", "a"), (2, " ".join(WORDS[:-1] + ["x"]), "en", "a"), (3, " ".join(reversed(WORDS)), "de", "b"),
    (4, None, None, None), (5, "", "en", "b"), (6, "one", "fr", None), (7, "One", "fr", "c"), (7, "One", "fr", "c"), (8, " \n\t", "de", "c"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, -1, "other", 0) for r in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def test_near_duplicates(docs, empty):
    found = {(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs, 4, 85).collect()}
    assert found == {(1, 197, 1), (2, 197, 1), (3, 197, 3), (4, 0, 4), (5, 0, 5), (6, 1, 6), (7, 1, 6), (8, 0, 8)}
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


@pytest.mark.parametrize("percent", [70, 80, 85, 95])
def test_similar_sets_share_an_index_entry(percent):
    rng = np.random.default_rng(percent)
    bands = near_duplicates.size_bands(3000, percent, 10 ** 6)
    for size in [2, 3, 7, 12, 25, 60, 150, 400, 1500]:
        for _ in range(20):
            a = rng.integers(0, 1 << 63, size, np.uint64)
            b = np.concatenate([a[rng.integers(0, max(1, size // 8)):], rng.integers(0, 1 << 63, rng.integers(0, max(1, size // 8)), np.uint64)])
            a, b = np.unique(a), np.unique(b)
            common = len(np.intersect1d(a, b))
            if len(a) + len(b) > 2 * common and 100 * common >= percent * (len(a) + len(b) - common):
                entries = [near_duplicates.index_entries(x, bands, percent) for x in (a, b)]
                assert len(np.intersect1d(*entries))


def test_links_within_connects_different_groups_once():
    sets = [np.arange(0, 20, dtype=np.uint64), np.arange(1, 21, dtype=np.uint64), np.arange(2, 22, dtype=np.uint64), np.arange(50, 60, dtype=np.uint64)]
    assert near_duplicates.links_within(sets, [1, 2, 3, 4], 85) == [(0, 1), (1, 2)]
    assert near_duplicates.links_within(sets, [1, 1, 1, 4], 85) == []


@pytest.mark.parametrize("percent", [40, 80, 85])
def test_counts_never_rule_out_similar_sets(percent):
    rng = np.random.default_rng(percent)
    for size in [1, 2, 7, 31, 33, 130, 1000]:
        base = rng.integers(0, 1 << 63, size, np.uint64)
        sets = [np.unique(np.concatenate([base[rng.integers(0, size // 3 + 1):], rng.integers(0, 1 << 63, rng.integers(0, size // 3 + 1), np.uint64)]))
                for _ in range(12)]
        sizes, counts = np.array([len(x) for x in sets]), [near_duplicates.shingle_counts(x) for x in sets]
        similar = np.zeros((12, 12), bool)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                common = len(np.intersect1d(a, b))
                similar[i, j] = i != j and 100 * common >= percent * (len(a) + len(b) - common)
                assert near_duplicates.may_be_similar(counts[i], len(a), counts[j], len(b), percent) or not similar[i, j]
        found = near_duplicates.with_possible_links(counts, sizes, np.arange(12), percent)
        assert (found >= similar.any(1)).all()
        assert not near_duplicates.with_possible_links(counts, sizes, np.zeros(12), percent).any()


def test_full_sets_move_only_for_texts_that_may_be_similar(spark, monkeypatch):
    moved, similar = [], near_duplicates._similar
    monkeypatch.setattr(near_duplicates, "_similar", lambda pairs, full, percent: moved.append(full.count()) or similar(pairs, full, percent))
    texts = [WORDS[:140] + [f"{i}x{j}" for j in range(60)] for i in range(6)]  # these share a passage only
    texts += [[f"y{j}" for j in range(200)], [f"y{j}" for j in range(199)]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs, 4, 85).collect()} == {**{i: i for i in range(7)}, 7: 6}
    assert moved == [2]


def test_fit_budget_reaches_the_nearest_sum():
    rng = np.random.default_rng(3)
    for _ in range(200):
        lengths = np.unique(rng.integers(1, 12, 4))
        counts = rng.integers(1, 4, len(lengths))
        budget = int(rng.integers(0, (lengths * counts).sum() + 1))
        taken = mixing.fit_budget(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        sums = {0}
        for length, count in zip(lengths, counts):
            sums = {s + length * n for s in sums for n in range(count + 1)}
        assert abs((taken * lengths).sum() - budget) == min(abs(s - budget) for s in sums)
    assert (mixing.fit_budget(np.array([3, 5]), np.array([100, 100]), 401) * [3, 5]).sum() == 401


@pytest.mark.parametrize("share", [0.2, 0.5, 0.9])
def test_short_and_long_documents_give_the_same_share(share):
    drawn = np.random.default_rng(5).lognormal(5, 1, 20_000).astype(int) + 1
    lengths, counts = np.unique(drawn, return_counts=True)
    budget = int(share * drawn.sum())
    taken = mixing.fit_budget(lengths, counts, budget)
    assert (taken * lengths).sum() == budget
    tenths = np.minimum(10 * (np.cumsum(counts) - 1) // counts.sum(), 9)
    shares = np.bincount(tenths, taken) / np.bincount(tenths, counts)
    assert abs(shares - share).max() < 0.03


def test_mixing(docs, empty):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(ROWS) and {r["size"] for r in rows} == {0, 1, 200}
    assert all(0 <= r.copies <= 3 and r.target <= 3 * r.source_size for r in rows)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(603)
    assert mixing.mix_sources(empty).count() == 0


def test_packing_holds_every_token_once(docs, empty):
    from tokenizers import Tokenizer
    reader = Tokenizer.from_file(tokenizer())
    rows = packing.pack_documents(docs, tokenizer(), window=64, open_windows=2).collect()
    assert sum(r.length for r in rows) == sum(len(reader.encode(t or "", add_special_tokens=False).ids) + 1 for _, t, _, _ in ROWS)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 64 and ends[-1] & (ends[-1] - 1) == 0
    assert packing.pack_documents(empty, tokenizer()).count() == 0


def test_word_tokens_equal_whole_text_tokens():
    from tokenizers import Tokenizer
    reader = Tokenizer.from_file(tokenizer())
    texts = ["It's  A test,\nÉcole ΑΣ 42%%% don't", "", " x\x1cy   z", "<|endoftext|> end", "Å"]
    for text, ids in zip(texts, packing.WordTokens(reader).encode(texts)):
        assert ids.tolist() == reader.encode(text, add_special_tokens=False).ids


def test_words_encoded_together_have_the_ids_of_whole_texts():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    # Made-up texts with digits, marks, unusual blanks and control characters.
    texts = ["", " ", "7", "77 a7b 7", "don't 7's it's 7x", "éa ́b 7́", "İI   x\x1cy",
             "'s 't ,,7,, ٤²", "\x00 a\x00b \x85c", "one two, three. " * 300, "end. end.' é. naïve... á. x<|endoftext|> x<| _. a_"]
    want = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    words = packing.WordTokens(tokenizer, most=5)
    assert [x.tolist() for x in words.encode(texts)] == want
    assert [x.tolist() for t in texts for x in words.encode([t])] == want


def test_a_worker_keeps_the_words_of_its_latest_job_only():
    with open(tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    tokens = weakref.ref(worker_tables.kept(packing._text_tokens, definition))
    assert worker_tables.kept(packing._text_tokens, definition) is tokens()
    shingles.hashed_words("one two")
    gc.collect()
    assert tokens() is None


def test_pieces_hold_the_ids_of_any_tokenizer(spark):
    from tokenizers import Tokenizer

    # Made-up texts; the second tokenizer keeps capitals and blanks.
    texts = {1: "One  two, THREE. " * 40, 2: None, 3: "", 4: "don't 42 naïve...", 5: "One  two, THREE. " * 40}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for name in (packing.TOKENIZER_FILE, "byte_bpe_50k.json"):
        file = os.path.join(os.environ["TOKENIZER_DIR"], name)
        reader = Tokenizer.from_file(file)
        ids = {i: [*reader.encode(t or "", add_special_tokens=False).ids, packing.END_OF_TEXT] for i, t in texts.items()}
        pieces = packing.pack_documents(rows, file, window=64, open_windows=2).collect()
        for doc_id, whole in ids.items():
            own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
            assert [p.start for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]] and sum(p.length for p in own) == len(whole)
            for p in own:
                held = np.array(whole[p.start:p.start + p.length], "<u4").tobytes()
                assert p.ids_crc32 == zlib.crc32(held) and p.doc_tokens == len(whole)


def test_pseudonyms_keep_format_and_links(spark, empty):
    text = "4111 1111 1111 1111 or 4111111111111112, +1 (212) 555-0100, 10.0.0.1, 300.1.1.1, 1999-12-31, 1999-02-30, 219-09-9999, ann.1@x.org"
    rows = [(1, text), (2, "again +1 (212) 555-0100"), (3, None), (4, ""), (5, "plain 12 words")]
    found = {r.doc_id: r.text for r in pseudonyms.pseudonymised(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    assert re.sub("[0-9a-z]", "0", found[1][:60]) == re.sub("[0-9a-z]", "0", text[:60])
    for kept in ("4111111111111112", "300.1.1.1", "1999-02-30"):
        assert kept in found[1]
    for gone in ("4111 1111 1111 1111", "555-0100", " 10.0.0.1,", "1999-12-31", "219-09-9999", "ann.1@"):
        assert gone not in found[1]
    assert found[2].removeprefix("again ") in found[1]
    assert (found[3], found[4], found[5]) == (None, "", "plain 12 words")
    assert pseudonyms.pseudonymised(empty, "key").count() == 0


def test_pseudonyms_of_other_groupings(spark):
    # Made-up numbers and dates.
    values = ["555.123.4567", "555 123 4567", "1-555-123-4567", "+44 20 7946 0958", "+33 6 12 34 56 78", "+49 30 12345678",
              "3782 822463 10005", "31.12.1999", "31/12/1999", "12/31/1999"]
    kept = ["31.02.1999", "31/02/1999", "3782 822463 10006", "2.555.123.4567"]
    rows = [(i, f"on {v} 12 times") for i, v in enumerate(values + kept)] + [(99, "+442079460958")]
    found = {r.doc_id: r.text for r in pseudonyms.pseudonymised(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    for i, value in enumerate(values):
        assert value not in found[i] and re.sub(r"\d", "0", found[i]) == re.sub(r"\d", "0", rows[i][1]) and found[i].endswith(" 12 times")
    assert [found[len(values) + i] for i in range(len(kept))] == [f"on {v} 12 times" for v in kept]
    assert found[3][3:19].replace(" ", "") == found[99] and found[99].startswith("+44")


def test_dates_with_the_day_first_stay_apart(spark):
    days = spark.range(1461).selectExpr("date_format(date_add(DATE'1990-01-01', int(id)), 'dd/MM/yyyy') AS text").filter("left(text, 2) > '12'")
    moved = [r.text for r in pseudonyms.pseudonymised(days, "key").collect()]
    assert len(set(moved)) == len(moved) and all(x[:2] > "12" for x in moved)


def test_long_domains_and_blank_lines(spark):
    # Made up to need deep recursion or quadratic time in a careless pattern.
    texts = ["mail x@" + "a." * 100_000 + "org", "\n" * 100_000 + "MIT License" + " \n" * 100_000, "word " * 500_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    moved = {r.doc_id: r.text for r in pseudonyms.pseudonymised(docs, "key").collect()}
    assert moved[0] != texts[0] and moved[0].endswith("a.org") and moved[2] == texts[2]
    known = spark.createDataFrame(licences.KNOWN, "licence string, text string")
    assert licences.licence_scan(docs, known).count() == 3


def test_permutation_is_one_to_one(spark):
    pairs = spark.range(35).select((F.col("id") % 5).alias("a"), F.floor(F.col("id") / 5).alias("b"))
    moved = pairs.select(pseudonyms.permuted("key", F.col("a"), F.col("b"), F.lit(5).cast("long"), F.lit(7).cast("long")).alias("p"))
    assert {tuple(r.p) for r in moved.collect()} == {(a, b) for a in range(5) for b in range(7)}


def test_exact_neighbours(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 8)).astype(np.float32)
    vectors[100:160] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, table.filter("vec_id % 100 = 0"), k=5, relaxation=1.0).collect()
    scores = vectors.astype(float) @ vectors.astype(float).T
    for query in range(0, 900, 100):
        order = [i for i in np.lexsort((np.arange(900), -scores[query].round(9))) if i != query][:5]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == order
    assert neighbours.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_fingerprints(docs, empty):
    found = {r.doc_id: r.fingerprint for r in fingerprints.fingerprints(docs).collect()}
    assert all(len(x) == fingerprints.BINS for x in found.values()) and found[4] == found[5]
    pairs = docs.sparkSession.createDataFrame([(found[1], found[2]), (found[1], found[3]), (found[1], found[1])], "a string, b string")
    near, far, same = (r[0] for r in pairs.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect())
    assert near > 0.9 and far < 0.2 and same == 1
    assert fingerprints.fingerprints(empty).count() == 0


def test_licences(spark, empty):
    known = spark.createDataFrame(licences.KNOWN, "licence string, text string")
    mit = "MIT License\n\nCopyright (c) 2001 Some One\n\n" + licences.KNOWN[0][1].upper()
    rows = [(1, mit), (2, "Text.\nreleased under the MIT Licence"), (3, None), (4, ""), (5, "no such thing")]
    found = licences.licence_scan(spark.createDataFrame(rows, "doc_id long, text string"), known)
    assert {r.doc_id: (r.text_licence, r.notices) for r in found.collect()} == {
        1: ("MIT", []), 2: (None, ["MIT"]), 3: (None, []), 4: (None, []), 5: (None, [])}
    assert licences.licence_scan(empty, known).count() == 0


def test_full_texts_and_standard_notices(spark):
    known = spark.createDataFrame(licences.known_licences(), "licence string, text string")
    texts = [(p.stem.removesuffix(".variant"), p.read_text()) for p in sorted(licences.TEXTS.glob("*.txt"))]
    owner = "BSD 3-Clause License\n\nCopyright (c) 2020, Some Body\nAll rights reserved.\n\n" + dict(texts)["BSD-3-Clause"].replace(
        "the copyright holder nor", "Some Body nor").replace("COPYRIGHT HOLDERS AND", "REGENTS AND")
    gpl = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version."""
    notices = {'# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use': ["Apache-2.0"], gpl: ["GPL-2.0-or-later"],
               "// SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"], "/* SPDX-License-Identifier: GPL-2.0+ */": ["GPL-2.0-or-later"],
               "SPDX-License-Identifier: GPL-2.0": ["GPL-2.0-only"], "Released under CC BY 4.0": ["CC-BY-4.0"],
               " * This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy": ["MPL-2.0"]}
    rows = [*texts, ("BSD-3-Clause", owner), *((None, f"Text.\n{text}") for text in notices)]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: r for r in licences.licence_scan(docs, known).collect()}
    assert [found[i].text_licence for i in range(len(rows))] == [name for name, _ in rows]
    assert [found[len(texts) + 1 + i].notices for i in range(len(notices))] == list(notices.values())


def test_learned_operators_without_rows_or_labels(docs, empty):
    labels = docs.select("doc_id", F.lit(None).cast("int").alias("quality"))
    assert {r.score for r in quality.quality_scores(docs, labels).collect()} == {0.5}
    assert quality.quality_scores(empty, labels).count() == 0
    assert relevance.relevance(docs, docs.filter("doc_id = 1")).count() == len(ROWS)
    assert relevance.relevance(empty, empty).count() == 0
    assert language.fit_languages(empty) is None
    assert {r.language.lang_pred for r in language.identify(docs, None).collect()} == {"und"}


def test_relevance_counts_every_word_and_pair_by_itself(spark):
    rng = np.random.default_rng(5)
    texts = {i: " ".join(f"v{x}" for x in rng.zipf(1.3, 400) % 100_000) for i in range(60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    halves = {r.doc_id: r.half for r in docs.select("doc_id", relevance._half().alias("half")).collect()}

    def loss(i, counted):
        words, contexts, pairs = Counter(), Counter(), Counter()
        for j in counted:
            held = ["", *texts[j].split()]
            words.update(held[1:])
            contexts.update(held)
            pairs.update(zip(held, held[1:]))
        vocabulary = len({w for j in texts if halves[j] != halves[i] for w in texts[j].split()}) + 1
        held = ["", *texts[i].split()]

        def chance(a, b):
            share = 0.7 if contexts[a] else 0
            return share * pairs[a, b] / max(contexts[a], 1) + (1 - share) * (words[b] + 1) / (words.total() + vocabulary)

        return -np.mean([np.log(chance(a, b)) for a, b in zip(held, held[1:])])

    for r in relevance.relevance(docs, docs.filter("doc_id < 20")).collect():
        others = [j for j in texts if halves[j] != halves[r.doc_id]]
        assert r.tokens == 400 and r.score == pytest.approx(loss(r.doc_id, [j for j in others if j < 20]) - loss(r.doc_id, others))


def test_held_out_accuracy(spark, sf001):
    tables = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("documents", "labels")}
    found = language.document_languages(spark, sf001).join(tables["documents"], "doc_id").filter("held_out and lang is not null")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    scored = quality.document_quality(spark, sf001).join(tables["labels"], "doc_id").filter("held_out and quality is not null")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
