"""Corpus operators on texts, against brute-force versions."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from corpus_rows import SCHEMA, SPACED, documents, texts, words

import corpus_pipeline
from capsight.llm import (language_model, licenses, ngram_join, packing, phrase_index, pseudonyms, repeats)
from capsight.session import run_folder


def by_id(frame) -> dict:
    return {r["doc_id"]: r for r in frame.collect()}


def shingle_set(text, n):
    w = words(text, SPACED)
    return {tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


@pytest.mark.parametrize("piece", [2000, 4])
def test_similar_documents_match_brute_force(spark, piece):
    rows = texts()
    sets = {i * 3 + 1: shingle_set(t, 4) for i, t in enumerate(rows)}
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    got = by_id(ngram_join.similar_documents(documents(spark, rows), piece=piece))
    assert {d: (r.n_shingles, r.component_id) for d, r in got.items()} == {
        d: (len(s), group[d]) for d, s in sets.items()}


def test_contamination_matches_brute_force(spark):
    rows = texts(vocabulary=8)
    items = [(1, rows[3]), (2, "w1 w2"), (3, None), (4, "..."), (5, rows[7] + " w1"), (None, "w1")]
    wanted = {}
    for i, t in items:
        w = words(t)
        for a in range(max(0, len(w) - min(5, len(w)) + 1) if w and i else 0):
            wanted.setdefault(tuple(w[a:a + 5]), set()).add(str(i))
    found = phrase_index.contamination(documents(spark, rows), spark.createDataFrame(
        items, "item_id int, text string"), run_folder(spark, "test-index"), length=5)
    got = by_id(found)
    for n, t in enumerate(rows):
        w, hit, ids = words(t), set(), set()
        for a in range(len(w)):
            for size in {len(k) for k in wanted}:
                if tuple(w[a:a + size]) in wanted and a + size <= len(w):
                    hit.update(range(a, a + size))
                    ids |= wanted[tuple(w[a:a + size])]
        row = got[n * 3 + 1]
        assert (row.n_words, row.n_hit, row["items"]) == (len(w), len(hit), sorted(ids)), t


def test_pipeline_keeps_texts_with_short_items_or_without_id(spark, tmp_path):
    long = " ".join(f"w{i}" for i in range(12))
    spark.createDataFrame([(1, "yes"), (2, long)], "item_id int, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(1, "oh yes"), (2, f"so {long}"), (None, "no id"), (4, "oh yes")],
                                 "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_texts(spark, docs, str(tmp_path))
    assert {r.doc_id for r in kept.collect()} == {1, 4, None}
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, str(tmp_path))
    assert {r.doc_id for r in kept.collect()} == {1, 2, None}


def test_near_phrases_allow_any_order(spark):
    docs = documents(spark, ["red x x green blue", "green red", "red " + "x " * 9 + "green blue"])
    index = phrase_index.build_index(docs, run_folder(spark, "test-index"))
    asked = spark.createDataFrame([(9, "blue green red")], "item_id int, text string")
    assert [r.doc_id for r in phrase_index.find_phrases(index, asked, within=4).collect()] == [1]


@pytest.mark.parametrize("rows", [texts(60, vocabulary=12), [
    f"{i} {'This line stands in all of them. ' * (1 + i % 3)}{i * i}" for i in range(300)], [
    "A passage that stands in both of them.",
    "head: A passage that stands in both of them. tail\n" * 3,
    "other " + "head: A passage that stands in both of them. tail\n" * 2]])
def test_repeats_match_brute_force(spark, rows):
    seen, want = set(), {}
    for n, t in enumerate(rows):
        raw = (t or "").encode()
        mark, own = [False] * len(raw), {raw[i:i + 20] for i in range(len(raw) - 19)}
        for i in range(len(raw) - 19):
            if raw[i:i + 20] in seen:
                mark[i:i + 20] = [True] * 20
        seen |= own
        want[n * 3 + 1] = bytes(b for b, m in zip(raw, mark) if not m)
    got = by_id(repeats.without_repeats(documents(spark, rows), length=20))
    assert {d: bytes(r.kept) for d, r in got.items()} == want


def test_previous_smaller_documents_match_brute_force():
    rng = np.random.default_rng(5)
    for size in (0, 1, 2, 300):
        doc, match = rng.integers(0, 9, size), rng.random(size) < 0.8
        match[:1] = False
        want = []
        for i in range(size):
            j = i
            while j >= 0 and doc[j] >= doc[i]:
                j = j - 1 if match[j] else -1
            want.append(j)
        assert repeats.previous_smaller(doc, match).tolist() == want


def test_texts_without_id_are_neither_cut_nor_compared(spark):
    line = "A passage that stands in all of them."
    docs = spark.createDataFrame([(None, line), (7, line), (9, line)], "doc_id long, text string")
    got = by_id(repeats.without_repeats(docs, length=20))
    assert {d: bytes(r.kept).decode() for d, r in got.items()} == {None: line, 7: line, 9: ""}


def test_language_model_matches_brute_force(spark):
    rows = texts(vocabulary=500)
    split = [words(t) for t in rows]
    single = Counter(w for t in split for w in t)
    pairs = Counter(p for t in split for p in zip(t, t[1:]))
    total = sum(single.values())
    got = by_id(language_model.score_texts(documents(spark, rows)))
    for n, t in enumerate(split):
        score = math.log(single[t[0]] / total) if t else 0.0
        for a, b in zip(t, t[1:]):
            score += math.log(pairs[a, b] / single[a] if pairs[a, b] > 1 else 0.4 * single[b] / total)
        row = got[n * 3 + 1]
        assert row.n_words == len(t) and math.isclose(row.log_score, score, abs_tol=1e-6)
        assert (row.perplexity is None) == (not t)


@pytest.mark.parametrize("order", [1, 3, 4])
def test_longer_language_models_match_brute_force(spark, order):
    rows = texts(vocabulary=12)
    split = [words(t) for t in rows]
    uses = Counter(tuple(t[i:i + n]) for t in split for n in range(1, order + 1) for i in range(len(t) - n + 1))
    total = sum(len(t) for t in split)

    def share(given):
        if len(given) == 1:
            return uses[given] / total
        return uses[given] / uses[given[:-1]] if uses[given] > 1 else 0.4 * share(given[1:])
    got = by_id(language_model.score_texts(documents(spark, rows), order))
    for n, t in enumerate(split):
        score = sum(math.log(share(tuple(t[max(0, i + 1 - order):i + 1]))) for i in range(len(t)))
        assert math.isclose(got[n * 3 + 1].log_score, score, abs_tol=1e-6)


def test_language_model_tells_rare_words_apart(spark):
    many = spark.range(1).selectExpr("100L as doc_id", "repeat('usual ', 2100000) as text")
    got = by_id(language_model.score_texts(documents(spark, ["rare", "odd odd"]).select("doc_id", "text").union(many)))
    assert math.isclose(got[1].log_score, math.log(1 / 2_100_003), abs_tol=1e-6)


def test_packing_keeps_every_token(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = texts(40) + ["it's <|endoftext|> IT'S <|ENDOFTEXT|>", "\x01 a \x01"]
    tokenizer, want, sequences = Tokenizer.from_file(path), {}, {}
    for n, t in enumerate(rows):
        ids = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4")
        for k in range(-(-len(ids) // 64)):
            part = ids[k * 64:k * 64 + 64]
            want[n * 3 + 1, k] = (k * 64, len(part), zlib.crc32(part.tobytes()))
    got = packing.packed_documents(documents(spark, rows), path, length=64).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in got} == want
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        assert sum(n for _, n in parts) <= 64
        assert [a for a, _ in sorted(parts)] == [sum(n for b, n in parts if b < a) for a, _ in sorted(parts)]
    assert len(sequences) <= 1.05 * sum(r.length for r in got) / 64 + 1


def test_licences_are_found_by_name_and_notice(spark):
    rows = ["Under the MIT-License.\nMIT license", "all RIGHTS\nreserved", "x\nAll rights reserved!", None, "",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation", "gnu general public licenses"]
    got = by_id(licenses.scan_licences(documents(spark, rows)))
    found = [(got[n * 3 + 1].n_named, got[n * 3 + 1].first_word, got[n * 3 + 1].last_word,
              got[n * 3 + 1].labels) for n in range(len(rows))]
    assert found == [(2, 2, 4, ["mit"]), *[(0, None, None, ["all-rights-reserved"])] * 2,
                     (0, None, None, []), (0, None, None, []), (0, None, None, ["mit"]), (0, None, None, [])]


def test_notices_are_found_across_lines_but_not_in_scattered_words(spark):
    notice = ("# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software "
              "and associated\n# documentation files (the \"Software\"), to deal")
    rows = ["word " * n + notice + " word" * 50 for n in (0, 1, 35, 36, 71, 200)] + [
        "all of them " + "x " * 30 + "rights " + "x " * 30 + "reserved", "x " * 99 + "All rights reserved."]
    got = by_id(licenses.scan_licences(documents(spark, rows)))
    assert [got[n * 3 + 1].labels for n in range(len(rows))] == [["mit"]] * 6 + [[], ["all-rights-reserved"]]
    assert all(got[n * 3 + 1].score == 1 for n in range(6))


def test_notices_match_brute_force(spark):
    rng, notices = random.Random(11), [(label, words(text)) for label, text in licenses.TEMPLATES]
    rows = [None, "", "reserved"]
    for _ in range(150):
        # A damaged notice between other words, with line breaks anywhere.
        text = [w for w in rng.choice(notices)[1] if rng.random() < 0.93]
        for _ in range(rng.randrange(4)):
            text.insert(rng.randrange(len(text) + 1), rng.choice(["of", "the", "x"]))
        text = ["y"] * rng.randrange(60) + text + rng.choices(["all", "rights", "license", "y"], k=rng.randrange(40))
        rows.append("".join(w + rng.choice([" ", " ", "\n", ", "]) for w in text))
    got = by_id(licenses.scan_licences(documents(spark, rows)))
    for n, row in enumerate(rows):
        have, line = words(row), f" {' '.join(words(row))} "
        want = {label for phrase, label in licenses.PHRASES.items() if f" {phrase} " in line}
        for label, notice in notices:
            width = math.ceil(len(notice) / licenses.CONTAINMENT - 1e-9)
            least = math.ceil(len(set(notice)) * licenses.CONTAINMENT - 1e-9)
            if any(len(set(have[i:i + width]) & set(notice)) >= least for i in range(len(have))):
                want.add(label)
        assert got[n * 3 + 1].labels == sorted(want), row


def test_pseudonyms_keep_format_and_can_be_undone(spark):
    # All values are made up for the test.
    text = ('Card 4952935900253052, not 4952935900253053; mail jo.12@example.com, +1 (864) 555-0113, 10.1.2.33, '
            'token = "ab12cd34ef56ab12cd34ef56", GB82 WEST 1234 5698 7654 32, 2024-02-29, 30.02.2024, 123-45-6789')
    docs = documents(spark, [text, "again 4952-9359-0025-3052", None, "", "Version 2.0"]).withColumnRenamed(
        "set_id", "pseudonyms")
    got = by_id(pseudonyms.pseudonymise(docs, "key"))
    new, keyed = got[1].text, pseudonyms.Permutation(b"key")
    assert pseudonyms.replace_personal_data(new, keyed, back=True)[0] == text
    assert [p.kind for p in got[1].pseudonyms] == ["card", "email", "phone", "ip", "secret", "iban", "date", "ssn"]
    assert all(text[p.start:p.start + p.length] != new[p.start:p.start + p.length] for p in got[1].pseudonyms)
    card = new[5:21]
    assert pseudonyms.luhn_digit(card[:-1]) == card[-1] and got[4].text.replace("-", "") == f"again {card}"
    assert (got[7].text, got[10].text, got[13].text, got[13].bucket) == (None, "", "Version 2.0", 4)


@pytest.mark.parametrize("iban", ["ES91 2100 0418 4502 0005 1332", "BE68539007547034", "GB82 WEST 1234 5698 7654 32"])
@pytest.mark.parametrize("after", [" was", " to be paid", " 12", ", then", ""])
def test_ibans_end_before_the_next_word(iban, after):
    # The numbers are made up for the test.
    keyed = pseudonyms.Permutation(b"k")
    new, spans = pseudonyms.replace_personal_data(f"From {iban}{after}", keyed)
    assert spans == [{"kind": "iban", "start": 5, "length": len(iban)}]
    assert new.endswith(after) and iban not in new
    assert pseudonyms.replace_personal_data(new, keyed, back=True)[0] == f"From {iban}{after}"


def test_permutation_covers_its_range_without_fixed_points():
    keyed = pseudonyms.Permutation(b"k")
    moved = [keyed.move(i, 97, "x") for i in range(97)]
    assert sorted(moved) == list(range(97)) and all(i != m for i, m in enumerate(moved))


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id int, text string")
    for result in (ngram_join.similar_documents(docs), repeats.without_repeats(docs),
                   language_model.score_texts(docs), licenses.scan_licences(docs), pseudonyms.pseudonymise(docs, "k"),
                   phrase_index.contamination(docs, items, run_folder(spark, "test-index"))):
        assert result.count() == 0
