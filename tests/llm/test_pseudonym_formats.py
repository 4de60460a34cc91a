"""Personal data in unusual letters, long texts and several ways of writing. All
numbers and addresses are made up for the tests."""

from __future__ import annotations

import random
import time

import pytest

from capsight.llm import jobs
from capsight.llm.pseudonyms import Permutation, luhn_digit, pseudonymise, replace_personal_data

KEYED = Permutation(b"key")


@pytest.mark.parametrize("text", [
    "AB12 İSTA NBUL 1234", "ısmail@example.com", "GB82 WEſT 1234 5698 7654 32", "Kelvin@example.com",
    "card ٤٩٥٢935900253052", "café@example.com", "+44 ٢٠ 7946 0958", "a@b", "@@@@a@b.c@"])
def test_letters_beyond_ascii_stay_and_all_can_be_undone(text):
    new, spans = replace_personal_data(text, KEYED)
    assert len(new) == len(text) and replace_personal_data(new, KEYED, back=True)[0] == text
    assert [c for c in new if not c.isascii()] == [c for c in text if not c.isascii()]


@pytest.mark.parametrize("part", ["%20", "a.", "1-", "12.", "+1", "ab12", "a@", "GB82", "(864)", "token = \"", "1" * 9 + " "])
def test_long_texts_take_time_in_proportion(part):
    text = part * (1_000_000 // len(part))
    start = time.process_time()
    replace_personal_data(text, KEYED)
    assert time.process_time() - start < 20


def test_one_phone_number_has_one_pseudonym():
    def digits(number):
        return "".join(filter(str.isdigit, replace_personal_data(f"call {number}!", KEYED)[0]))
    british = {digits(n) for n in ("+44 20 7946 0958", "+442079460958", "+44-20-7946-0958", "+44 (20) 7946 0958")}
    assert len(british) == 1 and british != {"442079460958"} and min(british).startswith("44")
    home = {digits(n)[-10:] for n in ("(864) 555-0113", "864-555-0113", "864.555.0113", "+1 (864) 555-0113", "+18645550113")}
    assert len(home) == 1 and home != {"8645550113"}


def test_values_of_random_texts_against_a_plain_search(spark):
    """Valid card numbers are found wherever they stand, and nothing else changes."""
    rng, rows = random.Random(2), []
    for i in range(200):
        words = [rng.choice(["ok", "v1.2", "3 of 4", "x-y", "No. 17", "über"]) for _ in range(12)]
        cards = []
        for _ in range(rng.randrange(3)):
            card = "4" + "".join(rng.choice("0123456789") for _ in range(14))
            cards.append(card + luhn_digit(card))
            words.insert(rng.randrange(12), cards[-1])
        rows.append((i, " ".join(words), cards))
    found = {r.doc_id: r.text for r in pseudonymise(spark.createDataFrame(
        [r[:2] for r in rows], "doc_id long, text string"), "key").collect()}
    for i, text, cards in rows:
        for card in cards:
            new = KEYED.characters(card[:-1], "card")
            text = text.replace(card, new + luhn_digit(new))
        assert found[i] == text


def test_sessions_without_a_key_get_a_random_one(spark):
    name, before = "spark.capsight.pseudonym.key", spark.conf.get("spark.capsight.pseudonym.key", None)
    spark.conf.unset(name)
    key = jobs.pseudonym_key(spark)
    assert len(key) == 64 and jobs.pseudonym_key(spark) == key
    spark.conf.unset(name)
    assert jobs.pseudonym_key(spark) != key
    if before:
        spark.conf.set(name, before)
