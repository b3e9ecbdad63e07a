"""Removal of repeated passages against windows of words, looked up one by one."""

import random
from collections import defaultdict

import pytest

from cadenza.llm import repeated_spans

LONG, SHORT = 51, 20


def windows(texts, size):
    """Every window of ``size`` words and the places that have it."""
    found = defaultdict(list)
    for name, text in texts.items():
        words = text.split()
        for start in range(len(words) - size + 1):
            found[tuple(word.strip(".") for word in words[start : start + size])].append((name, start))
    return found


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: words that occur once, and passages of 51 to 90 words that several texts share."""
    rng, number = random.Random(6), iter(range(10**9))

    def words(n):
        return [f"w{next(number)}" + "." * (rng.random() < 0.08) for _ in range(n)]

    passages = [words(rng.randint(51, 90)) for _ in range(12)]
    out = {}
    for name in range(150):
        parts = [words(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 2)):
            parts += [rng.choice(passages), words(rng.randint(0, 60))]
        out[name] = " ".join(word for part in parts for word in part)
    return out


def test_no_long_passage_stays_twice_and_unique_words_stay(spark, texts):
    table = spark.createDataFrame([(*row, "clash") for row in texts.items()], "doc_id long, text string, hash string").repartition(4)
    found = {row["doc_id"]: row["text"] for row in repeated_spans.remove_repeats(table).collect()}
    assert found.keys() == texts.keys()
    assert any(len(places) > 1 for places in windows(texts, LONG).values())
    assert all(len(places) == 1 for places in windows(found, LONG).values())
    removable = defaultdict(set)
    for places in windows(texts, SHORT).values():
        for name, start in sorted(places)[1:]:
            removable[name] |= set(range(start, start + SHORT))
    for name, text in texts.items():
        kept = {word.strip(".") for word in found[name].split()}
        assert {word.strip(".") for place, word in enumerate(text.split()) if place not in removable[name]} <= kept


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark):
    unique = [" ".join(f"{name}{i}" for i in range(330)) for name in "abc"]
    passage = " ".join(f"p{i}" for i in range(80))
    rows = [(1, f"{unique[0]} {passage}"), (2, unique[1]), (2, f"{passage} {unique[2]}"), (2, unique[1]), (3, None), (None, passage)]
    found = [tuple(row) for row in repeated_spans.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(found, key=str) == sorted([*rows[:2], (2, next(text for name, text in found if name == 2 and "c5 " in text)), *rows[3:]], key=str)
    shorter = next(text for name, text in found if name == 2 and "c5 " in text)
    assert shorter.endswith(unique[2]) and len(shorter) < len(unique[2]) + 13 * 4
