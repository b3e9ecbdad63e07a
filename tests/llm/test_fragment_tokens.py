"""Token ids of fragments against those of the library for whole texts."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from cadenza.llm import fragment_tokens


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(fragment_tokens.tokenizer_file())


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of letters, contractions, blanks of all kinds, signs, other scripts and a special token."""
    parts = [*"abeIl's t'tre", *" \n\t\r\x1f\x85  　 ", *"éß日本١٢3#!\"'-_.<|>", "<|endoftext|>", "'s", "'re", " '", "\U0001f600", "\x00", "é"]
    rng = random.Random(3)
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(5000)] + [None, "", "word " * 30_000]


def test_ids_are_those_of_whole_texts(library, texts):
    found = fragment_tokens.fragment_encoder(fragment_tokens.tokenizer_file()).encode(pa.array(texts))
    for text, ids in zip(texts, found):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_any_ids_decode_as_in_the_library(library):
    encoder, rng = fragment_tokens.fragment_encoder(fragment_tokens.tokenizer_file()), random.Random(4)
    for _ in range(2000):
        ids = [rng.randrange(len(encoder.pieces)) for _ in range(6)]
        assert encoder.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_long_runs_of_blanks(library):
    text = "a" + " " * 2_000_000 + "b"
    found = fragment_tokens.fragment_encoder(fragment_tokens.tokenizer_file()).encode(pa.array([text]))
    assert np.frombuffer(found[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_round_trip_of_documents(spark, library, texts):
    rows = [(i % 4990, text, "clash") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    found = sorted(tuple(row) for row in fragment_tokens.round_trip(docs).collect())
    wanted = []
    for doc_id, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        packed = np.array(ids, "<u4").tobytes()
        wanted.append((doc_id, len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert found == sorted(wanted)
    decoded = fragment_tokens.decode_documents(fragment_tokens.encode_documents(docs)).collect()
    assert sorted(tuple(row) for row in decoded) == sorted((doc_id, text or "") for doc_id, text, _ in rows)
    assert fragment_tokens.round_trip(docs.where("doc_id is null")).count() == 0
