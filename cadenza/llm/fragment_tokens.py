"""Byte-level BPE token ids of whole texts, encoded fragment by fragment, and texts back from ids.

A merge can only join two bytes that stand side by side in some token.  Where a text has a pair of
bytes that no token holds, every encoding has a boundary, so the text is cut there and the fragments
are encoded on their own.  Most fragments are single words that recur, and each distinct one is
encoded once.  The tokenizers library encodes with a local file.
"""

from __future__ import annotations

import functools
import hashlib
import os
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cadenza.llm.texts import read_table, slices, utf8_bytes

TOKENIZER_FILE = "byte_bpe_50k.json"
# The library splits words from these before it encodes, so they hold no boundary.
CONTRACTIONS = ["'s", "'t", "'re", "'ve", "'m", "'ll", "'d"]
# Longer fragments seldom recur and aren't remembered.
KNOWN_BYTES = 64
KNOWN_FRAGMENTS = 1_000_000


def tokenizer_file(path: str | None = None) -> str:
    """The tokenizer's path: as given, or the default file in the folder TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _letter_bytes() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary.

    Visible Latin-1 characters stand for their own byte, the others for letters from 256 on in turn.
    """
    visible = [byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + k): byte for k, byte in enumerate(hidden)}


class FragmentEncoder:
    """Encodes and decodes with a byte-level BPE tokenizer file without a normaliser."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = {number: token.content.encode() for number, token in self.tokenizer.get_added_tokens_decoder().items()}
        letters = _letter_bytes()
        tokens = {number: bytes(letters[letter] for letter in token) for token, number in self.tokenizer.get_vocab(with_added_tokens=False).items()}
        self.pieces = [b""] * (max(tokens | added) + 1)
        for number, token in (tokens | added).items():
            self.pieces[number] = token
        self.boundary = _boundaries([*self.pieces, *(word.encode() for word in CONTRACTIONS)])
        self.blank_end = _blank_ends()
        self.known: dict[str, bytes] = {}

    def cuts(self, raw: np.ndarray) -> np.ndarray:
        """The places in the bytes of one or more texts where a boundary is certain."""
        pair = raw[:-1].astype(np.uint16) << 8 | raw[1:]
        found = np.flatnonzero(self.boundary[pair]) + 1
        # How blanks are split depends on the character after them, so both stay together.
        before = np.where(found > 1, pair[found - 2], raw[found - 1])
        return found[~self.blank_end[before]]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text, packed as little-endian unsigned 32-bit integers; null counts as empty."""
        raw, bounds = utf8_bytes(texts)
        cut = np.zeros(len(raw) + 1, bool)
        cut[self.cuts(raw)] = cut[bounds] = True
        cuts = np.flatnonzero(cut)
        places = pa.py_buffer(cuts.astype(np.int64).tobytes())
        fragments = pa.LargeStringArray.from_buffers(len(cuts) - 1, places, pa.py_buffer(raw)).dictionary_encode()
        distinct = fragments.dictionary.to_pylist()
        found = [self.known.get(fragment) for fragment in distinct]
        missing = [fragment for fragment, ids in zip(distinct, found) if ids is None]
        new = iter(self._encode_new(missing))
        found = [next(new) if ids is None else ids for ids in found]
        index, first = fragments.indices.to_numpy(), np.searchsorted(cuts, bounds).tolist()
        return [b"".join([found[i] for i in index[start:end].tolist()]) for start, end in zip(first, first[1:])]

    def _encode_new(self, fragments: list[str]) -> list[bytes]:
        out = []
        for start in range(0, len(fragments), 10_000):
            part = fragments[start : start + 10_000]
            out += [np.array(found.ids, "<u4").tobytes() for found in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
        if len(self.known) + len(fragments) > KNOWN_FRAGMENTS:
            self.known.clear()
        self.known.update((fragment, ids) for fragment, ids in zip(fragments, out) if len(fragment) <= KNOWN_BYTES)
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, special tokens included; bytes that are no text become U+FFFD."""
        return b"".join([self.pieces[number] for number in ids]).decode("utf-8", "replace")


def _boundaries(tokens: list[bytes]) -> np.ndarray:
    """For every pair of bytes whether a text may be cut between them."""
    joined = np.frombuffer(b"".join(tokens), np.uint8).astype(np.uint16)
    ends = np.cumsum([len(token) for token in tokens])
    inside = np.ones(len(joined), bool)
    inside[ends[ends > 0] - 1] = False
    within = np.flatnonzero(inside)
    free = np.ones(1 << 16, bool)
    free[joined[within] << 8 | joined[within + 1]] = False
    second = np.arange(1 << 16) & 0xFF
    # Neither inside a character, nor before an apostrophe: alone it could start a contraction.
    return free & ((second & 0xC0) != 0x80) & (second != ord("'"))


def _blank_ends() -> np.ndarray:
    """For every pair of bytes whether they end a white-space character."""
    ends = np.zeros(1 << 16, bool)
    for blank in filter(str.isspace, map(chr, range(sys.maxunicode + 1))):
        raw = blank.encode()
        if len(raw) == 1:
            ends[raw[0] :: 256] = True
        else:
            ends[raw[-2] << 8 | raw[-1]] = True
    return ends


@functools.lru_cache(maxsize=2)
def fragment_encoder(path: str) -> FragmentEncoder:
    """The encoder of a file; each worker process builds it once."""
    return FragmentEncoder(path)


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of each whole text; null and empty texts have none.

    Repeated rows give repeated results; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = fragment_encoder(tokenizer_file(path))
        for batch in slices(batches):
            ids = [np.frombuffer(packed, "<u4").astype(np.int32) for packed in encoder.encode(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_documents(tokens: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id`` and ``text``, the text of each row's ``ids``; null ids give an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = fragment_encoder(tokenizer_file(path))
        for batch in batches:
            texts = pa.array([encoder.decode(ids or []) for ids in batch["ids"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], texts], ["doc_id", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def round_trip(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Per document the number of its tokens and digests of the ids and of the decoded text.

    Encodes and decodes in one pass over the texts, so no ids are stored.  ``ids_sha256`` is the SHA-256
    of the ids as little-endian unsigned 32-bit integers, ``decoded_sha256`` that of the decoded text in
    UTF-8.  A null text counts as empty.  Repeated rows give repeated results; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = fragment_encoder(tokenizer_file(path))
        for batch in slices(batches):
            packed = encoder.encode(batch["text"])
            texts = (encoder.decode(np.frombuffer(ids, "<u4").tolist()) for ids in packed)
            columns = [
                batch["doc_id"].cast(pa.int64()),
                pa.array([len(ids) // 4 for ids in packed], pa.int64()),
                pa.array([hashlib.sha256(ids).hexdigest() for ids in packed], pa.string()),
                pa.array([hashlib.sha256(text.encode()).hexdigest() for text in texts], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def fragment_token_digests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode and decode every text of ``documents``."""
    return round_trip(read_table(spark, source_dir, "documents"))
