"""Byte-level BPE token ids of whole texts, and their bytes back from the ids.

The tiktoken library encodes with a local rank file.  Long texts are encoded in parts, cut only
where the split pattern always ends a match, so the ids are those of the whole text.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cadenza.llm.texts import filled, read_table, slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PART_CHARS = 1 << 16

# No match of the pattern holds white space after another character, so each one ends here.
_SAFE_CUT = re.compile(r"(?<=[^\s\x1c-\x1f\x85])(?=[ \n])")
# The pattern takes all of such a run as one match, but for the last blank before another character.  The
# library can't match runs of a million blanks itself.
_LONG_BLANKS = re.compile(r"[^\S\x1c-\x1f]{10000,}")


def rank_file(path: str | None = None) -> str:
    """The rank file's path: as given, or the default file in the folder TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


@functools.lru_cache(maxsize=4)
def encoding(path: str, pattern: str = SPLIT_PATTERN):
    """The encoding of a rank file; each worker process reads it once."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """The text in parts of about ``size`` characters, cut between matches of the pattern."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode(text: str, path: str) -> list[int]:
    encoder = encoding(path)
    if len(text) <= PART_CHARS:
        return encoder.encode_ordinary(text)
    ids, start = [], 0
    for blanks in _LONG_BLANKS.finditer(text):
        end = blanks.end() - (blanks.end() < len(text))
        ids += [token for part in parts(text[start : blanks.start()]) for token in encoder.encode_ordinary(part)]
        ids += encoding(path, r"(?s).+").encode_ordinary(text[blanks.start() : end])
        start = end
    return ids + [token for part in parts(text[start:]) for token in encoder.encode_ordinary(part)]


def decode(ids: list[int], path: str) -> bytes:
    """The bytes that the ids stand for; they need not be valid text."""
    return encoding(path).decode_bytes(ids)


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of each whole text; null and empty texts have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = rank_file(path)
        for batch in slices(batches):
            ids = pa.array([encode(text, file) for text in filled(batch["text"]).to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), ids], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_documents(tokens: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id`` and ``content``, the bytes of each row's ``ids``; null ids give none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = rank_file(path)
        for batch in batches:
            content = pa.array([decode(ids or [], file) for ids in batch["ids"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], content], ["doc_id", "content"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, content binary")


def round_trip(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Per document the number of its tokens and digests of the ids and of the decoded bytes.

    Encodes and decodes in one pass over the texts, so no ids are stored.  ``ids_sha256`` is the
    SHA-256 of the decimal ids joined by commas, ``decoded_sha256`` that of the decoded bytes; a
    null text counts as empty.  Repeated rows give repeated results; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = rank_file(path)
        decimals = [str(token) for token in range(encoding(file).n_vocab)]
        for batch in slices(batches):
            counts, ids_digests, text_digests = [], [], []
            for text in filled(batch["text"]).to_pylist():
                ids = encode(text, file)
                counts.append(len(ids))
                ids_digests.append(hashlib.sha256(",".join(map(decimals.__getitem__, ids)).encode()).hexdigest())
                text_digests.append(hashlib.sha256(decode(ids, file)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_digests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode and decode every text of ``documents``."""
    return round_trip(read_table(spark, source_dir, "documents"))
