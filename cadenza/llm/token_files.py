"""Token ids of a corpus in compressed files, in document order.

A token store is a folder with two Parquet tables.  ``frequencies`` has the share of every token id,
one table for the whole store.  ``blocks`` has runs of whole documents, each coded on its own by a
range asymmetric numeral system: many interleaved states (lanes) share one stream of words.
Checkpoints of all states let a reader start in the middle of a block, so its segments decode side
by side; a checksum guards each block.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.texts import filled, read_table, slices
from cadenza.storage import fresh_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
BLOCK_IDS = 1 << 18
MAX_LANES = 1024
SEGMENT_STEPS = 64
# Shares are counted in parts of 2**SHARE_BITS; states stay from 2**31 up to 2**63.
SHARE_BITS = 20
LOWEST = np.uint64(1 << 31)
CACHED_WORDS = 1_000_000
# Texts whose words are looked up together.
ENCODED_BYTES = 16 << 20

_HEADER = struct.Struct("<4sIIII")


def tokenizer_file(path: str | None = None) -> str:
    """The tokenizer's path: as given, or the default file in the folder TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordEncoder:
    """Token ids of texts for a tokenizer that never joins characters across white space.

    Every distinct run of characters between blanks is encoded once per slice of texts.  If the tokenizer
    only splits by a pattern, words of simple characters are split here, all at once, and only pieces not
    seen before go to the library's model.  Up to ``CACHED_WORDS`` pieces, and as many other words, are remembered.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.kind = id_type(self.tokenizer.get_vocab_size())
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.other = self.pattern = None
        steps = (json.loads(self.tokenizer.to_str())["pre_tokenizer"] or {}).get("pretokenizers", [])
        plain = [step["type"] for step in steps] == ["Split", "ByteLevel"] and steps[0]["invert"] and not steps[1]["use_regex"]
        normal = self.tokenizer.normalizer
        plain = plain and "Regex" in steps[0]["pattern"] and normal is not None and normal.normalize_str("A bC") == "a bc"
        # Tokens that end a piece have a suffix, so the ids of many pieces can be told apart in one run.
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        if plain and suffix and all(byte + end in vocabulary for byte in pre_tokenizers.ByteLevel.alphabet() for end in ("", suffix)):
            self.pattern = steps[0]["pattern"]["Regex"]
            simple = self._simple_characters()
            if simple and len(self._cut(pa.array([suffix]))[0]) > 2:
                # Names of added tokens are left to the library, in any case: it may look for them in the lower-cased text.
                special = [f"(?i:{re.escape(token.content)})" for token in self.tokenizer.get_added_tokens_decoder().values()]
                self.other = "|".join([f"[^{re.escape(simple)}]", *special])
            self.model = Tokenizer(self.tokenizer.model)
            self.model.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.CharDelimiterSplit(" "), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
            self.last = np.zeros(max(vocabulary.values()) + 1, bool)
            self.last[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True

    def _cut(self, words: pa.Array) -> pa.Array:
        """The pieces of each word in lower case, and an empty one at the end."""
        return pc.split_pattern(pc.replace_substring_regex(pc.utf8_lower(words), self.pattern, r"\0 "), " ")

    def _simple_characters(self) -> str:
        """The characters that the tokenizer only lower-cases and that are a piece on their own.

        Below U+0300 no character combines with another.
        """
        chars = [char for char in map(chr, range(0x21, 0x300)) if char.isprintable()]
        try:
            cut = self._cut(pa.array(chars)).to_pylist()
        except pa.ArrowInvalid:  # The pattern has parts that Arrow does not know.
            return ""
        return "".join(char for char, pieces in zip(chars, cut) if pieces == [self.tokenizer.normalizer.normalize_str(char), ""] and max(pieces[0]) < "\u0300")

    def _recalled(self, known: dict[str, bytes], names: pa.Array, encode: Callable[[list[str]], list[bytes]]) -> pa.Array:
        """The ids of ``names`` as ``known``; those not seen before are encoded and remembered."""
        texts = names.to_numpy(zero_copy_only=False).tolist()
        found = list(map(known.get, texts))
        missing = [text for text, ids in zip(texts, found) if ids is None]
        if len(known) + len(missing) > CACHED_WORDS:
            known.clear()
        new = [ids for start in range(0, len(missing), 10_000) for ids in encode(missing[start : start + 10_000])]
        known.update(zip(missing, new, strict=True))
        fresh = iter(new)
        return pa.array([next(fresh) if ids is None else ids for ids in found], pa.large_binary())

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        ids = np.array(self.model.encode_batch_fast([" ".join(pieces)], add_special_tokens=False)[0].ids, self.kind)
        return runs(ids, np.concatenate([[0], np.flatnonzero(self.last[ids]) + 1])).to_numpy(zero_copy_only=False).tolist()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        return [np.array(found.ids, self.kind).tobytes() for found in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _simple_words(self, words: pa.Array) -> pa.Array:
        """The ids of words of simple characters."""
        cut = self._cut(words)
        pieces = cut.flatten().dictionary_encode()
        self.pieces[""] = b""
        return joined(self._recalled(self.pieces, pieces.dictionary, self._encode_pieces).take(pieces.indices), np.cumsum(pc.list_value_length(cut).to_numpy()))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, ``end_id`` after each, as one array; and the bounds of each text in it."""
        split = pc.split_pattern(pc.replace_substring(filled(texts), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary
        other = pc.match_substring_regex(distinct, self.other) if self.other else pa.array(np.ones(len(distinct), bool))
        found = [self._recalled(self.words, distinct.filter(other), self._encode_words), pa.array([np.array([end_id], self.kind).tobytes()], pa.large_binary())]
        if self.other:
            found.insert(0, self._simple_words(distinct.filter(pc.invert(other))))
        place = np.empty(len(distinct), np.int32)
        place[np.argsort(other.to_numpy(zero_copy_only=False), kind="stable")] = np.arange(len(distinct))
        # The end id follows each text's last word like one more word.
        last = np.cumsum(pc.list_value_length(split).to_numpy())
        ids = pa.concat_arrays(found).take(pa.array(np.insert(place[words.indices.to_numpy()], last, len(distinct))))
        _, places, data = joined(ids, last + np.arange(1, len(last) + 1)).buffers()
        bounds = np.frombuffer(places, np.int64) // np.dtype(self.kind).itemsize
        return np.frombuffer(data, self.kind, bounds[-1]), bounds


@functools.lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def vocabulary_size(path: str) -> int:
    return word_encoder(path).tokenizer.get_vocab_size()


def encode_texts(docs: DataFrame, path: str | None = None, end_id: int = END_ID) -> DataFrame:
    """``doc_id`` and ``ids`` (packed as unsigned 16-bit integers if all fit, else 32-bit) of every text.

    Further rows, without ``ids``, hold in ``counts`` how often each token id occurred in a part of the texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file(path))
        size = encoder.tokenizer.get_vocab_size()
        counts = np.zeros(size, np.int64)
        names = ["doc_id", "ids", "counts"]
        for batch in slices(batches, size=ENCODED_BYTES):
            ids, bounds = encoder.encode(batch["text"], end_id)
            counts += np.bincount(ids, minlength=size)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), packed(ids, bounds), pa.nulls(batch.num_rows, pa.binary())], names)
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array([counts.tobytes()], pa.binary())], names)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, counts binary")


def id_type(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def runs(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One large binary value per run of ids: their bytes."""
    places = pa.py_buffer((ids.itemsize * bounds).astype(np.int64))
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, places, pa.py_buffer(np.ascontiguousarray(ids))])


def joined(values: pa.Array, ends: np.ndarray) -> pa.Array:
    """Large binary values joined to longer ones; ``ends`` are the places after the last value of each."""
    _, places, data = values.buffers()
    own = np.frombuffer(places, np.int64)[np.concatenate([[0], ends])]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(own), data])


def packed(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value per text: the bytes of its ids."""
    return pc.cast(runs(ids, bounds), pa.binary())


class Shares:
    """The share of each token id and the slots of the number range that it owns."""

    def __init__(self, shares: np.ndarray):
        self.share = shares.astype(np.uint64)
        self.start = np.concatenate([[0], np.cumsum(shares)[:-1]]).astype(np.uint64)
        self.owner = np.repeat(np.arange(len(shares), dtype=id_type(len(shares))), shares)
        self.filler = int(shares.argmax())

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> Shares:
        """Shares in proportion to the counts; every id gets at least one part, so any can be coded."""
        size = 1 << SHARE_BITS
        if len(counts) > size // 2:
            raise ValueError(f"at most {size // 2} token ids can be coded")
        shares = 1 + (counts * ((size - len(counts)) / max(1, counts.sum()))).astype(np.int64)
        shares[counts.argmax()] += size - shares.sum()
        return cls(shares)


def encode_block(ids: np.ndarray, shares: Shares) -> bytes:
    """Code the ids; id number i goes to lane i modulo the number of lanes."""
    n = len(ids)
    lanes = min(MAX_LANES, 1 << max(0, (n // SEGMENT_STEPS).bit_length() - 1))
    steps = -(-n // lanes)
    grid = np.full(steps * lanes, shares.filler, np.int64)
    grid[:n] = ids
    grid = grid.reshape(steps, lanes)
    share, start = shares.share[grid], shares.start[grid]
    limit = share << np.uint64(63 - SHARE_BITS)
    state = np.full(lanes, LOWEST, np.uint64)
    segments = -(-steps // SEGMENT_STEPS)
    checkpoints = np.zeros((segments, lanes), np.uint64)
    words: list[np.ndarray] = [np.zeros(0, np.uint32)] * steps
    # The last id is coded first, so that reading goes forward.
    for t in range(steps - 1, -1, -1):
        full = state >= limit[t]
        words[t] = state[full].astype(np.uint32)
        state = state >> (full.astype(np.uint64) << np.uint64(5))
        whole = state // share[t]
        state = (whole << np.uint64(SHARE_BITS)) + (state - whole * share[t]) + start[t]
        if t % SEGMENT_STEPS == 0:
            checkpoints[t // SEGMENT_STEPS] = state
    sizes = np.concatenate([[0], np.cumsum([len(w) for w in words])])
    body = [checkpoints.astype("<u8").tobytes(), sizes[:-1:SEGMENT_STEPS].astype("<u4").tobytes(), *(w.astype("<u4").tobytes() for w in words)]
    return _HEADER.pack(b"RANS", n, lanes, segments, zlib.crc32(ids.astype("<u4").tobytes())) + b"".join(body)


def decode_block(data: bytes, shares: Shares) -> np.ndarray:
    """The ids of a block; all of its segments advance together, each from its checkpoint."""
    magic, n, lanes, segments, checksum = _HEADER.unpack_from(data)
    if magic != b"RANS":
        raise ValueError("not a block of token ids")
    at = _HEADER.size
    state = np.frombuffer(data, "<u8", segments * lanes, at).reshape(segments, lanes).astype(np.uint64)
    place = np.frombuffer(data, "<u4", segments, at + 8 * state.size).astype(np.int64)
    words = np.frombuffer(data, "<u4", offset=at + 8 * state.size + 4 * segments)
    steps = -(-n // lanes)
    found = np.zeros((segments, SEGMENT_STEPS, lanes), shares.owner.dtype)
    last = steps - (segments - 1) * SEGMENT_STEPS
    for k in range(min(SEGMENT_STEPS, steps)):
        live = segments if k < last else segments - 1
        own = state[:live]
        slot = own & np.uint64((1 << SHARE_BITS) - 1)
        token = shares.owner[slot]
        found[:live, k] = token
        own = shares.share[token] * (own >> np.uint64(SHARE_BITS)) + slot - shares.start[token]
        # Each segment's lanes that ran low take its next words, in order.
        short = np.flatnonzero(own < LOWEST)
        ends = np.searchsorted(short, lanes * np.arange(1, live + 1))
        taken = np.diff(ends, prepend=0)
        word = np.repeat(place[:live] - ends + taken, taken) + np.arange(len(short))
        flat = own.reshape(-1)
        flat[short] = (flat[short] << np.uint64(32)) | words[np.minimum(word, len(words) - 1)]
        place[:live] += taken
        state[:live] = own
    ids = found.reshape(-1)[:n]
    if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
        raise ValueError("a block of token ids is damaged")
    return ids


def write_token_store(docs: DataFrame, folder: str, path: str | None = None, end_id: int = END_ID) -> None:
    """Encode every text of ``docs`` and store the ids under ``folder``, in ascending ``doc_id``.

    A null text counts as empty and has only the end id.  Rows with a null id come first; rows that
    share an id keep together.  Other columns are ignored.
    """
    spark = docs.sparkSession
    size = vocabulary_size(tokenizer_file(path))
    kind = id_type(size)
    staged = f"{fresh_dir(spark, 'token-ids')}/ids"
    encode_texts(docs, path, end_id).write.option("compression", "zstd").parquet(staged)
    written = spark.read.parquet(staged)
    tokens = written.where("ids is not null").select("doc_id", "ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for counts in batch["counts"]:
                total += np.frombuffer(counts.as_py(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size), pa.int32()), pa.array(total)], ["id", "n"])

    # One row per token id of the vocabulary.
    counted = written.where("counts is not null").select("counts").mapInArrow(count, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(size, np.int64)
    counts[counted["id"]] = counted["n"]
    shares = Shares.of_counts(counts)
    spark.createDataFrame(pa.table({"id": np.arange(size), "share": shares.share.astype(np.int64)})).write.parquet(f"{folder}/frequencies")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block = TaskContext.get().partitionId(), 0
        ids: list[np.ndarray] = []
        names: list[int | None] = []

        def flush() -> pa.RecordBatch:
            whole = np.concatenate(ids)
            lengths = pa.array([[len(x) for x in ids]], pa.list_(pa.int32()))
            columns = [pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([len(whole)], pa.int64()), pa.array([names], pa.list_(pa.int64())), lengths, pa.array([encode_block(whole, shares)], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["part", "block", "n_ids", "doc_ids", "lengths", "data"])

        held = 0
        for batch in batches:
            for name, data in zip(batch["doc_id"].to_pylist(), batch["ids"]):
                ids.append(np.frombuffer(data.as_py(), kind))
                names.append(name)
                held += len(ids[-1])
                if held >= BLOCK_IDS:
                    yield flush()
                    ids, names, held, block = [], [], 0, block + 1
        if ids:
            yield flush()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = tokens.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "ids")
    blocks = ordered.mapInArrow(run, "part int, block int, n_ids long, doc_ids array<long>, lengths array<int>, data binary")
    blocks.write.option("compression", "uncompressed").parquet(f"{folder}/blocks")


def read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of a token store its ``part`` and ``block``, ``doc_id``, ``offset`` in the block and ``ids``.

    ``ids`` are packed as little-endian unsigned 32-bit integers, the end id last.
    """
    shares = Shares(spark.read.parquet(f"{folder}/frequencies").orderBy("id").toPandas()["share"].to_numpy())
    blocks = spark.read.parquet(f"{folder}/blocks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                own = batch.slice(row, 1)
                ids = decode_block(own["data"][0].as_py(), shares).astype("<u4")
                lengths = own["lengths"].flatten().to_numpy()
                ends = np.cumsum(lengths)
                same = [pa.array(np.full(len(ends), own[c][0].as_py()), pa.int32()) for c in ("part", "block")]
                yield pa.RecordBatch.from_arrays([*same, own["doc_ids"].flatten(), pa.array(ends - lengths, pa.int64()), packed(ids, np.concatenate([[0], ends]))], ["part", "block", "doc_id", "offset", "ids"])

    return blocks.select("part", "block", "doc_ids", "lengths", "data").mapInArrow(run, "part int, block int, doc_id long, offset long, ids binary")


def with_starts(found: DataFrame, folder: str) -> DataFrame:
    """Rows of ``read_blocks`` with ``start``, the ids of all documents before, instead of their place.

    Select what is needed of ``ids`` first: the rows may be shuffled.
    """
    blocks = found.sparkSession.read.parquet(f"{folder}/blocks")
    # One row per part, then one row per block.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("total"))
    parts = parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("block")) - F.col("n_ids")
    starts = blocks.select("part", "block", within.alias("within")).join(parts, "part").select("part", "block", (F.col("before") + F.col("within")).alias("first"))
    return found.join(starts, ["part", "block"]).withColumn("start", F.col("first") + F.col("offset")).drop("part", "block", "offset", "first")


def token_file_digests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the token ids of ``documents``, read the store back and sum up each document."""
    folder = fresh_dir(spark, "token-store")
    write_token_store(read_table(spark, source_dir, "documents"), folder)
    digests = read_blocks(spark, folder).select("part", "block", "offset", "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    return with_starts(digests, folder).select("doc_id", "start", "n_tokens", "ids_crc32")
