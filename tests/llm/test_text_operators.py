"""Tests of the text corpus operators on rows made up for them."""

import hashlib
import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cadenza.llm import byte_tokens, components, fingerprints, languages, mixtures, neighbours, repeated_spans, shingle_join, site_quality, token_files, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Made-up words of two invented languages.
WORDS = {"aa": ["tal", "mora", "venti", "solu", "parika", "dome", "rusta", "lina"], "bb": ["schkopf", "wurgt", "zwebel", "krafft", "hugsch", "dretz", "glumpf", "stroz"]}


def prose(rng: random.Random, lang: str, n: int) -> str:
    words = [rng.choice(WORDS[lang]) + rng.choice(WORDS[lang]) for _ in range(n)]
    return " ".join(w + ("." if i % 9 == 8 else "") for i, w in enumerate(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts of two languages with copies, near copies, a shared passage, and odd rows."""
    rng = random.Random(5)
    rows = [(i, prose(rng, "aa" if i % 2 else "bb", rng.randint(30, 300)), "aa" if i % 2 else "bb", f"s{i % 3}", 0) for i in range(60)]
    near = rows[3][1].split(" ")
    near[10] = "changed"
    passage = prose(rng, "aa", 60) + "."
    rows += [(60, rows[2][1], "bb", "s0", 0), (61, " ".join(near * 1), "aa", "s0", 0)]
    rows += [(70 + i, f"{prose(rng, 'aa', 40)}.\n{passage}\n{prose(rng, 'aa', 40)}.", "aa", "s1", 0) for i in range(4)]
    rows += [(80, None, None, None, None), (81, "", "aa", "s1", 0), (82, "123 !!", None, "s1", 0), (83, "taltal " * 60_000, "aa", "s1", 0), (84, "éé", "aa", "s2", 0)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {row["doc_id"]: row["text"] or "" for row in docs.collect()}


def test_byte_tokens_round_trip(docs, texts):
    found = {row["doc_id"]: row for row in byte_tokens.round_trip(docs).collect()}
    encoder = byte_tokens.encoding(byte_tokens.rank_file())
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = encoder.encode_ordinary(text)
        assert found[doc_id]["n_tokens"] == len(ids)
        assert found[doc_id]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert found[doc_id]["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    decoded = byte_tokens.decode_documents(byte_tokens.encode_documents(docs)).collect()
    assert {row["doc_id"]: bytes(row["content"]).decode() for row in decoded} == texts


def test_long_texts_are_cut_between_matches():
    text = "it's  a\n\n test  of 12 words \n" * 9000
    encoder = byte_tokens.encoding(byte_tokens.rank_file())
    assert "".join(byte_tokens.parts(text)) == text
    assert byte_tokens.encode(text, byte_tokens.rank_file()) == encoder.encode_ordinary(text)


def test_long_runs_of_blanks_are_single_matches():
    path, encoder = byte_tokens.rank_file(), byte_tokens.encoding(byte_tokens.rank_file())
    for run in (" " * 70_000, "\n \t\x85\u3000" * 15_000):
        for text in (run, f"a{run}b", f"{run}'s", f"it's{run}\x1c{run}\n", f"x {run}12{run}"):
            assert byte_tokens.encode(text, path) == encoder.encode_ordinary(text)
    ids = byte_tokens.encode("a" + " " * 2_000_000 + "b", path)
    assert byte_tokens.decode(ids, path) == b"a" + b" " * 2_000_000 + b"b"


def test_token_store_keeps_order_and_ids(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer

    token_files.write_token_store(docs.withColumn("ids", F.lit("clash")), str(tmp_path / "store"))
    found = token_files.with_starts(token_files.read_blocks(spark, str(tmp_path / "store")), str(tmp_path / "store")).orderBy("doc_id").collect()
    tokenizer = Tokenizer.from_file(token_files.tokenizer_file())
    start = 0
    assert [row["doc_id"] for row in found] == sorted(texts)
    for row in found:
        ids = tokenizer.encode(texts[row["doc_id"]], add_special_tokens=False).ids + [token_files.END_ID]
        assert np.frombuffer(bytes(row["ids"]), "<u4").tolist() == ids
        assert row["start"] == start
        start += len(ids)


def test_word_encoder_matches_the_library_on_odd_texts():
    from tokenizers import Tokenizer

    # Made up for the test: blanks of all kinds, contractions, other scripts and the names of special tokens.
    odd = [None, "", "\n", " ", "It's THE dog's 123abc!! won't've", "x\ty\r\nz", "É e\u0301 ß İ", "<|endoftext|> a<|startoftext|>b", "日本 語 12٣", "''s 'll'd", "\x00 \x1f a\x1fb", "end \n"]
    tokenizer = Tokenizer.from_file(token_files.tokenizer_file())
    encoder = token_files.WordEncoder(token_files.tokenizer_file())
    ids, bounds = encoder.encode(pa.array(odd), 2)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [tokenizer.encode(text or "", add_special_tokens=False).ids + [2] for text in odd]
    ids, bounds = encoder.encode(pa.array([], pa.string()), 2)
    assert ids.tolist() == [] and bounds.tolist() == [0]


def test_word_encoder_matches_the_library_on_every_latin_character():
    # Made up for the test: every character below U+0400 on its own, within a word and beside marks.
    texts = [f"{char} a{char}B {char}'s, x{char}{char}1." for char in map(chr, range(0x400))] + ["a</w>b </W>"]
    encoder = token_files.WordEncoder(token_files.tokenizer_file())
    ids, bounds = encoder.encode(pa.array(texts), 2)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [encoder.tokenizer.encode(text, add_special_tokens=False).ids + [2] for text in texts]


def test_word_encoder_leaves_other_normalizers_to_the_library(tmp_path):
    settings = json.loads(Path(token_files.tokenizer_file()).read_text())
    settings["normalizer"] = {"type": "NFKC"}
    (tmp_path / "tokenizer.json").write_text(json.dumps(settings))
    encoder = token_files.WordEncoder(str(tmp_path / "tokenizer.json"))
    ids, bounds = encoder.encode(pa.array(["The ½ DOG, it's"]), 2)
    assert ids.tolist() == encoder.tokenizer.encode("The ½ DOG, it's", add_special_tokens=False).ids + [2]


def test_word_encoder_asks_the_library_only_for_new_pieces():
    encoder = token_files.WordEncoder(token_files.tokenizer_file())
    ids, _ = encoder.encode(pa.array(["größe , été"]), 2)
    # New words of known pieces need neither the tokenizer nor its model.
    encoder.tokenizer = encoder.model = None
    again, _ = encoder.encode(pa.array(["Größe,été", "", "größe,Été"]), 2)
    assert again.tolist() == [*ids.tolist(), 2, *ids.tolist()]


def test_block_codec():
    rng = np.random.default_rng(1)
    for n in (1, 63, 70_000, 300_000):
        ids = np.minimum(rng.geometric(0.01, n), 999)
        shares = token_files.Shares.of_counts(np.bincount(ids, minlength=1000))
        data = token_files.encode_block(ids, shares)
        assert token_files.decode_block(data, shares).tolist() == ids.tolist()
    assert len(data) < 1.3 * n
    with pytest.raises(ValueError):
        token_files.decode_block(data[: len(data) // 2] + bytes([data[len(data) // 2] ^ 1]) + data[len(data) // 2 + 1 :], shares)


def test_languages(docs):
    model = languages.fit_languages(docs)
    found = {row["doc_id"]: row for row in languages.identify_languages(docs, model).collect()}
    assert all(found[i]["lang_pred"] == ("aa" if i % 2 else "bb") for i in range(60))
    assert [found[i]["lang_pred"] for i in (80, 81, 82)] == ["und"] * 3
    mixed = docs.sparkSession.createDataFrame([(1, "talmora ventisolu parikadome rustalina " * 5 + "schkopfwurgt zwebelkrafft hugschdretz " * 5)], "doc_id long, text string")
    assert [span["lang"] for span in languages.identify_languages(mixed, model).first()["spans"]] == ["aa", "bb"]


def test_texts_stay_if_no_language_is_known(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.label_languages(spark, unlabelled, "")
    assert {row["doc_id"] for row in kept.collect()} == {row["doc_id"] for row in docs.collect()} - {80, 81, 82}
    assert kept.where("lang is not null").count() == 0


def test_best_paths_match_brute_force():
    import itertools

    rng = np.random.default_rng(3)
    scores = rng.normal(size=(11, 3)).astype(np.float32)
    first = np.array([0, 5, 5, 11])
    path = languages.best_paths(scores, first, 1.0)
    value = lambda p, s: sum(s[i, k] for i, k in enumerate(p)) - sum(a != b for a, b in zip(p, p[1:]))
    for a, b in zip(first, first[1:]):
        best = max((value(p, scores[a:b]) for p in itertools.product(range(3), repeat=b - a)), default=0)
        assert value(path[a:b].tolist(), scores[a:b]) == pytest.approx(best, abs=1e-4)


def test_toxicity_finds_misspelt_words(spark):
    rng = random.Random(2)
    # An invented insult, made up for this test, marks toxic texts.
    rows = [(i, prose(rng, "aa", 30) + (" grobbelwicht" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    new = [(0, prose(rng, "aa", 30) + " grobbelwicht"), (1, prose(rng, "aa", 30) + " grobelwicht"), (2, prose(rng, "aa", 30)), (3, None), (4, "")]
    scores = {row["doc_id"]: row["score"] for row in toxicity.score_toxicity(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert scores[0] > 0.7 and scores[1] > scores[2] + 0.2 and scores[2] < 0.3
    assert scores[3] == scores[4] == 0


def test_fingerprints(docs, texts):
    found = {row["doc_id"]: row for row in fingerprints.compare_with_edits(docs, fingerprints.fit_rarity(docs)).collect()}
    order = sorted(texts, reverse=True)
    assert found.keys() == texts.keys()
    for doc_id, follower in zip(order, order[1:] + order[:1]):
        text = texts[doc_id]
        edited = text[: len(text) - len(text) // 2] + texts[follower][: len(text) // 2]
        assert found[doc_id]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert found[2]["fingerprint"] == found[60]["fingerprint"] != found[4]["fingerprint"]
    assert np.mean([found[i]["near_edited"] for i in range(60)]) > 0.3 > np.mean([found[i]["near_next"] for i in range(1, 60)])


def test_entropy_levels_match_direct_count():
    raw = np.frombuffer(random.Random(1).randbytes(300) + b"a" * 40, np.uint8) % 7
    found = fingerprints.entropy_levels(raw)
    for i in (0, 17, 200, len(raw) - fingerprints.WINDOW):
        counts = np.bincount(raw[i : i + fingerprints.WINDOW])
        total = fingerprints._TERMS[counts].sum()
        assert found[i] == 255 - int(total) * 255 // int(fingerprints._TERMS[fingerprints.WINDOW])


def test_near_duplicates_match_brute_force(docs, texts):
    import re

    sets = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", text.lower())
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    near = lambda a, b: a != b and bool(sets[a]) and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    found = {row["doc_id"]: row for row in shingle_join.near_duplicates(docs).collect()}
    assert found.keys() == texts.keys()
    for doc_id in texts:
        assert found[doc_id]["n_links"] == sum(near(doc_id, other) for other in texts)
    assert found[60]["class_id"] == 2 and found[61]["class_id"] == 3 and found[5]["class_id"] == 5


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(21)
    a, b, c, d = (prose(rng, "aa", 60) for _ in range(4))
    rows = [(7, a), (7, a), (7, b), (3, b), (None, c), (None, d), (None, d), (None, a)]
    docs = spark.createDataFrame([(i, text, "aa", "s", 0) for i, text in rows], SCHEMA).repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((row["doc_id"] or 0, row["text"]) for row in kept.collect()) == sorted([(7, a), (3, b), (0, c), (0, d)])


def test_connected_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (103, 101), (7, 7)]
    found = {row["node"]: row["root"] for row in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(found[i] == 0 for i in range(1, 41))
    assert found[101] == found[103] == 100


def test_repeated_passages_stay_once(docs, texts):
    found = {row["doc_id"]: row["text"] for row in repeated_spans.remove_repeats(docs).collect()}
    passage = texts[70].split("\n")[1]
    assert passage in found[70]
    for doc_id in (71, 72, 73):
        before, _, after = texts[doc_id].split("\n")
        assert passage[:60] not in found[doc_id] and passage[-60:] not in found[doc_id]
        assert before in found[doc_id] and after in found[doc_id]
    assert found[60].strip() == "" and found[2] == texts[2] and found[80] is None


def test_repeated_passages_of_51_words_are_found_at_any_offset(spark):
    rng = random.Random(12)

    def words(n: int, stop: str) -> list[str]:
        found = [f"w{rng.randrange(5000)}" for _ in range(n)]
        at = rng.randint(0, 24)
        while stop and at < n:
            found[at] += stop
            at += rng.randint(12, 24)
        return found

    rows = []
    for i in range(600):
        stop = ("", ".", '."')[i % 3]
        passage = words(51 + i % 10, stop)
        rows += [(2 * i + k, " ".join(words(rng.randint(20, 60), stop) + passage + words(rng.randint(20, 60), stop))) for k in range(2)]
    found = {row["doc_id"]: row["text"] for row in repeated_spans.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for doc_id, text in rows:
        removed = len(text.split()) - len(found[doc_id].split())
        assert 20 <= removed <= 60 if doc_id % 2 else removed == 0


def test_short_sentences_may_recur(spark):
    rng = random.Random(13)
    sentence = prose(rng, "aa", 9) + " " + " ".join(["mora"] + [f"x{i}" for i in range(12)]) + "."
    single = " ".join(f"y{i}" for i in range(22)) + "."
    rows = [(i, f"{prose(rng, 'aa', 18)} {sentence if i < 2 else single} {prose(rng, 'bb', 18)}") for i in range(4)]
    found = {row["doc_id"]: row["text"] for row in repeated_spans.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[2] == rows[2][1] and found[3] == rows[3][1]
    assert sentence in found[0] and sentence not in found[1]


def test_mixing_reaches_targets(docs):
    rates = mixtures.mixing_rates(docs, docs.select("doc_id", "text", F.col("lang").alias("domain")), {"aa": 0.5, "bb": 0.5})
    sums = rates.where("doc_id < 80").select(*[F.sum(F.col("rate") * F.col("n_words") * F.coalesce(F.col("domains")[d], F.lit(0.0))) for d in ("aa", "bb")])
    everything = rates.select(*[F.sum(F.col("rate") * F.col("n_words") * F.col("domains")[d]) for d in ("aa", "bb")]).first()
    assert everything[0] == pytest.approx(everything[1], rel=0.01)
    assert sums.count() == 1 and rates.where("rate < 0").count() == 0
    kept = mixtures.apply_rates(docs, mixtures.mixing_rates(docs, docs.select("doc_id", "text", F.col("lang").alias("domain")), least=1.0))
    assert kept.select("doc_id").distinct().count() == docs.count() and kept.columns == docs.columns


def test_a_rare_domain_reaches_its_target(spark):
    # Made-up documents; signs occur in the common domain only, and one document in a hundred is of the rare one.
    rng = random.Random(12)
    rows = [(i, prose(rng, "bb", 60) if i % 100 == 0 else prose(rng, "aa", 50) + " |" * 10, "bb" if i % 100 == 0 else "aa") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string").repartition(4)
    rates = mixtures.mixing_rates(docs, docs, {"aa": 0.9, "bb": 0.1})
    words = {row["domain"]: row["n"] for row in rates.join(docs, "doc_id").groupBy("domain").agg(F.sum(F.col("rate") * F.col("n_words")).alias("n")).collect()}
    assert words["bb"] / sum(words.values()) == pytest.approx(0.1, rel=0.05)
    assert rates.first()["missed"] <= mixtures.TOLERANCE
    # No document may be dropped, so the common domain can't become rare.
    assert mixtures.mixing_rates(docs, docs, {"aa": 0.1, "bb": 0.9}, least=1.0).first()["missed"] > 0.5


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(4)
    values = rng.normal(size=(600, 16)).astype(np.float32)
    values[50:80] = values[40]
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<float>")
    found = neighbours.nearest_vectors(table, table.where("vec_id % 20 = 0"), k=10).toPandas()
    hits = 0
    for query in range(0, 600, 20):
        scores = values.astype(float) @ values[query].astype(float)
        scores[query] = -np.inf
        own = found[found.query_id == query].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and own.score.is_monotonic_decreasing
        hits += len(set(own.vec_id) & set(np.lexsort((np.arange(600), -scores.round(9)))[:10].tolist()))
    assert hits >= 0.9 * 300 and found.query_id.max() < 600


def test_neighbours_of_vectors_that_differ_in_length(spark):
    rng = np.random.default_rng(8)
    values = rng.normal(size=(12_000, 16)) * np.exp(0.3 * rng.normal(size=(12_000, 1)))
    values[77] *= 10
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, vector array<double>").cache()
    found = neighbours.nearest_vectors(table, table.where("vec_id % 200 = 0"), k=10, sample_rows=100).toPandas()
    hits = 0
    for query in range(0, 12_000, 200):
        scores = values @ values[query]
        scores[query] = -np.inf
        hits += len(set(found[found.query_id == query].vec_id) & set(np.argsort(-scores)[:10].tolist()))
    assert hits >= 0.95 * 600


def test_larger_tables_are_searched_by_smaller_shares(spark):
    rng, shares = np.random.default_rng(2), []
    for size in (3_000, 60_000):
        values = rng.normal(size=(size, 16))
        table = spark.createDataFrame(pa.table({"vec_id": np.arange(size), "vector": pa.array(list(values), pa.list_(pa.float64()))}))
        index = neighbours.fit_index(table, 10, sample_rows=500)
        queries, products = values[:50], values[:50] @ values.T
        last = np.sort(products, axis=1)[:, -10]
        seen = np.zeros((50, size), bool)
        for number in range(neighbours.TABLES):
            rows, regions, cells = neighbours._places(values, index, number)
            for row, region, visited in neighbours._visits(queries, last, last, index, number):
                for query, own, bits in zip(row, region, visited):
                    seen[query, rows[(regions == own) & (bits >> cells & 1 == 1)]] = True
        assert seen[products >= last[:, None]].mean() > 0.9
        shares.append(seen.mean())
    assert shares[1] < shares[0] / 2


def test_repeated_vectors_leave_room_for_others(spark):
    rows = [(1, [1.0, 0.0])] * 50 + [(i, [0.5, i / 100]) for i in range(2, 12)] + [(3, [0.9, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>").repartition(4)
    found = neighbours.nearest_vectors(table, table.where("vec_id = 1"), k=5).orderBy("rank").collect()
    assert [(row["vec_id"], round(row["score"], 6)) for row in found] == [(3, 0.9), (2, 0.5), (4, 0.5), (5, 0.5), (6, 0.5)]


def test_site_quality(spark):
    rng = random.Random(9)
    rows = [(i, prose(rng, "aa", 50) if i % 4 else prose(rng, "aa", 50).upper().replace(" ", "!! "), "good" if i % 4 else "bad", None) for i in range(200)]
    table = spark.createDataFrame([*rows, (500, None, None, None)], "doc_id long, text string, host string, path string")
    labels = table.where("doc_id < 100").select("doc_id", (F.col("host") == "good").cast("int").alias("quality"))
    found = {row["doc_id"]: row for row in site_quality.score_quality(table, labels, site_quality.fit_quality(table, labels)).collect()}
    assert len(found) == 201 and all(found[i]["keep"] == bool(i % 4) for i in range(200))
    assert found[0]["host_mean"] < 0.5 < found[1]["host_mean"]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert byte_tokens.round_trip(empty).count() == 0
    assert languages.identify_languages(empty, languages.fit_languages(empty)).count() == 0
    assert toxicity.score_toxicity(empty, toxicity.fit_toxicity(empty, labels)).count() == 0
    assert fingerprints.compare_with_edits(empty, fingerprints.fit_rarity(empty)).count() == 0
    assert shingle_join.near_duplicates(empty).count() == 0
    assert repeated_spans.remove_repeats(empty).count() == 0
    assert mixtures.mixing_rates(empty, empty.select("doc_id", "text", F.col("lang").alias("domain"))).count() == 0
    assert site_quality.score_quality(empty.withColumnsRenamed({"source": "host", "lang": "path"}), labels, site_quality.fit_quality(empty, labels)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, vector array<float>")
    assert neighbours.nearest_vectors(vectors, vectors).count() == 0
