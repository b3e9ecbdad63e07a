"""From raw documents to token digests of a clean, mixed corpus.

Each stage takes the documents that the one before kept, all but the last return the columns of
``documents``.  ``run`` stores every stage's result and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import byte_tokens, languages, mixtures, repeated_spans, shingle_join
from cadenza.llm.texts import read_table, stored


def label_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set each document's language from its text; null texts and those without letters go.

    Without any labelled text no language can be learned, and ``lang`` stays as it is.
    """
    lettered, model = docs.where(F.col("text").rlike(r"\p{L}")), languages.fit_languages(docs)
    return lettered.withColumn("lang", languages.language_of("text", model)) if model.languages else lettered


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of rows whose texts are nearly the same, one with the least id stays.

    Every row counts by itself: of rows that repeat an id and text one stays, and those that repeat an
    id with another text are judged by their own.  A row with a null id stays unless its group has
    another one, those with an id first.  Texts without a word have no copies.
    """
    # Stored, since row numbers may differ when they are computed again.
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")
    groups = shingle_join.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("_row"), "class_id").join(rows.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = groups.groupBy("class_id").agg(first.alias("first")).select(F.col("first._row").alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages that an earlier document has are cut out; every document stays, some shorter."""
    return repeated_spans.remove_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of rarer languages towards smoothed shares; none is dropped."""
    rates = mixtures.mixing_rates(docs, docs.select("doc_id", "text", F.col("lang").alias("domain")), least=1.0)
    return mixtures.apply_rates(docs, rates)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text and decode it again."""
    return byte_tokens.round_trip(docs)


STAGES = [
    ("language", label_languages),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", remove_repeated_passages),
    ("mixing", mix_languages),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; the result has one row per document and copy in the mix."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
