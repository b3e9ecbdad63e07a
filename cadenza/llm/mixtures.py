"""How often to use each document so that a corpus mixes its domains in wanted shares.

A word classifier, learned from a labelled table, gives every document a probability for each
domain.  Projected gradient steps then fit one rate per document, so that the words expected from
each domain match the targets.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.texts import read_table, stored

# The classifier learns from at most this many labelled documents and keeps this many words of each domain.
MAX_LABELLED = 20_000
VOCABULARY = 2000
# A document's words together weigh as much as this many, so that mixed texts keep soft memberships.
EVIDENCE_WORDS = 8
SMOOTHING = 0.8
MAX_STEPS = 20
TOLERANCE = 1e-3


def _words(docs: DataFrame, *keep: str | Column) -> DataFrame:
    return docs.select(*keep, F.explode_outer(F.split(F.lower(F.translate("text", "\n", " ")), " ")).alias("word"))


def fit_domains(labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> tuple[list[str], DataFrame]:
    """The domains in ``labelled`` (doc_id, text, domain), and log-likelihoods of common words.

    The words' table has at most ``VOCABULARY`` rows for each domain's commonest words, with one column ``w0``,
    ``w1``, ... per domain.  Words without a letter tell nothing.  A word that a domain lacks is as likely in it
    as in any other that lacks it, however small either is.  Which documents are used follows a hash of their ids.
    """
    known = labelled.where("domain is not null and text is not null and doc_id is not null")
    chosen = known.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    # At most max_labelled ids.
    sample = known.join(F.broadcast(chosen.distinct()), "doc_id")
    counts = _words(sample, "domain").where("word <> ''").groupBy("domain", "word").agg(F.count("*").alias("n"))
    counts = stored(counts, "domain-words")
    totals = {row["domain"]: row["n"] for row in counts.groupBy("domain").agg(F.sum("n").alias("n")).collect()}
    domains = sorted(totals)
    per_domain = [F.sum(F.when(F.col("domain") == d, F.col("n")).otherwise(0)).alias(f"n{k}") for k, d in enumerate(domains)]
    place = F.row_number().over(Window.partitionBy("domain").orderBy(F.desc("n"), "word"))
    common = counts.where(F.col("word").rlike(r"\p{L}")).withColumn("place", place).where(F.col("place") <= VOCABULARY)
    table = counts.join(common.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.sum("n").alias("n"), *per_domain)
    unseen = 0.5 / max(totals.values(), default=1)
    weights = [F.log(F.col(f"n{k}") / totals[d] + unseen).alias(f"w{k}") for k, d in enumerate(domains)]
    return domains, table.select(F.col("word").alias("known_word"), *weights)


def domain_posteriors(docs: DataFrame, domains: list[str], vocabulary: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and a column ``p0``, ``p1``, ... per domain, adding up to one.

    A text without known words, null and empty ones included, belongs to all domains alike.
    """
    rows = _words(docs.where("doc_id is not null"), "doc_id").join(F.broadcast(vocabulary), F.col("word") == F.col("known_word"), "left")
    sums = [F.coalesce(F.sum(f"w{k}"), F.lit(0.0)).alias(f"s{k}") for k in range(len(domains))]
    # An empty string between two blanks is no word.
    counted = rows.groupBy("doc_id").agg(F.count(F.when(F.col("word") != "", 1)).alias("n_words"), F.count("known_word").alias("n_known"), *sums)
    scale = F.least(F.lit(1.0), EVIDENCE_WORDS / F.greatest("n_known", F.lit(1)))
    top = F.greatest(*[f"s{k}" for k in range(len(domains))]) if len(domains) > 1 else F.col("s0")
    odds = counted.select("doc_id", "n_words", *[F.exp((F.col(f"s{k}") - top) * scale).alias(f"e{k}") for k in range(len(domains))])
    total = reduce(Column.__add__, [F.col(f"e{k}") for k in range(len(domains))])
    return odds.select("doc_id", "n_words", *[(F.col(f"e{k}") / total).alias(f"p{k}") for k in range(len(domains))])


def smoothed_targets(totals: list[float], power: float = SMOOTHING) -> list[float]:
    """Targets whose shares are the domains' own shares to a power, with no domain made smaller."""
    most = max(totals)
    return [most * (total / most) ** power if total else 0.0 for total in totals]


def fit_rates(posteriors: DataFrame, n_domains: int, weights: list[float] | None = None, total_words: float | None = None, least: float = 0.0) -> tuple[Column, float]:
    """The rate of a document as an expression over its posteriors, and the largest miss of a target.

    A miss is relative to the words that the domain has now.  It stays above ``TOLERANCE`` where no rates meet
    the targets, or none did after ``MAX_STEPS``.

    ``weights`` are the wanted shares of the domains, of ``total_words`` (as many as now) in all;
    without them the targets are smoothed.  Least squares weigh each domain's miss by its size, for
    which a step of one never overshoots.  A rate starts at one and depends on the posteriors only,
    so the steps taken so far are the whole state.
    """
    p = [F.col(f"p{k}") for k in range(n_domains)]

    def reached(rate: Column) -> list[float]:
        row = posteriors.agg(*[F.sum(F.col("n_words") * rate * share) for share in p]).first()
        return [float(value or 0) for value in row]

    rate: Column = F.lit(1.0)
    now = totals = reached(rate)
    if weights:
        size = total_words or sum(totals)
        targets = [size * w / sum(weights) for w in weights]
    else:
        targets = smoothed_targets(totals)
    for step in range(MAX_STEPS + 1):
        misses = [(a - b) / t if t else 0.0 for a, b, t in zip(now, targets, totals)]
        if max(map(abs, misses)) <= TOLERANCE or step == MAX_STEPS:
            break
        rate = F.greatest(F.lit(least), rate - reduce(Column.__add__, [share * F.lit(miss) for share, miss in zip(p, misses)]))
        now = reached(rate)
    return rate, max(map(abs, misses))


def mixing_rates(docs: DataFrame, labelled: DataFrame, weights: dict[str, float] | None = None, least: float = 0.0) -> DataFrame:
    """``doc_id``, ``n_words``, ``domains`` (probability by name) and ``rate`` of every document with an id.

    ``labelled`` has ``doc_id``, ``text`` and ``domain``.  ``weights`` gives the wanted share of each
    domain; one that it lacks gets nothing.  No rate is under ``least``: with 1, no document is dropped.
    ``missed`` is the largest miss of a target, by the words that its domain had before, the same in all rows.
    Without any labelled text every rate is one.  Rows that repeat an id count as one document.
    """
    domains, vocabulary = fit_domains(labelled)
    if not domains:
        empty = F.lit(None).cast("map<string,double>").alias("domains")
        return _words(docs.where("doc_id is not null"), "doc_id").groupBy("doc_id").agg(F.count(F.when(F.col("word") != "", 1)).alias("n_words")).select("doc_id", "n_words", empty, F.lit(1.0).alias("rate"), F.lit(0.0).alias("missed"))
    posteriors = stored(domain_posteriors(docs, domains, stored(vocabulary, "vocabulary")), "domain-posteriors")
    rate, missed = fit_rates(posteriors, len(domains), [weights.get(d, 0.0) for d in domains] if weights else None, least=least)
    named = F.map_from_arrays(F.lit(domains), F.array(*[f"p{k}" for k in range(len(domains))]))
    return posteriors.select("doc_id", "n_words", named.alias("domains"), rate.alias("rate"), F.lit(missed).alias("missed"))


def apply_rates(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """``docs`` with every row as often as its document's rate says.

    The fraction of a rate becomes one more copy for that share of the documents, chosen by a hash
    of the id.  Rows without a rate stay once.
    """
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    times = rates.select(F.col("doc_id").alias("_rate_of"), F.floor(F.col("rate") + 1e-9 + chance).cast("int").alias("_times"))
    joined = docs.join(times, F.col("doc_id") == F.col("_rate_of"), "left")
    copies = joined.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.coalesce("_times", F.lit(1)))))
    return copies.select(*docs.columns)


def document_rates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rates that mix the languages of ``documents`` in smoothed shares."""
    docs = read_table(spark, source_dir, "documents")
    return mixing_rates(docs, docs.select("doc_id", "text", F.col("lang").alias("domain")))
