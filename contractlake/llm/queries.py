"""Queries that run each corpus operator over a full input table with production settings.

The input folder contains `documents` (doc_id, text, lang), `labels` (doc_id, quality, toxic) for a
subset of the documents, `benchmark` (item_id, text) and `pages` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    element_at,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    substring_index,
    transform,
    when,
)

from contractlake.llm import warc
from contractlake.llm.decontamination import find_contamination
from contractlake.llm.domains import (
    DomainModel,
    fit_domain_model,
    with_domain_posteriors,
)
from contractlake.llm.insults import COMMON_INSULTS, DEFAULT_ALLOWLIST
from contractlake.llm.language import fit_language_model, identify_languages
from contractlake.llm.lexicon import fit_toxicity_model
from contractlake.llm.mixing import (
    MixtureConfig,
    fit_sampling_rates,
    with_sampling_rates,
)
from contractlake.llm.pii import RECOGNIZERS, find_personal_data
from contractlake.llm.repetition import judge_repetition
from contractlake.llm.sharding import assign_shards, compute_shard_id
from contractlake.llm.simhash import group_near_duplicates
from contractlake.llm.toxicity import ToxicityModel, score_toxicity
from contractlake.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    extract_host,
    apply_url_rules,
    extract_path,
)
from contractlake.sources.deliveries import Deliveries
from contractlake.sources.files import UniqueFolder
from contractlake.sources.scratch import materialize, shared_folder

NUM_SHARDS = 8
TOXICITY_THRESHOLD = 0.3
NOISE_DOMAIN = "noise"
# Prose by language plus a little noisy text, downsampled to 70% so that no document is repeated.
MIXTURE = MixtureConfig(
    {"en": 0.52, "de": 0.17, "fr": 0.17, "es": 0.11, NOISE_DOMAIN: 0.03},
    budget=0.7,
    max_rate=1.0,
)
SITE_RULES = (
    Rule.site(ALLOW, "com"),
    Rule.site(BLOCK, "example.com", "/en/"),
    Rule.site(ALLOW, "www.example.com", "/en/"),
    Rule.site(BLOCK, "net", "/es/"),
    Rule.site(BLOCK, "net", "/fr/"),
)
# Gambling, pharmacy and adult spam hosts, and paths with no prose content.
SPAM_GLOBS = (
    "*casino*/*",
    "*-bets.*/*",
    "*-pills.*/*",
    "*porn*/*",
    "*.xxx/*",
    "*/wp-admin/*",
    "*/*.exe",
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using the longest site rule that matches its raw URL.

    If no rule matches, fall back to matching the resolved URL against the site rules and spam globs.
    """
    pages_df = Deliveries(spark, folder).table("pages").select("page_id", "url")
    all_rules = [*SITE_RULES, *(Rule(glob, BLOCK) for glob in SPAM_GLOBS)]
    resolved_df = apply_url_rules(pages_df, all_rules).toDF(
        "page_id", "url", "resolved_rule", "fallback"
    )
    verdict = when(col("rule").isNull(), col("fallback")).otherwise(col("verdict"))
    return apply_url_rules(resolved_df, SITE_RULES, resolve=False).select(
        "page_id",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        "rule",
        verdict.alias("verdict"),
        "resolved_rule",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity using a lexicon trained on 75% of the labels."""
    documents_df = _load_documents(spark, folder)
    return score_toxicity(documents_df, toxicity_model(documents_df, folder)).select(
        "doc_id",
        _in_fold(2, of=4).alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("hits").alias("n_hits"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, and compute its shard if one more shard were added."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    digests_df = _load_documents(spark, folder).select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(digests_df, NUM_SHARDS).withColumn(
        "grown_shard", compute_shard_id("doc_id", NUM_SHARDS + 1)
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """List the personal data in every document, with counts and a digest of the certain kinds."""
    certain_kinds = [
        recognizer.kind for recognizer in RECOGNIZERS if recognizer.certain
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    return find_personal_data(_load_documents(spark, folder)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in certain_kinds
        ],
        sha2(serialize_spans(filter_spans(*certain_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        coalesce(array_max("spans.score"), lit(0.0)).alias("top_score"),
    )


def mixture_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's most likely domain and its sampling rate for the target `MIXTURE`."""
    documents_df = _load_documents(spark, folder)
    model = domain_model(documents_df, folder)
    scored_df = materialize(
        with_domain_posteriors(documents_df, model).select(
            "doc_id", "tokens", "posteriors"
        )
    )
    max_posterior = array_max("posteriors")
    domain_position = array_position("posteriors", max_posterior).cast("int")
    return with_sampling_rates(
        scored_df, fit_sampling_rates(scored_df, model.domains, MIXTURE)
    ).select(
        "doc_id",
        "tokens",
        element_at(
            lit(list(model.domains)).cast("array<string>"), domain_position
        ).alias("domain"),
        F.round(max_posterior, 6).alias("posterior"),
        "rate",
        "copies",
    )


def repetition_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute repetition metrics for each document and flag whether it passes the quality filter."""
    return judge_repetition(_load_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "longest_repeat",
        "covered_fraction",
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back the record index."""
    pages_df = Deliveries(spark, folder).table("pages")
    archives = warc.write_archives(
        pages_df, UniqueFolder(shared_folder(spark), "archives").path
    )
    key_type = pages_df.schema["page_id"].dataType
    return warc.index_records(warc.read_archives(archives, with_payload=False)).select(
        col("page_key").cast(key_type).alias("page_id"),
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        col("refers_to").cast(key_type).alias("refers_to"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag benchmark contamination per document, with the number of matched items and the best match."""
    benchmark_df = Deliveries(spark, folder).table("benchmark")
    max_similarity = array_max("leaks.similarity")
    best_match_position = array_position("leaks.similarity", max_similarity).cast("int")
    return find_contamination(_load_documents(spark, folder), benchmark_df).select(
        "doc_id",
        "contaminated",
        size("leaks").alias("n_items"),
        element_at("leaks.item_id", best_match_position).alias("item_id"),
        coalesce(max_similarity, lit(0.0)).alias("similarity"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using a model trained on an 80% split of the documents."""
    documents_df = _load_documents(spark, folder)
    is_held_out = _in_fold(0, of=5)
    return identify_languages(
        documents_df, fit_language_model(documents_df.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("spans").alias("n_spans"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the lowest id in its connected component (Hamming distance <= 3)."""
    groups_df = group_near_duplicates(_load_documents(spark, folder))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_model(documents_df: DataFrame, folder: str) -> ToxicityModel:
    """Fit a toxicity model seeded with common insults, holding out 25% of the labels for evaluation."""
    labels_df = Deliveries(documents_df.sparkSession, folder).table("labels")
    train_labels_df = labels_df.filter(~_in_fold(2, of=4))
    return fit_toxicity_model(
        documents_df, train_labels_df, seeds=COMMON_INSULTS, innocent=DEFAULT_ALLOWLIST
    )


def domain_model(documents_df: DataFrame, folder: str) -> DomainModel:
    """Fit a domain classifier, labelling high-quality documents by language and low-quality ones as noise."""
    labels_df = (
        Deliveries(documents_df.sparkSession, folder)
        .table("labels")
        .select("doc_id", "quality")
    )
    domain = when(col("quality") == 0, NOISE_DOMAIN).when(
        col("quality") == 1, col("lang")
    )
    labelled_df = labels_df.join(documents_df.select("doc_id", "lang"), "doc_id")
    return fit_domain_model(
        documents_df, labelled_df.select("doc_id", domain.alias("domain"))
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `of`, equals `fold`; false for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _load_documents(spark: SparkSession, folder: str) -> DataFrame:
    return Deliveries(spark, folder).table("documents")
