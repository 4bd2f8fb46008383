"""Learn a toxicity lexicon, an allowlist of benign fuzzy matches and a calibration from labelled texts."""

from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    concat,
    count_if,
    desc,
    exp,
    explode,
    greatest,
    left,
    length,
    lit,
    log,
    substr,
)

from contractlake.functions.columns import column
from contractlake.llm.batches import annotate
from contractlake.llm.fuzzy import MAX_TERM_LETTERS, TermTrie
from contractlake.llm.toxicity import (
    Calibration,
    ToxicityModel,
    find_closest_terms,
    evidence_features,
    normalize_tokens,
    score_toxicity,
)
from contractlake.llm.training import sample_labelled_texts
from contractlake.llm.words import split_normalized_words, shingle_hashes, split_words
from contractlake.sources.scratch import staged

_SKETCH_HASHES, _SKETCH_WORDS = 8, 5
_STEM_LENGTHS = range(4, 11)
_MIN_STEM_WORDS = 3
# A seed's prior weight counts as this many observations when combined with the labels.
_SEED_PSEUDOCOUNT = 2


def fit_toxicity_model(
    df: DataFrame,
    labels_df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    seeds: Mapping[str, float] | None = None,
    innocent: Collection[str] = (),
    examples_per_class: int = 6000,
    min_precision: float = 0.6,
    max_terms: int = 2000,
    max_allowlist_words: int = 100_000,
) -> ToxicityModel:
    """Fit a model on up to `examples_per_class` texts from each class, toxic (1) and clean (0).

    A word or stem becomes a term if its precision is at least `min_precision` and its association
    with toxic texts is statistically significant. Words that fuzzy-match a term but occur in clean
    texts are allowlisted; the more rare ones a term has, the less weight its misspellings get. The
    model keeps the `max_terms` most significant terms and the `max_allowlist_words` most frequent
    benign matches.

    `seeds` and `innocent` are the initial terms and allowlist. Each seed's weight is adjusted
    towards its toxic rate in the labelled texts. Null labels and labels with no matching row are
    ignored. If either class is empty, the model contains only the initial terms and allowlist.
    """
    model = ToxicityModel(dict(seeds or {}), frozenset(innocent))
    binary_labels_df = labels_df.withColumn(label, column(label).cast("boolean"))
    sample_df, class_counts = sample_labelled_texts(
        df, binary_labels_df, key, text, label, examples_per_class
    )
    if len(class_counts) < 2:
        return model
    class_weights = {
        is_toxic: max(1, count / examples_per_class)
        for is_toxic, count in class_counts.items()
    }
    clean_weight = class_weights[False] / class_weights[True]

    with (
        staged(
            annotate(
                sample_df, col("text"), _compute_minhash_sketches, "sketch array<long>"
            )
        ) as sketched_df,
        staged(_drop_near_duplicates(sketched_df)) as examples_df,
        staged(_count_document_frequencies(examples_df)) as frequencies_df,
    ):
        terms = _reweight_seeds(model.terms, frequencies_df, clean_weight)
        terms |= _select_toxic_terms(
            frequencies_df, clean_weight, min_precision, max_terms
        )
        model = _extend_allowlist(
            replace(model, terms=terms), frequencies_df, max_allowlist_words
        )
        scored_df = score_toxicity(examples_df, model).select(
            "label", *evidence_features()
        )
        calibration_data = np.array(sorted(scored_df.collect()), float).reshape(
            -1, len(Calibration())
        )
    return replace(
        model,
        calibration=_calibrate(
            calibration_data[:, 1:], calibration_data[:, 0], clean_weight
        ),
    )


def _compute_minhash_sketches(texts: pa.Array) -> dict[str, list]:
    """Compute a bottom-k MinHash sketch of each text's shingles."""
    words = split_normalized_words(texts)
    hashes = shingle_hashes(words, _SKETCH_WORDS).view(np.int64)
    ends = np.maximum(words.bounds[1:] - _SKETCH_WORDS + 1, 0)
    return {
        "sketch": [
            np.unique(hashes[start:end])[:_SKETCH_HASHES]
            for start, end in zip(words.bounds, ends)
        ]
    }


def _drop_near_duplicates(sketched_df: DataFrame) -> DataFrame:
    """Drop near-duplicate texts, which would make every word of a widely copied insult look toxic."""
    hashes_df = sketched_df.select("draw", "label", explode("sketch").alias("hash"))
    first_seen_df = hashes_df.groupBy("label", "hash").agg(F.min("draw").alias("first"))
    # Both broadcasts are bounded by the sample size.
    duplicates_df = (
        hashes_df.join(broadcast(first_seen_df), ["label", "hash"])
        .groupBy("draw", "label")
        .agg(avg((col("first") < col("draw")).cast("int")).alias("repeated"))
        .filter("repeated > 0.5")
    )
    return sketched_df.join(
        broadcast(duplicates_df), ["draw", "label"], "left_anti"
    ).drop("sketch")


def _count_document_frequencies(examples_df: DataFrame) -> DataFrame:
    """Count the `toxic` and `clean` texts that contain each `word`."""

    def extract_distinct_words(texts: pa.Array) -> dict[str, pa.Array]:
        words, _ = normalize_tokens(split_words(texts))
        encoded_vocab = words.vocabulary.dictionary_encode()
        vocab_size = max(1, len(encoded_vocab.dictionary))
        pairs = np.sort(
            words.owners() * vocab_size + encoded_vocab.indices.to_numpy()[words.codes]
        )
        text_indices, codes = np.divmod(
            pairs[np.diff(pairs, prepend=-1) > 0], vocab_size
        )
        bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        return {
            "words": pa.ListArray.from_arrays(
                bounds, encoded_vocab.dictionary.take(codes)
            )
        }

    return (
        annotate(
            examples_df, col("text"), extract_distinct_words, "words array<string>"
        )
        .select("label", explode("words").alias("word"))
        .filter(
            length("word").between(1, MAX_TERM_LETTERS) & ~col("word").contains("*")
        )
        .groupBy("word")
        .agg(count_if("label").alias("toxic"), count_if(~col("label")).alias("clean"))
    )


def _reweight_seeds(
    seeds: Mapping[str, float], frequencies_df: DataFrame, clean_weight: float
) -> dict:
    weights = dict(seeds)
    for word, toxic, clean in frequencies_df.filter(
        col("word").isin(list(seeds))
    ).collect():
        toxic_rate = (toxic + _SEED_PSEUDOCOUNT * seeds[word]) / (
            toxic + clean_weight * clean + _SEED_PSEUDOCOUNT
        )
        weights[word] = round(toxic_rate, 4)
    return weights


def _select_toxic_terms(
    frequencies_df: DataFrame, clean_weight: float, min_precision: float, limit: int
) -> dict:
    """Return weights for the words and stems that predict toxicity."""
    totals_df = frequencies_df.agg(F.count("*"), F.sum("toxic"), F.sum("clean"))
    vocab_size, total_toxic, total_clean = totals_df.first()
    if not total_toxic or not total_clean:
        return {}
    toxic = col("toxic")
    clean = col("clean")
    stem_length = col("letters")
    next_char = F.ascii(substr("word", stem_length + 1, lit(1)))
    stems_df = (
        frequencies_df.withColumn("letters", explode(lit(list(_STEM_LENGTHS))))
        .filter(stem_length <= length("word"))
        .groupBy(concat(left("word", stem_length), lit("*")).alias("term"))
        .agg(
            # Exclude the highest count so that one insult cannot flag every word sharing its prefix.
            (F.sum(toxic) - F.max(toxic)).alias("toxic"),
            F.sum(clean).alias("clean"),
            # Keep stems only where words branch; otherwise a longer, more specific stem is safer.
            (F.min(next_char) < F.max(next_char)).alias("forks"),
            count_if(toxic > 0).alias("words"),
        )
        .filter(col("forks") & (col("words") >= _MIN_STEM_WORDS))
    )

    # Log-likelihood ratio of the term's toxic rate against the base rate over all words.
    total = toxic + clean
    base_rate = total_toxic / (total_toxic + total_clean)
    log_likelihood_ratio = toxic * log(toxic / total / base_rate)
    log_likelihood_ratio += clean * log(
        greatest(clean, lit(1)) / total / (1 - base_rate)
    )
    # Multiple-testing correction: about vocab_size / n^2 words occur n times, and any could pass by chance.
    expected_false_positives = exp(-log_likelihood_ratio) * vocab_size / (total * total)
    precision = toxic / (toxic + clean_weight * clean + 1)
    terms_df = (
        frequencies_df.withColumnRenamed("word", "term")
        .unionByName(stems_df.select("term", "toxic", "clean"))
        .filter(
            (toxic > base_rate * total)
            & (precision >= min_precision)
            & (expected_false_positives < 0.1)
        )
        .orderBy(log_likelihood_ratio.desc(), "term")
        .select("term", F.round(precision / (1 + 10 * expected_false_positives), 4))
    )
    return dict(terms_df.take(limit))


def _extend_allowlist(
    model: ToxicityModel, frequencies_df: DataFrame, limit: int
) -> ToxicityModel:
    trie = TermTrie(sorted(model.terms))

    def match_terms(words: pa.Array) -> dict[str, np.ndarray]:
        return {"term": find_closest_terms(trie, words)[0]}

    benign_df = frequencies_df.filter("clean >= toxic").filter(
        ~col("word").isin(trie.terms)
    )
    matches = (
        annotate(benign_df, col("word"), match_terms, "term long")
        .filter("term >= 0")
        .orderBy(desc("clean"), "word")
        .take(limit)
    )
    # Benign matches seen only once give an estimate of how many remain unseen.
    singleton_counts = Counter(
        trie.terms[row.term] for row in matches if row.clean == 1
    )
    edit_trust = {
        term: model.default_edit_trust / (1 + count)
        for term, count in singleton_counts.items()
    }
    return replace(
        model,
        innocent=model.innocent | {row.word for row in matches},
        edit_trust=edit_trust,
    )


def _calibrate(
    features: np.ndarray, labels: np.ndarray, clean_weight: float
) -> Calibration:
    """Fit a logistic regression with damped Newton steps, regularized towards the default calibration."""
    if len(set(labels)) < 2:
        return Calibration()
    design_matrix = np.column_stack([np.ones(len(labels)), features])
    sample_weights = np.where(labels, 1.0, clean_weight)
    coefs = prior = np.array(Calibration())
    for _ in range(50):
        probs = 1 / (1 + np.exp(-design_matrix @ coefs))
        gradient = design_matrix.T @ (sample_weights * (probs - labels)) + coefs - prior
        hessian = (
            design_matrix.T * (sample_weights * probs * (1 - probs))
        ) @ design_matrix + np.eye(len(coefs))
        step = np.linalg.solve(hessian, gradient)
        coefs = coefs - step / max(1.0, np.abs(step).max())
    return Calibration(*coefs.round(6).tolist())
