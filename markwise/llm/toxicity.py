"""Score toxicity as the log-likelihood ratio of two Kneser-Ney bigram models, one toxic and one non-toxic.

Each model discounts its bigram counts and backs off to its own continuation counts, which in turn back
off to the pooled continuation counts of both classes. A term that is rare or unseen in one class
therefore still gets a reasonable probability there.

The vocabulary contains the words and prefixes whose usage differs significantly between the classes. All
other words map to one out-of-vocabulary (OOV) symbol, as they would contribute equally to both likelihoods.
Giving them their own symbols would make the models learn language, topic and duplicated text instead of toxicity.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markwise.llm import ragged, tasks
from markwise.llm.words import Words, hash_strings
from markwise.sources.scratch import Scratch

THRESHOLD = 0.7

_IMPLAUSIBLE = 0.05
_OOV_SYMBOL = 0
_PREFIX_LENGTHS = range(3, 9)
_MAX_WORD_LENGTH = 40
_SPACE_FOR_PUNCTUATION = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    max_examples: maximum number of labelled documents per class, sampled by a hash of their ids.
    vocabulary_size: maximum number of vocabulary terms, which bounds the model size.
    min_lean: minimum ratio of a term's frequency in toxic texts to its frequency in non-toxic texts.
    min_evidence: minimum G-test statistic for that difference in frequency.
    discount: absolute discount that Kneser-Ney smoothing subtracts from every count.
    padding: pseudo-count of OOV words added to every text, which prevents a single word from
        dominating the score of a very short text.
    """

    max_examples: int = 20_000
    vocabulary_size: int = 2_000
    min_lean: float = 8.0
    min_evidence: float = 20.0
    discount: float = 0.75
    padding: int = 50


def _words(texts: pa.Array) -> Words:
    """Split texts into lowercase words with punctuation removed."""
    data, bounds = ragged.from_bytes(texts)
    words = Words.of(
        ragged.to_bytes(_SPACE_FOR_PUNCTUATION.take(data), bounds, pa.string())
    )
    lowercased = pc.utf8_lower(words.distinct)
    needs_cleaning = pc.invert(pc.utf8_is_alnum(lowercased))
    cleaned = pc.replace_substring_regex(
        lowercased.filter(needs_cleaning), r"[\pP\pZ\p{Cf}]+", ""
    )
    return replace(
        words, distinct=pc.replace_with_mask(lowercased, needs_cleaning, cleaned)
    )


def _candidate_terms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield lookup terms in priority order: the word plus a trailing space, then its proper prefixes, longest first."""
    yield pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, _MAX_WORD_LENGTH), "", " "
    )
    lengths = pc.utf8_length(words)
    for length in reversed(_PREFIX_LENGTHS):
        yield pc.if_else(
            pc.greater(lengths, length), pc.utf8_slice_codeunits(words, 0, length), None
        )


def _index_to_symbol(vocabulary_indices: pa.Array) -> np.ndarray:
    return pc.add(vocabulary_indices, 1).fill_null(_OOV_SYMBOL).to_numpy()


def _words_to_symbols(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    return _index_to_symbol(
        pc.coalesce(
            *[pc.index_in(terms, vocabulary) for terms in _candidate_terms(words)]
        )
    )


def _bigrams(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's flat index into the `[previous, symbol]` bigram matrix, and the text boundaries."""
    words = _words(texts)
    symbols = _words_to_symbols(words.distinct, vocabulary)[words.codes]
    return (
        words.previous(symbols, _OOV_SYMBOL) * (len(vocabulary) + 1) + symbols,
        words.bounds,
    )


def _apply_discounting(
    counts: np.ndarray, discounts: np.ndarray, lower_order: np.ndarray
) -> np.ndarray:
    """Apply absolute discounting along the last axis; `lower_order` gets the freed mass, or all of it if counts are 0."""
    discounted_probs = np.maximum(counts - discounts, 0) / np.maximum(
        counts.sum(axis=-1, keepdims=True), 1
    )
    return (
        discounted_probs
        + (1 - discounted_probs.sum(axis=-1, keepdims=True)) * lower_order
    )


def kneser_ney(
    bigrams: np.ndarray, continuations: np.ndarray, n_words: np.ndarray, discount: float
) -> np.ndarray:
    """Estimate probabilities from bigram counts `[class, previous, symbol]` and continuation counts `[class, symbol]`.

    Each symbol represents `n_words` distinct words, and the discount applies per word or word pair.
    The distinct pairs ending in a symbol are assumed to be distributed in proportion to its bigram counts.
    """
    n_pooled_words = np.maximum(n_words.max(axis=0), 1)
    pooled_probs = _apply_discounting(
        continuations.sum(axis=0),
        discount * n_pooled_words,
        n_pooled_words / n_pooled_words.sum(),
    )
    backoff_probs = _apply_discounting(continuations, discount * n_words, pooled_probs)
    pairs_per_count = continuations / np.maximum(bigrams.sum(axis=1), 1)
    probs = np.empty(bigrams.shape)
    # Process one row at a time to avoid holding extra copies of the bigram matrix.
    for previous in range(bigrams.shape[1]):
        counts = bigrams[:, previous]
        probs[:, previous] = _apply_discounting(
            counts,
            discount * np.clip(counts * pairs_per_count, 1, counts),
            backoff_probs,
        )
    return probs


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


@dataclass(frozen=True)
class ToxicityModel:
    """Non-toxic and toxic bigram log probabilities, with a logistic calibration from log ratio to score."""

    vocabulary: pa.Array
    log_chances: np.ndarray
    padding: int
    slope: float = 1.0
    intercept: float = 0.0

    def log_ratios(self, texts: pa.Array) -> np.ndarray:
        """Return each text's per-word log-likelihood ratio (toxic minus non-toxic)."""
        bigrams, bounds = _bigrams(texts, self.vocabulary)
        non_toxic, toxic = (
            (
                ragged.sums(log_probs[bigrams], bounds)
                + self.padding * log_probs[_OOV_SYMBOL]
            )
            / np.maximum(np.diff(bounds) + self.padding, 1)
            for log_probs in self.log_chances
        )
        return toxic - non_toxic

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Add `log_ratio` and a `score` from 0 (non-toxic) to 1 (toxic). Empty texts are scored as all-OOV."""
        broadcast_model = docs_df.sparkSession.sparkContext.broadcast(self)
        log_ratio = tasks.map_texts(
            docs_df.sparkSession,
            lambda texts: pa.array(broadcast_model.value.log_ratios(texts)),
            "double",
        )
        score = 1 / (1 + F.exp(-(self.slope * F.col("log_ratio") + self.intercept)))
        return docs_df.withColumn("log_ratio", log_ratio).withColumn("score", score)

    def drop_toxic(self, docs_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below `threshold`, with their columns unchanged."""
        scored_df = self.score(docs_df.select("text", F.struct("*").alias("row")))
        return scored_df.filter(F.col("score") < threshold).select("row.*")


def _sample_examples(
    docs_df: DataFrame, labels_df: DataFrame, max_per_class: int
) -> DataFrame:
    """Sample distinct (`text`, `toxic`) rows, broadcasting up to `2 * max_per_class` labels to avoid a corpus shuffle."""
    samples = [
        labels_df.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (0, 1)
    ]
    texts_df = docs_df.select("doc_id", tasks.sanitize_text().alias("text"))
    labelled_df = texts_df.join(F.broadcast(samples[0].union(samples[1])), "doc_id")
    return (
        labelled_df.groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .select("text", "toxic")
        .distinct()
    )


def _word_contexts(batches: tasks.Batches) -> Iterator[list]:
    for batch in batches:
        for row_slice in tasks.slice_texts(batch["text"]):
            words = _words(batch["text"][row_slice])
            labels = np.repeat(batch["toxic"][row_slice].to_numpy(), words.counts)
            previous_hashes = words.previous(
                hash_strings(words.distinct).astype(np.int32)[words.codes], 0
            )
            yield [words.distinct.take(words.codes), labels, previous_hashes]


def _explode_terms(batches: tasks.Batches) -> Iterator[list]:
    for batch in batches:
        for terms in _candidate_terms(batch["word"].cast(pa.string())):
            yield [terms, batch["toxic"], batch["ordinary"]]


def _continuation_counts(examples_df: DataFrame) -> DataFrame:
    """Count the distinct predecessors of each `word` in `toxic` and `ordinary` texts. Duplicates have no effect."""
    contexts_df = tasks.map_batches(
        examples_df, _word_contexts, "word string, class int, before int"
    ).distinct()
    return contexts_df.groupBy("word").agg(
        F.sum("class").alias("toxic"), F.sum(1 - F.col("class")).alias("ordinary")
    )


def _build_vocabulary(
    continuations_df: DataFrame, totals: dict[str, int], config: TrainingConfig
) -> pa.Array:
    """Select the terms that are significantly overrepresented in toxic texts, based on continuation counts."""
    if not all(totals.values()):
        return pa.array([], pa.string())
    terms_df = tasks.map_batches(
        continuations_df, _explode_terms, "expression string, toxic long, ordinary long"
    ).dropna()
    counts_df = terms_df.groupBy("expression").agg(
        *[F.sum(label).alias(label) for label in totals]
    )

    def compute_g_component(label: str) -> Column:
        expected = (F.col("toxic") + F.col("ordinary")) * (
            totals[label] / sum(totals.values())
        )
        return 2 * F.col(label) * F.log(F.greatest(label, F.lit(1)) / expected)

    is_overrepresented = (
        F.col("toxic") / totals["toxic"]
        >= config.min_lean * F.col("ordinary") / totals["ordinary"]
    )
    g_statistic = compute_g_component("toxic") + compute_g_component("ordinary")
    ranked_df = counts_df.filter(
        is_overrepresented & (g_statistic >= config.min_evidence)
    ).orderBy(g_statistic.desc(), "expression")
    return pa.array(
        [row.expression for row in ranked_df.take(config.vocabulary_size)], pa.string()
    )


def _dense_sums(
    df: DataFrame, count_fn: Callable, shape: tuple[int, ...]
) -> np.ndarray:
    """Sum the (flat index, count) pairs that `count_fn` emits for `df` into a dense array."""
    totals = (
        tasks.map_batches(df, count_fn, "place long, n long")
        .groupBy("place")
        .agg(F.sum("n"))
        .toArrow()
    )
    return np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), math.prod(shape)
    ).reshape(shape)


def _chances(
    examples_df: DataFrame,
    continuations_df: DataFrame,
    vocabulary: pa.Array,
    discount: float,
) -> np.ndarray:
    n_symbols = len(vocabulary) + 1

    def count_bigrams(batches: tasks.Batches) -> Iterator[tuple]:
        for batch in batches:
            for row_slice in tasks.slice_texts(batch["text"]):
                bigrams, bounds = _bigrams(batch["text"][row_slice], vocabulary)
                labels = np.repeat(
                    batch["toxic"][row_slice].to_numpy().astype(np.int64),
                    np.diff(bounds),
                )
                yield np.unique(
                    labels * n_symbols * n_symbols + bigrams, return_counts=True
                )

    def count_continuations_and_words(batches: tasks.Batches) -> Iterator[tuple]:
        """Yield per-symbol counts. A word also counts once for each shorter prefix, which may match unseen words."""
        for batch in batches:
            words = batch["word"].cast(pa.string())
            symbols = _words_to_symbols(words, vocabulary)
            candidates = [
                _index_to_symbol(pc.index_in(terms, vocabulary))
                for terms in _candidate_terms(words)
            ]
            for class_offset, counts in (
                (0, batch["ordinary"].to_numpy()),
                (n_symbols, batch["toxic"].to_numpy()),
            ):
                is_seen = np.minimum(counts, 1)
                yield from (
                    (class_offset + symbols, counts),
                    (2 * n_symbols + class_offset + symbols, is_seen),
                )
                for candidate_symbols in candidates:
                    is_shorter_prefix = (candidate_symbols != _OOV_SYMBOL) & (
                        candidate_symbols != symbols
                    )
                    yield class_offset + candidate_symbols[is_shorter_prefix], is_seen[
                        is_shorter_prefix
                    ]

    continuations, n_words = _dense_sums(
        continuations_df, count_continuations_and_words, (2, 2, n_symbols)
    )
    return kneser_ney(
        _dense_sums(examples_df, count_bigrams, (2, n_symbols, n_symbols)),
        continuations,
        n_words,
        discount,
    )


def _fit_platt_scaling(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression to smoothed labels (Platt, 1999) using damped Newton steps."""
    negative_target = 1 / ((1 - labels).sum() + 2)
    positive_target = 1 - 1 / (labels.sum() + 2)
    targets, weights = negative_target + (
        positive_target - negative_target
    ) * labels, np.zeros(features.shape[1])

    def loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        return float(np.sum(np.logaddexp(0, logits) - targets * logits))

    while True:
        scores = _sigmoid(features @ weights)
        step = (
            np.linalg.pinv((features.T * (scores * (1 - scores))) @ features)
            @ features.T
            @ (targets - scores)
        )
        best_weights = min(
            (weights + step / 2**halvings for halvings in range(12)), key=loss
        )
        if loss(weights) - loss(best_weights) < 1e-9:
            return weights
        weights = best_weights


def _fit_calibration(log_ratios: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept for equal class priors, so they do not depend on how the classes were sampled.

    Label noise would flatten the curve, so a second fit excludes examples that the first flags as outliers.
    """
    if not 0 < labels.sum() < len(labels):
        return 0.0, 0.0
    features = np.column_stack([log_ratios, np.ones(len(log_ratios))])
    initial_weights = _fit_platt_scaling(features, labels)
    is_inlier = np.abs(_sigmoid(features @ initial_weights) - labels) < 1 - _IMPLAUSIBLE
    slope, intercept = _fit_platt_scaling(
        features[is_inlier], labels[is_inlier]
    ).tolist()
    return slope, intercept - math.log(labels.sum() / (1 - labels).sum())


def fit(
    docs_df: DataFrame, labels_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents whose `toxic` label in `labels_df` is 0 or 1.

    Labels with a null id or value are ignored, and a document is toxic if any of its labels is 1. Documents
    are deduplicated by id, keeping the lexicographically greatest text, and then by text within each class.
    If either class has no examples, every text scores 0.5.
    """
    labels_df = (
        labels_df.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    with Scratch(docs_df.sparkSession) as scratch:
        examples_df = scratch.keep(
            _sample_examples(docs_df, labels_df, config.max_examples), "examples"
        )
        continuations_df, totals = scratch.keep_and_measure(
            _continuation_counts(examples_df),
            toxic=F.sum("toxic"),
            ordinary=F.sum("ordinary"),
        )
        vocabulary = _build_vocabulary(continuations_df, totals, config)
        probs = _chances(examples_df, continuations_df, vocabulary, config.discount)
        model = ToxicityModel(
            vocabulary, np.log(probs).astype(np.float32).reshape(2, -1), config.padding
        )
        scored = (
            model.score(examples_df)
            .select("log_ratio", "toxic")
            .toArrow()
            .sort_by("log_ratio")
        )
    slope, intercept = _fit_calibration(
        scored["log_ratio"].to_numpy(), scored["toxic"].to_numpy()
    )
    return replace(model, slope=slope, intercept=intercept)
