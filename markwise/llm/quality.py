"""A weakly supervised quality classifier that needs no labelled documents.

Heuristic labellers vote on every document. Expectation-maximisation estimates their accuracies from
their agreement (Dawid and Skene, 1979) and gives each document a probability of being good. A logistic
regression on hashed words and word shapes is trained on these soft labels. It then scores every document,
including those on which the labellers abstain or disagree.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markwise.llm import ragged, tasks
from markwise.llm.text_traits import (
    ABSTAIN,
    BAD,
    GOOD,
    LABELLERS,
    PADDING,
    SHAPES,
    Labeller,
    TextTraits,
)
from markwise.llm.words import hash_strings, mix64
from markwise.sources.scratch import Scratch

THRESHOLD = 0.5

_FITTING_TASKS = 4
_MAX_NEWTON_STEPS = 100
_OUTCOMES = 3
# Vote pseudo-counts (bad, abstain, good) for bad and good documents. Assuming that labellers beat chance
# prevents label switching and keeps the two classes separate when a corpus contains only one.
_PRIOR_VOTES = np.array([[6.0, 3.0, 1.0], [0.5, 3.0, 6.5]])


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the classifier. Labeller accuracies are always estimated from all documents.

    max_examples: approximate maximum number of training documents, sampled by hash.
    feature_bits: log2 of the number of hashed features; task memory is quadratic in the number of features.
    penalty: L2 regularisation strength.
    tolerance: training stops when twice the log-likelihood gain falls below this value.
    """

    max_examples: int = 20_000
    feature_bits: int = 10
    penalty: float = 0.05
    tolerance: float = 0.5


@dataclass(frozen=True)
class LabelModel:
    """Class priors (bad, good) and conditional vote probabilities indexed by `[labeller, class, vote]`."""

    classes: np.ndarray
    votes: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the document is good for each row of votes."""
        log_joint = np.log(self.classes) + np.log(self.votes)[
            np.arange(votes.shape[1]), :, votes
        ].sum(axis=1)
        return np.exp(log_joint[:, 1] - np.logaddexp(log_joint[:, 0], log_joint[:, 1]))

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labeller, excluding abstentions."""
        p_correct = (
            self.classes[0] * self.votes[:, 0, BAD]
            + self.classes[1] * self.votes[:, 1, GOOD]
        )
        return p_correct / ((1 - self.votes[:, :, ABSTAIN]) @ self.classes)


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray
) -> tuple[LabelModel, np.ndarray]:
    """Run EM to convergence on distinct vote patterns weighted by `counts`; return the model and posteriors.

    Unanimous votes are treated as ground truth. Otherwise a corpus without bad documents would still be
    split into two classes, based on differences unrelated to quality.
    """
    n_bad = (patterns == BAD).sum(axis=1)
    n_good = (patterns == GOOD).sum(axis=1)
    p_good = np.where(n_bad == 0, 1.0, n_good / np.maximum(n_good + n_bad, 1))
    one_hot = np.eye(_OUTCOMES)[patterns]
    while True:
        soft_counts = np.column_stack([1 - p_good, p_good]) * counts[:, None]
        class_counts = soft_counts.sum(axis=0) + 1
        vote_counts = np.einsum("pc,plv->lcv", soft_counts, one_hot) + _PRIOR_VOTES
        model = LabelModel(
            class_counts / class_counts.sum(),
            vote_counts / vote_counts.sum(axis=2, keepdims=True),
        )
        prev_p_good = p_good
        p_good = np.where((n_bad > 0) & (n_good > 0), model.posterior(patterns), p_good)
        if np.abs(p_good - prev_p_good).max(initial=0) < 1e-7:
            return model, p_good


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _extract_features(
    traits: TextTraits, feature_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return square-rooted relative frequencies of words, shapes and shape bigrams as CSR (indices, values, bounds)."""
    words = traits.words
    mask = np.uint64((1 << feature_bits) - 1)
    shape_hashes = (
        mix64(np.arange(SHAPES * (SHAPES + 1), dtype=np.uint64)) & mask
    ).astype(np.int64)
    word_hashes = (hash_strings(words.distinct) & mask).astype(np.int64)
    shape_bigrams = (words.previous(traits.shapes, 0) + 1) * SHAPES + traits.shapes
    indices = np.stack(
        [
            word_hashes[words.codes],
            shape_hashes[traits.shapes],
            shape_hashes[shape_bigrams],
        ]
    )
    keys, counts = np.unique(
        traits.owners << feature_bits | indices, return_counts=True
    )
    doc_indices = keys >> feature_bits
    frequencies = counts / (words.counts[doc_indices] + PADDING)
    return (
        keys & int(mask),
        np.sqrt(frequencies),
        np.searchsorted(doc_indices, range(len(words.bounds))),
    )


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression over hashed features, with the estimated accuracy of each labeller."""

    weights: np.ndarray
    intercept: float
    accuracies: dict[str, float]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is good."""
        traits = TextTraits(texts)
        indices, values, bounds = _extract_features(
            traits, len(self.weights).bit_length() - 1
        )
        logits = self.intercept + ragged.sums(self.weights[indices] * values, bounds)
        return np.where(traits.words.counts > 0, _sigmoid(logits), 0.0)

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add `score`, the probability that the text is good, and `kept`. Null texts and texts without words score 0."""
        model = docs.sparkSession.sparkContext.broadcast(self)
        score = tasks.map_texts(
            docs.sparkSession,
            lambda texts: pa.array(model.value.scores(texts)),
            "double",
        )
        return docs.withColumn("score", score).withColumn(
            "kept", F.col("score") >= threshold
        )

    def drop_poor(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score at least `threshold`, with their columns unchanged."""
        return (
            self.score(docs.select("text", F.struct("*").alias("row")), threshold)
            .filter("kept")
            .select("row.*")
        )


def _encode_votes(traits: TextTraits, labellers: list[Labeller]) -> np.ndarray:
    """Encode each text's votes as a single base-3 integer."""
    return np.column_stack(
        [labeller(traits) for labeller in labellers]
    ) @ _OUTCOMES ** np.arange(len(labellers))


def _build_soft_label_examples(
    texts: DataFrame,
    labellers: list[Labeller],
    posteriors: dict[int, float],
    feature_bits: int,
) -> DataFrame:
    """Return each text's sparse features (`slots`, `values`) and soft label (`good`)."""

    def build_examples(batches: tasks.Batches) -> Iterator[list]:
        for batch in batches:
            for chunk in tasks.slice_texts(batch["text"]):
                traits = TextTraits(batch["text"][chunk].cast(pa.string()))
                indices, values, bounds = _extract_features(traits, feature_bits)
                soft_labels = [
                    posteriors[code]
                    for code in _encode_votes(traits, labellers).tolist()
                ]
                sparse_columns = indices.astype(np.int16), values.astype(np.float32)
                yield [
                    *(ragged.to_lists(column, bounds) for column in sparse_columns),
                    soft_labels,
                ]

    return tasks.map_batches(
        texts, build_examples, "slots array<short>, values array<float>, good double"
    )


def _newton_terms(batches: tasks.Batches, weights: np.ndarray) -> Iterator[list]:
    """Yield one partition's contribution to the logistic loss Hessian, with its gradient as the last row."""
    terms = np.zeros((len(weights) + 1, len(weights)), np.float32)
    for batch in batches:
        indices, bounds = ragged.from_lists(batch["slots"])
        features = np.zeros((batch.num_rows, len(weights)), np.float32)
        features[ragged.owners(bounds), indices], features[:, -1] = (
            batch["values"].flatten().to_numpy(),
            1,
        )
        scores = _sigmoid(features @ weights)
        terms[-1] += (scores - batch["good"].to_numpy().astype(np.float32)) @ features
        features *= np.sqrt(scores * (1 - scores))[:, None]
        terms[:-1] += features.T @ features
    yield [[terms.tobytes()]]


def _newton_step(
    batches: tasks.Batches, weights: np.ndarray, penalty: float
) -> Iterator[list]:
    """Sum the `_newton_terms` of the few training partitions and yield each weight's step and gradient."""
    terms = np.zeros((len(weights) + 1, len(weights)))
    for batch in batches:
        for partial_terms in batch["terms"]:
            terms += np.frombuffer(partial_terms.as_buffer(), np.float32).reshape(
                terms.shape
            )
    gradient = terms[-1] + penalty * weights
    yield [
        np.linalg.solve(terms[:-1] + penalty * np.eye(len(weights)), gradient),
        gradient,
    ]


def _fit_logistic_regression(examples: DataFrame, config: TrainingConfig) -> np.ndarray:
    """Fit by Newton's method, one pass over the examples per step; return the weights followed by the intercept.

    The Hessian stays on the executors. Only the step and gradient are collected to the driver.
    """
    weights = np.zeros((1 << config.feature_bits) + 1, np.float32)
    for _ in range(_MAX_NEWTON_STEPS):
        partial_terms = tasks.map_batches(
            examples, partial(_newton_terms, weights=weights), "terms binary"
        )
        solve = partial(_newton_step, weights=weights, penalty=config.penalty)
        step_rows = tasks.map_batches(
            partial_terms.repartition(1), solve, "step double, gradient double"
        ).collect()
        if not step_rows:
            return weights
        step, gradient = np.array(step_rows).T
        weights = (weights - step).astype(np.float32)
        if step @ gradient < config.tolerance:
            return weights
    raise RuntimeError(f"The scorer did not converge in {_MAX_NEWTON_STEPS} steps")


def fit(
    docs: DataFrame,
    labellers: Mapping[str, Labeller] = LABELLERS,
    config: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Fit a model on unlabelled texts, counting duplicate rows too. A model fitted on no rows scores texts 0.5.

    Only the document count per vote pattern is collected to the driver: at most
    `3 ** len(labellers)` rows.
    """
    labeller_fns = list(labellers.values())
    votes = tasks.map_texts(
        docs.sparkSession,
        lambda texts: pa.array(_encode_votes(TextTraits(texts), labeller_fns)),
        "long",
    )
    pattern_counts = (
        docs.select(votes.alias("votes"))
        .groupBy("votes")
        .count()
        .toArrow()
        .sort_by("votes")
    )
    codes = pattern_counts["votes"].to_numpy()
    counts = pattern_counts["count"].to_numpy()
    label_model, p_good = fit_label_model(
        codes[:, None] // _OUTCOMES ** np.arange(len(labeller_fns)) % _OUTCOMES, counts
    )
    accuracies = dict(zip(labellers, label_model.accuracies.tolist()))

    is_sampled = (
        F.pmod(F.xxhash64("doc_id", "text"), max(int(counts.sum()), 1))
        < config.max_examples
    )
    sample = (
        docs.filter(is_sampled).select(tasks.sanitize_text().alias("text")).distinct()
    )
    examples = _build_soft_label_examples(
        sample,
        labeller_fns,
        dict(zip(codes.tolist(), p_good.tolist())),
        config.feature_bits,
    )
    with Scratch(docs.sparkSession) as scratch:
        coefficients = _fit_logistic_regression(
            scratch.keep(examples, "examples").coalesce(_FITTING_TASKS), config
        )
    return QualityModel(coefficients[:-1], float(coefficients[-1]), accuracies)
