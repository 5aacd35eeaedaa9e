"""Word-shape features and the heuristic labelling functions that use them to rate text quality."""

import unicodedata
from collections.abc import Callable
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from markwise.llm import ragged
from markwise.llm.words import Words

# A word's shape is a bitmask of these trait flags. Letters in caseless scripts count as lowercase.
LOWER, UPPER, DIGIT, PUNCTUATION, SYMBOL, ENDS_SENTENCE, SHORT, LONG, REPEAT = (
    1 << bit for bit in range(9)
)
SHAPES = 2 * REPEAT

BAD, ABSTAIN, GOOD = range(3)

# Pseudo-count of plain words added to every text, so that a single number cannot get a short text labelled bad.
PADDING = 10

_PROSE_PUNCTUATION = ".,;:!?'\"()-–—‘’“”«»¿¡。、，！？"
_SENTENCE_ENDS = ".!?。！？"
_SHORT_WORD, _LONG_WORD = 3, 24
_MIN_GOOD_WORDS = 30


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return UPPER if category == "Lu" else LOWER
    return (
        DIGIT
        if category[0] == "N"
        else PUNCTUATION if character in _PROSE_PUNCTUATION else SYMBOL
    )


@cache
def _character_trait_table() -> np.ndarray:
    """Build the Basic Multilingual Plane trait lookup table. Higher code points use the last entry, `SYMBOL`."""
    return np.array(
        [_classify_character(chr(code_point)) for code_point in range(1 << 16)],
        np.int16,
    )


def _word_shapes(words: pa.Array) -> np.ndarray:
    code_points = np.frombuffer(
        ragged.from_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    char_traits = _character_trait_table().take(code_points, mode="clip")
    lengths = pc.utf8_length(words).to_numpy()
    last_indices = ragged.bounds_from_lengths(lengths)[1:] - 1
    ends_sentence = np.isin(code_points[last_indices], list(map(ord, _SENTENCE_ENDS)))
    ends_sentence &= (lengths > 1) & (char_traits[last_indices - 1] < PUNCTUATION)
    word_traits = np.bitwise_or.reduceat(char_traits, last_indices - lengths + 1)
    return (
        word_traits
        + ENDS_SENTENCE * ends_sentence
        + SHORT * (lengths <= _SHORT_WORD)
        + LONG * (lengths > _LONG_WORD)
    )


class TextTraits:
    """The tokenized `words` and per-word `shapes` bitmasks for a batch of texts."""

    def __init__(self, texts: pa.Array):
        self.words = words = Words.of(texts)
        self.shapes = _word_shapes(words.distinct)[words.codes] + REPEAT * (
            words.codes == words.previous(words.codes, -1)
        )
        self.owners = ragged.owners(words.bounds)

    @cached_property
    def _shape_shares(self) -> np.ndarray:
        counts = np.bincount(
            self.owners * SHAPES + self.shapes,
            minlength=len(self.words.counts) * SHAPES,
        )
        counts[LOWER::SHAPES] += PADDING
        return counts.reshape(-1, SHAPES) / (self.words.counts + PADDING)[:, None]

    def share(self, having: int = 0, lacking: int = 0) -> np.ndarray:
        """Return each text's fraction of words with all `having` flags and no `lacking` flags set."""
        return self._shape_shares @ (np.arange(SHAPES) & (having | lacking) == having)

    def if_long(self, metric: np.ndarray) -> np.ndarray:
        """Mask `metric` with NaN for texts that are too short for it to be reliable."""
        return np.where(self.words.counts >= _MIN_GOOD_WORDS, metric, np.nan)

    @property
    def variety(self) -> np.ndarray:
        """Lexical diversity of each text as Herdan's C: log(distinct words) / log(total words)."""
        text_word_pairs = np.sort(self.owners << 32 | self.words.codes)
        distinct_counts = ragged.sums(
            np.diff(text_word_pairs, prepend=-1) != 0, self.words.bounds
        )
        return np.log(np.maximum(distinct_counts, 1)) / np.log(
            np.maximum(self.words.counts, 2)
        )


def _vote_higher_is_better(
    metric: np.ndarray, bad_threshold: float, good_threshold: float
) -> np.ndarray:
    return np.select(
        [metric < bad_threshold, metric >= good_threshold], [BAD, GOOD], ABSTAIN
    )


def _vote_lower_is_better(
    metric: np.ndarray, bad_threshold: float, good_threshold: float = -1
) -> np.ndarray:
    return np.select(
        [metric > bad_threshold, metric <= good_threshold], [BAD, GOOD], ABSTAIN
    )


Labeller = Callable[[TextTraits], np.ndarray]

# The labelling functions overlap intentionally: estimating their accuracies from agreement requires multiple votes.
LABELLERS: dict[str, Labeller] = {
    "plain_words": lambda traits: _vote_higher_is_better(
        traits.share(LOWER, lacking=SYMBOL | REPEAT), 0.7, 0.85
    ),
    "little_words": lambda traits: _vote_higher_is_better(
        traits.if_long(traits.share(LOWER | SHORT, lacking=SYMBOL | REPEAT)), 0.15, 0.25
    ),
    "sentences": lambda traits: _vote_higher_is_better(
        traits.if_long(traits.share(ENDS_SENTENCE, lacking=REPEAT)), 0.02, 0.05
    ),
    "variety": lambda traits: _vote_higher_is_better(
        traits.if_long(traits.variety), 0.75, 0.88
    ),
    "symbols": lambda traits: _vote_lower_is_better(traits.share(SYMBOL), 0.2, 0.05),
    "letterless_words": lambda traits: _vote_lower_is_better(
        traits.share(lacking=LOWER | UPPER), 0.2
    ),
    "shouting": lambda traits: _vote_lower_is_better(
        traits.share(UPPER, lacking=LOWER | SHORT), 0.3
    ),
    "stutter": lambda traits: _vote_lower_is_better(traits.share(REPEAT), 0.25),
    "overlong_words": lambda traits: _vote_lower_is_better(traits.share(LONG), 0.25),
}
