"""Heuristic labelling functions, and a label model that estimates their accuracies from their agreement.

The model follows Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates Using the
EM Algorithm" (1979), and needs no ground-truth labels. Abstentions are ignored: many labelling functions
abstain together on short texts, which the model would otherwise treat as a separate class.
"""

import re
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import hash_isin, is_run_start
from tillhouse.llm.words import PRESERVE_CASE, ByteCounts, TokenizedTexts

BAD, ABSTAIN, GOOD = 0, 1, 2

# The most frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = """
    the of and to a in is that it for was with as on be by
    der die und den von zu das mit sich des auf für ist im dem nicht ein
    de la le et les en un du une que est pour qui dans
    el y los del se las por con no una su para
"""

# Character classes by byte. Non-ASCII bytes are treated as lowercase letters.
_CHAR_CLASS_PATTERNS = (
    rb"[a-z\x80-\xFF]",
    rb"[A-Z]",
    rb"[0-9]",
    rb"[.]",
    rb"[,;:]",
    rb"[!?]",
    rb"[#*$%&|<>]",
    rb"(?s).",
)
_LOWER, _UPPER, _DIGIT, _STOP, _COMMA, _EXCLAMATION = range(6)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            char_class
            for char_class, pattern in enumerate(_CHAR_CLASS_PATTERNS)
            if re.match(pattern, bytes([byte]))
        )
        for byte in range(256)
    ],
    np.uint8,
)


class TextFeatures:
    """Text features for labelling functions and scorers. Duplicate lines count once, as they are easy to remove."""

    def __init__(self, texts: Sequence[bytes]):
        self._texts = [b"\n".join(dict.fromkeys(text.split(b"\n"))) for text in texts]
        self.words = words = TokenizedTexts(self._texts, PRESERVE_CASE)
        data = np.frombuffer(words.data, np.uint8)
        positions = (
            words.starts,
            np.maximum(words.ends - 2, words.starts),
            words.ends - 1,
        )
        self.first_kind, self.second_last_kind, self.last_kind = (
            _BYTE_TO_CHAR_CLASS.take(data[position]) for position in positions
        )
        self.in_repeat = words.in_repeated_window(3)
        self.is_stutter = ~is_run_start(words.hashes, words.owners)

    @cached_property
    def _bytes(self) -> ByteCounts:
        return ByteCounts(self._texts)

    def share_of_words(self, word_mask: np.ndarray) -> np.ndarray:
        return self.words.total(word_mask) / np.maximum(self.words.counts, 1)

    def share_of_bytes(self, byte_class: bytes) -> np.ndarray:
        return self._bytes.of(byte_class) / np.maximum(self._bytes.of(rb"\S"), 1)


class LabellingFunction(NamedTuple):
    """Votes GOOD or BAD when `measure` reaches that threshold. Abstains in between and on texts below `min_words`."""

    measure: Callable[[TextFeatures], np.ndarray]
    good: float
    bad: float
    min_words: int = 1

    def vote(self, features: TextFeatures) -> np.ndarray:
        scores = (self.measure(features) - self.bad) / (self.good - self.bad)
        votes = np.select([scores <= 0, scores >= 1], [BAD, GOOD], ABSTAIN)
        return np.where(features.words.counts >= self.min_words, votes, ABSTAIN)


def _plain_word_ratio(seen: TextFeatures) -> np.ndarray:
    """Return the fraction of words that start with a letter and end in lowercase, allowing one trailing punctuation mark."""
    ends_with_punct = (
        (seen.second_last_kind == _LOWER)
        & (seen.last_kind >= _STOP)
        & (seen.last_kind <= _EXCLAMATION)
    )
    return seen.share_of_words(
        (seen.first_kind <= _UPPER) & ((seen.last_kind == _LOWER) | ends_with_punct)
    )


def _function_word_ratio(seen: TextFeatures) -> np.ndarray:
    function_word_hashes = TokenizedTexts(
        [FUNCTION_WORDS.encode()], PRESERVE_CASE
    ).hashes
    return seen.share_of_words(
        hash_isin(seen.words.hashes, function_word_hashes) & ~seen.is_stutter
    )


LABELLING_FUNCTIONS = {
    "plain_words": LabellingFunction(
        _plain_word_ratio, good=0.85, bad=0.65, min_words=8
    ),
    "function_words": LabellingFunction(
        _function_word_ratio, good=0.15, bad=0.06, min_words=25
    ),
    "stops": LabellingFunction(
        lambda seen: seen.share_of_words(seen.last_kind == _STOP),
        good=0.04,
        bad=0.02,
        min_words=50,
    ),
    "letters": LabellingFunction(
        lambda seen: seen.share_of_bytes(rb"[A-Za-z\x80-\xFF]"),
        good=0.92,
        bad=0.8,
        min_words=8,
    ),
    "symbols": LabellingFunction(
        lambda seen: seen.share_of_bytes(rb"[#*$%&|<>]"), good=0.005, bad=0.05
    ),
    "capitals": LabellingFunction(
        lambda seen: seen.share_of_bytes(rb"[A-Z]"), good=0.08, bad=0.3, min_words=4
    ),
    "exclamations": LabellingFunction(
        lambda seen: seen.share_of_words(seen.last_kind == _EXCLAMATION),
        good=0.03,
        bad=0.25,
    ),
    "non_words": LabellingFunction(
        lambda seen: seen.share_of_words(seen.first_kind >= _DIGIT), good=0.05, bad=0.25
    ),
    "repeated_phrases": LabellingFunction(
        lambda seen: seen.share_of_words(seen.in_repeat), good=0.2, bad=0.6, min_words=8
    ),
    "stutter": LabellingFunction(
        lambda seen: seen.share_of_words(seen.is_stutter),
        good=0.05,
        bad=0.3,
        min_words=8,
    ),
}


class LabelModel(NamedTuple):
    """The prior probability of a good document, and per-class vote accuracies as `accuracies[labeller, is_good]`."""

    prior: float
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good, for each row of votes."""
        specificity, sensitivity = self.accuracies.T
        good_log_ratio = (votes == GOOD) @ np.log(sensitivity / (1 - specificity))
        bad_log_ratio = (votes == BAD) @ np.log(specificity / (1 - sensitivity))
        return logistic(
            np.log(self.prior / (1 - self.prior)) + good_log_ratio - bad_log_ratio
        )


def apply_labelling_functions(features: TextFeatures) -> np.ndarray:
    """Return the label matrix, with one row per text and one column per entry in LABELLING_FUNCTIONS."""
    return np.stack(
        [labeller.vote(features) for labeller in LABELLING_FUNCTIONS.values()], axis=1
    )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, max_iterations: int = 200
) -> LabelModel:
    """Fit the label model by expectation-maximisation on distinct vote rows, weighted by their document `counts`.

    Initialisation assumes that two BAD votes indicate a bad document, which also prevents label switching. Each
    labelling function is smoothed with pseudo-counts of two correct votes and one incorrect, so no accuracy is 0 or 1.
    """
    is_bad_vote = (votes == BAD).T
    is_good_vote = (votes == GOOD).T
    p_good = logistic(9 - 5 * is_bad_vote.sum(axis=0))
    for _ in range(max_iterations):
        weights = counts[:, None] * np.stack([1 - p_good, p_good], axis=1)
        correct_votes = np.stack(
            [is_bad_vote @ weights[:, 0], is_good_vote @ weights[:, 1]], axis=1
        )
        total_votes = (is_bad_vote | is_good_vote) @ weights
        model = LabelModel(
            (weights[:, 1].sum() + 2) / (counts.sum() + 3),
            (correct_votes + 2) / (total_votes + 3),
        )
        prev_p_good = p_good
        p_good = model.posterior(votes)
        if np.allclose(prev_p_good, p_good, atol=1e-7):
            break
    return model


def logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
