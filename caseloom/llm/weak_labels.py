"""Heuristic labelling functions and a label model that estimates their accuracy from agreement.

The label model is a latent class model based on Dawid and Skene (1979) and needs no ground truth.
A text is either good or has one of a few fault types, and each labelling function has a separate
accuracy for each class. A single junk class would be dominated by the most common fault, making
the functions that detect other faults look unreliable. Abstentions are not treated as evidence,
because they are correlated on short texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from caseloom.llm.text_signals import TextProfiles

ABSTAIN, JUNK, GOOD = -1, 0, 1
TOLERANCE = 1e-9

# Prior pseudocounts (junk, good) for a labelling function. They anchor the intended meaning of its
# votes, which matters when the corpus is tiny or has no examples of some fault.
_ON_GOOD_TEXTS = (0.05, 4.0)
_ON_ITS_FAULT = (4.0, 1.0)
_ON_OTHER_FAULTS = (1.0, 3.0)


@dataclass(frozen=True)
class LabellingFunction:
    """A threshold rule that detects a ``fault`` from one signal.

    Votes good if the signal is within ``good`` and junk if it is outside ``tolerable``. Abstains
    in between, and on texts with fewer than ``min_words`` words.
    """

    fault: str
    signal: str
    good: tuple[float, float]
    tolerable: tuple[float, float]
    min_words: int = 1


# Heuristics for running prose in languages with space-delimited words.
LABELLING_FUNCTIONS = (
    LabellingFunction("noise", "symbols", good=(0, 0.01), tolerable=(0, 0.06)),
    LabellingFunction(
        "noise", "letters", good=(0.9, 1), tolerable=(0.65, 1), min_words=10
    ),
    LabellingFunction(
        "noise", "capitals", good=(0, 0.1), tolerable=(0, 0.4), min_words=5
    ),
    LabellingFunction(
        "noise", "plain_words", good=(0.85, 1), tolerable=(0.6, 1), min_words=10
    ),
    LabellingFunction(
        "list", "short_words", good=(0.25, 0.7), tolerable=(0.12, 0.85), min_words=20
    ),
    LabellingFunction(
        "list", "sentence_ends", good=(0.02, 0.2), tolerable=(0.005, 0.4), min_words=50
    ),
    LabellingFunction(
        "repetition", "stutters", good=(0, 0.03), tolerable=(0, 0.25), min_words=5
    ),
    LabellingFunction(
        "repetition", "commonest_word", good=(0, 0.12), tolerable=(0, 0.3), min_words=20
    ),
    LabellingFunction(
        "repetition", "distinct_words", good=(0.3, 1), tolerable=(0.05, 1), min_words=20
    ),
    LabellingFunction(
        "repetition",
        "distinct_trigrams",
        good=(0.85, 1),
        tolerable=(0.5, 1),
        min_words=10,
    ),
)


def apply_labelling_functions(
    profiles: TextProfiles, labellers: Sequence[LabellingFunction]
) -> np.ndarray:
    """Return a vote matrix with one row per text and one column per labelling function."""
    signals = profiles.signals()
    votes = np.full((profiles.n_texts, len(labellers)), ABSTAIN, np.int8)
    for i, labeller in enumerate(labellers):
        value = signals[labeller.signal]
        has_min_words = profiles.n_words >= labeller.min_words
        votes[has_min_words & (value == np.clip(value, *labeller.good)), i] = GOOD
        votes[has_min_words & (value != np.clip(value, *labeller.tolerable)), i] = JUNK
    return votes


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class LabelModel:
    """A latent class model of labelling function votes.

    ``shares`` holds the class priors, with the good class first. ``chances[class, labeller, vote]``
    holds the conditional probability of each vote given the class.
    """

    shares: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, faults: Sequence[str]
    ) -> LabelModel:
        """Run expectation-maximisation to convergence on distinct vote rows and their counts.

        ``faults`` names the fault that each labelling function detects.
        """
        pseudocounts = np.array(
            [[_ON_GOOD_TEXTS] * len(faults)]
            + [
                [
                    _ON_ITS_FAULT if target_fault == fault else _ON_OTHER_FAULTS
                    for target_fault in faults
                ]
                for fault in dict.fromkeys(faults)
            ]
        )
        memberships = np.zeros((len(votes), len(pseudocounts)))
        while True:
            weights = memberships * counts[:, None]
            vote_counts = np.tensordot(weights, _one_hot(votes), (0, 0)) + pseudocounts
            class_counts = weights.sum(axis=0) + 1
            model = cls(
                class_counts / class_counts.sum(),
                vote_counts / vote_counts.sum(axis=2, keepdims=True),
            )
            previous = memberships
            memberships = model.memberships(votes)
            if np.abs(memberships - previous).max(initial=0) < TOLERANCE:
                return model

    def memberships(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of each class for each row of votes."""
        log_likelihoods = np.tensordot(
            _one_hot(votes), np.log(self.chances), ((1, 2), (1, 2))
        )
        joint = self.shares * np.exp(
            log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
        )
        return joint / joint.sum(axis=1, keepdims=True)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the text is good for each row of votes."""
        return self.memberships(votes)[:, 0]

    def accuracies(self) -> np.ndarray:
        """Return the estimated accuracy of each labelling function, excluding abstentions."""
        good_accuracy = self.chances[0, :, GOOD]
        junk_accuracy = self.chances[1:, :, JUNK]
        return self.shares[0] * good_accuracy + self.shares[1:] @ junk_accuracy


def _one_hot(votes: np.ndarray) -> np.ndarray:
    return votes[:, :, None] == np.array([JUNK, GOOD])
