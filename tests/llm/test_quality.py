"""Test the label model on votes of known accuracy and the quality scorer on held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from caseloom.llm import words as word_arrays
from caseloom.llm.quality import (
    drop_low_quality,
    fit_logistic,
    score_quality,
    train_quality_model,
)
from caseloom.llm.text_signals import (
    INVISIBLE,
    LOWER,
    PAUSE,
    STOP,
    SYMBOL,
    UPPER,
    TextProfiles,
    classify_character,
)
from caseloom.llm.weak_labels import (
    ABSTAIN,
    GOOD,
    JUNK,
    LABELLING_FUNCTIONS,
    LabelModel,
    apply_labelling_functions,
    sigmoid,
)
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_docs,
    generate_prose,
    with_conflicting_columns,
)

# Synthetic corruptions used to generate low-quality text.
TEXT_CORRUPTIONS = [
    lambda words: " ".join(f"{word}@@#" for word in words),
    lambda words: " ".join(f"{word.upper()}!!!" for word in words),
    lambda words: " ".join(words[:1] * len(words)),
    lambda words: " ".join(words[:4] * len(words)),
    lambda words: " > ".join(words),
    lambda words: " ".join(str(sum(word.encode()) * 7919) for word in words),
]


def make_mixed_corpus(ids: range) -> list[tuple[int, str]]:
    """Generate prose documents, corrupting every fifth one."""
    texts = {n: generate_prose(n, 30 + n % 300) for n in ids}
    return [
        (
            n,
            (
                text
                if n % 5
                else TEXT_CORRUPTIONS[n // 5 % len(TEXT_CORRUPTIONS)](text.split())
            ),
        )
        for n, text in texts.items()
    ]


def transliterate(text: str, alphabet: str, full_stop: str = ".") -> str:
    """Transliterate synthetic text into another alphabet."""
    latin = "abcdefghijklmnopqrstuvwzé"
    char_map = str.maketrans(
        f"{latin}{latin.upper()}.", alphabet + alphabet.upper() + full_stop
    )
    return text.translate(char_map)


def reference_signals(text: str) -> dict[str, float]:
    words = [word.decode() for word in text.encode().split()]
    shapes = [[classify_character(character) for character in word] for word in words]
    class_counts = Counter(
        char_class
        for shape in shapes
        for char_class in shape
        if char_class != INVISIBLE
    )
    n_letters = class_counts[LOWER] + class_counts[UPPER]
    alpha_shapes = [s for s in shapes if s[0] in (LOWER, UPPER)]
    punct_endings = [LOWER, STOP], [LOWER, PAUSE]
    word_stats = {
        "plain_words": sum(
            shape[-1] == LOWER or shape[-2:] in punct_endings for shape in alpha_shapes
        ),
        "short_words": sum(
            shape[-1] == LOWER and len(shape) <= 4 for shape in alpha_shapes
        ),
        "sentence_ends": sum(shape[-2:] == [LOWER, STOP] for shape in shapes),
        "stutters": sum(word == prev_word for word, prev_word in zip(words[1:], words)),
        "commonest_word": max(Counter(words).values(), default=0),
        "distinct_words": len(set(words)),
        "distinct_trigrams": len(set(zip(words, [None, *words], [None, None, *words]))),
    }
    return {
        "symbols": class_counts[SYMBOL] / max(class_counts.total(), 1),
        "letters": n_letters / max(class_counts.total(), 1),
        "capitals": class_counts[UPPER] / max(n_letters, 1),
        **{name: n / max(len(words), 1) for name, n in word_stats.items()},
    }


def reference_votes(text: str) -> list[int]:
    signals, votes = reference_signals(text), []
    for labeller in LABELLING_FUNCTIONS:
        value = signals[labeller.signal]
        is_good = labeller.good[0] <= value <= labeller.good[1]
        is_tolerable = labeller.tolerable[0] <= value <= labeller.tolerable[1]
        vote = GOOD if is_good else ABSTAIN if is_tolerable else JUNK
        votes.append(
            vote if len(text.encode().split()) >= labeller.min_words else ABSTAIN
        )
    return votes


def test_signals_and_votes_match_reference_regardless_of_chunking(monkeypatch):
    texts = [
        text or ""
        for _, text in [*make_edge_case_docs()[:-1], *make_mixed_corpus(range(31))]
    ]
    texts += ["Слово, ★ слово. «Да» नमस्ते। ❤️ ٣"]
    texts += [" ".join(f"{'x' * 9}{n}{'x' * 9}" for n in range(9)), ""]
    batch_profiles = TextProfiles([text.encode() for text in texts])
    assert apply_labelling_functions(
        batch_profiles, LABELLING_FUNCTIONS
    ).tolist() == list(map(reference_votes, texts))
    signals = batch_profiles.signals()
    features = batch_profiles.features(64)
    monkeypatch.setattr(word_arrays, "STRETCH_BYTES", 40)
    for i, text in enumerate(texts):
        single_profile, expected = TextProfiles([text.encode()]), reference_signals(
            text
        )
        assert {name: values[i] for name, values in signals.items()} == expected
        assert {
            name: value for name, [value] in single_profile.signals().items()
        } == expected
        assert single_profile.features(64)[0].tolist() == features[i].tolist()


def test_label_model_matches_reference_expectation_maximisation():
    vote_counts = Counter(
        tuple(reference_votes(text)) for _, text in make_mixed_corpus(range(90))
    )
    faults = [labeller.fault for labeller in LABELLING_FUNCTIONS]
    classes = [None, *dict.fromkeys(faults)]
    posteriors = {row: dict.fromkeys(classes, 0.0) for row in vote_counts}

    def compute_joint(row: tuple, label: str | None) -> float:
        factors = [
            1 + sum(n * posteriors[other][label] for other, n in vote_counts.items())
        ]
        for i in (i for i, vote in enumerate(row) if vote != ABSTAIN):
            counts = (
                [0.05, 4, 0]
                if label is None
                else [4, 1, 0] if label == faults[i] else [1, 3, 0]
            )
            for other, n in vote_counts.items():
                counts[other[i]] += n * posteriors[other][label]
            factors.append(counts[row[i]] / (counts[JUNK] + counts[GOOD]))
        return math.prod(factors)

    for _ in range(200):
        joints = {
            row: Counter({label: compute_joint(row, label) for label in classes})
            for row in vote_counts
        }
        posteriors = {
            row: {k: joint[k] / joint.total() for k in joint}
            for row, joint in joints.items()
        }
    model = LabelModel.fit(
        np.array(list(vote_counts)), np.array(list(vote_counts.values())), faults
    )
    expected = [posteriors[row][None] for row in vote_counts]
    assert model.posterior(np.array(list(vote_counts))) == pytest.approx(
        expected, abs=1e-6
    )


def test_rejects_symbol_spam_and_keeps_non_latin_prose(spark):
    scripts = [
        ("абцдефгхийклмнопчрстувшзэ", "."),
        ("αβψδεφγηιξκλμνοπθρστυωχζέ", "."),
        ("ाबचदेफगहिजकलमनोपखरसतुवभझै", "।"),
    ]
    rng = random.Random(5)
    non_latin_rows = [
        (1000 + n, transliterate(generate_prose(n, 80), *scripts[n % 3]))
        for n in range(9)
    ]
    spam = " ".join(
        "".join(rng.choices("★☆■□▲→⇒😀🔥", k=rng.randint(1, 6))) for _ in range(80)
    )
    docs = documents(
        spark, [*make_mixed_corpus(range(300)), *non_latin_rows, (2000, spam)]
    )
    model = train_quality_model(docs)
    scored = {
        row.doc_id: row
        for row in score_quality(docs.filter("doc_id > 999"), model).collect()
    }
    assert {n: row.keep for n, row in scored.items()} == {n: n < 2000 for n in scored}
    assert (
        score_quality(docs.filter("doc_id = 2000"), model, scored[2000].score)
        .first()
        .keep
    )


def test_expectation_maximisation_recovers_accuracies_without_labels():
    rng = np.random.default_rng(6)
    accuracies = np.array([0.95, 0.9, 0.7, 0.6, 0.55])
    is_good = rng.random((40_000, 1)) < 0.7
    votes = np.where((rng.random((40_000, 5)) < accuracies) == is_good, GOOD, JUNK)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True), ["junk"] * 5)
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    majority_correct = (
        (votes == GOOD).sum(axis=1) >= (votes == JUNK).sum(axis=1)
    ) == is_good[:, 0]
    assert (
        (model.posterior(votes) > 0.5) == is_good[:, 0]
    ).mean() > majority_correct.mean() + 0.03


def test_logistic_regression_converges():
    features = np.random.default_rng(7).normal(size=(500, 3)).astype(np.float32)
    labels = sigmoid(features @ np.float32([2, -1, 0]))
    assert fit_logistic(features, labels, penalty=1e-6) == pytest.approx(
        [2, -1, 0], abs=0.01
    )


def test_classifies_held_out_documents_accurately(spark):
    spam_rows = [(n, "spam " * 50) for n in range(5000, 6000)]
    train_df = documents(spark, make_mixed_corpus(range(900)) + spam_rows)
    model = train_quality_model(train_df, training_texts=600)
    predictions = score_quality(
        documents(spark, make_mixed_corpus(range(1000, 1600))), model
    ).collect()
    assert np.mean([row.keep == bool(row.doc_id % 5) for row in predictions]) > 0.99


def test_drops_only_blank_texts_from_clean_corpus(spark):
    edge_cases = [row for row in make_edge_case_docs() if row[0] != -906]
    docs = with_conflicting_columns(
        documents(
            spark, [(n, generate_prose(n, 1 + n)) for n in range(200)] + edge_cases
        )
    )
    assert collect_multiset(drop_low_quality(docs)) == collect_multiset(
        docs.filter(r"text rlike '\\S'")
    )


def test_scores_empty_and_small_inputs(spark):
    assert score_quality(documents(spark, [])).collect() == []
    assert score_quality(documents(spark, [(None, None)])).collect() == [
        (None, 0.0, False)
    ]
    scored_df = score_quality(documents(spark, make_mixed_corpus(range(30, 32))))
    assert {row.doc_id: row.keep for row in scored_df.collect()} == {
        30: False,
        31: True,
    }
