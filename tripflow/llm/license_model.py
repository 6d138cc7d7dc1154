"""Calibrated logistic regression on word n-grams for classifying license families."""

import random
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache, cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tripflow.llm import license_texts
from tripflow.llm.license_texts import NONE, UNKNOWN
from tripflow.llm.units import TermUnits, hash_ngrams

GRAM_LENGTHS = (1, 2)
EXAMPLES_PER_CLASS = 200
SHORTEST_EXCERPT = 12
HELD_OUT_SHARE = 0.25
EPOCHS = 120
LEARNING_RATE = 0.5
WEIGHT_DECAY = 2e-4

_FUNCTION_WORDS = (
    "a an and are as at be by for from in is it no of on or that the this to with"
)
_SLOT_BITS = 18

Bigrams = frozenset[tuple[str, str]]


@dataclass(frozen=True)
class LicenseModel:
    """License family classifier.

    ``weights`` has one row per n-gram hash in the sorted ``grams`` array and one column per class.
    """

    classes: tuple[str, ...]
    grams: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray
    templates: Mapping[str, Sequence[str]]
    temperature: float = 1.0

    def probabilities(self, paragraphs: pa.Array) -> np.ndarray:
        """Return the calibrated class probabilities for each paragraph."""
        return _softmax(
            self.logits(self.features(paragraphs), len(paragraphs)) / self.temperature
        )

    def features(self, paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse binary paragraph-by-vocabulary matrix as row and column indices."""
        flat_ids = []
        for rows, hashes in _hash_ngrams(paragraphs):
            candidates = np.flatnonzero(self._is_used_slot[_hashes_to_slots(hashes)])
            columns = self.grams.searchsorted(hashes[candidates])
            in_vocab = self.grams.take(columns, mode="clip") == hashes[candidates]
            flat_ids.append(
                rows[candidates[in_vocab]] * len(self.grams) + columns[in_vocab]
            )
        sorted_ids = np.sort(np.concatenate(flat_ids))
        return np.divmod(
            sorted_ids[np.diff(sorted_ids, prepend=-1) > 0], len(self.grams)
        )

    def logits(
        self, features: tuple[np.ndarray, np.ndarray], num_paragraphs: int
    ) -> np.ndarray:
        """Return the uncalibrated class scores for each paragraph."""
        rows, columns = features
        return (
            _sparse_matmul(self.weights, columns, rows, num_paragraphs)
            + self.intercepts
        )

    def similarities(self, paragraph: str) -> dict[str, float]:
        """Return, per class, the highest fraction of a template's bigrams found in the paragraph.

        Bigrams shared by many classes are down-weighted, so a generic phrase such as
        "licensed under" cannot confirm a family.
        """
        bigrams = _extract_bigrams(paragraph)
        return {
            label: max(
                round(self._mass(pairs & bigrams) / self._mass(pairs), 6)
                for pairs in templates
            )
            for label, templates in self._template_pairs.items()
        }

    def _mass(self, pairs: Bigrams) -> float:
        return sum(self._classes_with_pair[pair] ** -0.5 for pair in pairs)

    @cached_property
    def _is_used_slot(self) -> np.ndarray:
        return np.bincount(_hashes_to_slots(self.grams), minlength=2**_SLOT_BITS) > 0

    @cached_property
    def _template_pairs(self) -> dict[str, list[Bigrams]]:
        return {
            label: list(map(_extract_bigrams, texts))
            for label, texts in self.templates.items()
        }

    @cached_property
    def _classes_with_pair(self) -> Counter:
        return Counter(
            pair
            for pair_sets in self._template_pairs.values()
            for pair in set().union(*pair_sets)
        )


@cache
def default_model() -> LicenseModel:
    """Return the cached model trained on the templates in :mod:`tripflow.llm.license_texts`."""
    return train_license_model(license_texts.TEMPLATES)


def train_license_model(
    templates: Mapping[str, Sequence[str]], seed: int = 0
) -> LicenseModel:
    """Train a classifier on augmented copies of each family's templates.

    Templates must have at least two words. Two classes are added: ``unknown`` for other licenses
    and ``none`` for non-license text. The dataset has ``EXAMPLES_PER_CLASS`` paragraphs per family
    and is independent of the corpus. A validation split is held out to calibrate the
    probabilities by temperature scaling.
    """
    examples = list(_generate_examples(templates, random.Random(seed)))
    random.Random(seed).shuffle(examples)
    classes = (*templates, UNKNOWN, NONE)
    texts = pa.array([text for text, _ in examples])
    labels = np.array([classes.index(label) for _, label in examples])
    val_size = int(HELD_OUT_SHARE * len(examples))

    train_hashes = np.concatenate(
        [hashes for _, hashes in _hash_ngrams(texts[val_size:])]
    )
    vocab, counts = np.unique(train_hashes, return_counts=True)
    vocab = vocab[counts > 1]
    initial_model = LicenseModel(
        classes,
        vocab,
        np.zeros((len(vocab), len(classes))),
        np.zeros(len(classes)),
        {**templates, UNKNOWN: license_texts.GRANT_TEMPLATES},
    )
    model = _fit_adagrad(initial_model, texts[val_size:], labels[val_size:])
    return replace(
        model,
        temperature=_calibrate_temperature(model, texts[:val_size], labels[:val_size]),
    )


def _fit_adagrad(
    model: LicenseModel, texts: pa.Array, labels: np.ndarray
) -> LicenseModel:
    """Minimize the L2-regularized cross-entropy loss with AdaGrad."""
    rows, columns = features = model.features(texts)
    targets = np.eye(len(model.classes))[labels]
    squared_grad_sum = np.full((len(model.grams) + 1, len(model.classes)), 1e-5)
    for _ in range(EPOCHS):
        errors = (_softmax(model.logits(features, len(texts))) - targets) / len(texts)
        weight_grad = (
            _sparse_matmul(errors, rows, columns, len(model.grams))
            + WEIGHT_DECAY * model.weights
        )
        gradient = np.vstack([weight_grad, errors.sum(axis=0)])
        squared_grad_sum += gradient**2
        step = LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
        model = replace(
            model,
            weights=model.weights - step[:-1],
            intercepts=model.intercepts - step[-1],
        )
    return model


def _calibrate_temperature(
    model: LicenseModel, texts: pa.Array, labels: np.ndarray
) -> float:
    """Grid-search for the softmax temperature that maximizes the validation log-likelihood."""
    logits = model.logits(model.features(texts), len(texts))

    def log_likelihood(temperature: float) -> float:
        return np.log(
            _softmax(logits / temperature)[np.arange(len(labels)), labels]
        ).sum()

    return float(max(np.geomspace(0.5, 4, 25), key=log_likelihood))


def _generate_examples(
    templates: Mapping[str, Sequence[str]], rng: random.Random
) -> Iterator[tuple[str, str]]:
    """Yield (paragraph, label) pairs. ``none`` is the majority class, as in a real corpus."""
    license_words = " ".join(
        text for texts in templates.values() for text in texts
    ).split()
    for _ in range(EXAMPLES_PER_CLASS):
        for family, texts in templates.items():
            yield _augment_text(rng.choice(texts), rng), family
        for name in (rng.choice(license_texts.OTHER_LICENSES), _generate_oov_word(rng)):
            yield _augment_text(
                rng.choice(license_texts.GRANT_TEMPLATES).format(name), rng
            ), UNKNOWN
        for _ in range(2):
            yield _augment_text(
                rng.choice(license_texts.NON_LICENSE_SENTENCES), rng
            ), NONE
            yield _augment_text(rng.choice(license_words), rng), NONE
            yield " ".join(
                _generate_filler_words(rng.choice((0, 3, 20, 200)), rng)
            ), NONE


def _augment_text(text: str, rng: random.Random) -> str:
    """Randomly crop the text, replace some words and version numbers, and pad it with filler."""
    words = re.sub(r"\b[1-4]\b", lambda _: rng.choice("1234"), text).split()
    length = max(rng.randint(0, 2 * len(words)), SHORTEST_EXCERPT)
    max_start = max(len(words) - length, 0)
    words = words[rng.choice((0, rng.randint(0, max_start), max_start)) :][:length]
    words = [word if rng.random() > 0.06 else _generate_oov_word(rng) for word in words]
    prefix, suffix = (
        _generate_filler_words(rng.choice((0, 0, 4, 30)), rng) for _ in range(2)
    )
    return " ".join([*prefix, *words, *suffix])


def _generate_filler_words(count: int, rng: random.Random) -> list[str]:
    stop_words = _FUNCTION_WORDS.split()
    return [
        rng.choice((rng.choice(stop_words), _generate_oov_word(rng)))
        for _ in range(count)
    ]


def _generate_oov_word(rng: random.Random) -> str:
    return rng.randbytes(6).hex()


def _hash_ngrams(paragraphs: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the paragraph indices and hashes of all n-grams, one n-gram length at a time."""
    terms = TermUnits(paragraphs)
    words = terms.symbols()
    rows = np.repeat(np.arange(len(paragraphs)), terms.sizes)
    for length in GRAM_LENGTHS:
        hashes = hash_ngrams(words, length)
        same_paragraph = rows[: len(hashes)] == rows[length - 1 :]
        yield rows[length - 1 :][same_paragraph], hashes[same_paragraph]


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


def _sparse_matmul(
    matrix: np.ndarray, src_rows: np.ndarray, dst_rows: np.ndarray, num_rows: int
) -> np.ndarray:
    """Compute a sparse product by adding ``matrix[src_rows[i]]`` to output row ``dst_rows[i]``."""
    return np.column_stack(
        [
            np.bincount(dst_rows, column[src_rows], num_rows)
            for column in matrix.T.copy()
        ]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _extract_bigrams(text: str) -> Bigrams:
    """Return the word bigrams, excluding any that span the ``{}`` license name placeholder."""
    parts = text.lower().replace("licence", "license").split("{}")
    return frozenset(
        pair for part in parts for pair in pairwise(re.findall(r"[^\W_]+", part))
    )
