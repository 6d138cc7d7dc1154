"""Document toxicity scoring with fuzzy lexicon matching and context weighting."""

import operator
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.corpus import sanitize_utf8
from tripflow.llm.levenshtein import LexiconAutomaton
from tripflow.llm.tasks import annotate, chunk_by_bytes, to_object_array
from tripflow.llm.units import TermUnits

# Seed lexicon of common English, German, French and Spanish insults, usable without labeled data.
SEED_TERMS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "disgusting",
    "dumbass",
    "idiot",
    "imbecile",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "trash",
    "worthless",
    "arschloch",
    "dummkopf",
    "trottel",
    "vollidiot",
    "abruti",
    "connard",
    "crétin",
    "salaud",
    "estúpido",
    "gilipollas",
    "idiota",
    "imbécil",
)
SEED_WEIGHT = 0.8

# Benign words within the allowed edit distance of a seed term.
SEED_ALLOWLIST = (
    "batch",
    "birch",
    "blown",
    "boron",
    "botch",
    "brash",
    "butch",
    "closer",
    "crash",
    "crown",
    "digesting",
    "discussing",
    "disgorging",
    "disguising",
    "disputing",
    "distrusting",
    "ditch",
    "flown",
    "hitch",
    "idiom",
    "idioma",
    "itch",
    "laser",
    "loner",
    "looser",
    "lose",
    "loses",
    "lover",
    "lower",
    "pitch",
    "poser",
    "rash",
    "salad",
    "thrash",
    "witch",
    "wordless",
)

# Multiplier applied to a term's weight once per edit.
EDIT_DISCOUNT = 0.8

CONTEXT_WORDS = 8

# Hit strength multiplier for each context type. Several may apply to the same hit.
CONTEXT_FACTORS = {"quoted": 0.15, "reported": 0.3, "negated": 0.3, "aimed": 1.5}

_OPEN_QUOTE = re.compile(
    r"""(?:[“„«‘]|(?<![^\s(:])["'](?=\w|$))(?:[^"'”“»’]|\b['’]\b)*$"""
)
_CLOSING_QUOTE = re.compile(r"""[^"“„«]*?(?:[”»]|(?<!\s)"(?!\w))""")
_REPORTED = re.compile(
    r"\b(?:said|says|wrote|writes|quoted?|called|calling|words?|terms?|slurs?|insults?"
    r"|sagte|nannte|wort|dit|traité|mot|dijo|llamó|palabra)\b[^.!?\n]*$"
)
_NEGATED = re.compile(r"(?:\b(?:not|never|keine?|jamais|nunca)|n['’]t) (?:\w+ )?$")
_ADDRESSED = re.compile(r"\b(?:you|your|yourself|bist|dich|toi|vous|usted)\b")

_HITS_SCHEMA = """hits array<struct<
    position: int, word: string, term: string, edits: int, contexts: array<string>, strength: double
>>"""
_BLOCK_BYTES = 2**22


class LexiconHit(NamedTuple):
    """A match between the word at ``position`` and a lexicon term, at edit distance ``edits``."""

    position: int
    word: str
    term: str
    edits: int
    contexts: list[str]
    strength: float


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon and a logistic model that maps hit strengths to a probability.

    ``terms`` are lowercase, and a trailing ``*`` marks a stem. ``harmless`` is an allowlist of
    words excluded from fuzzy matching. ``neighbours`` holds the number of similarly spelled benign
    words observed per term; higher counts down-weight its fuzzy matches. ``coefficients`` holds the
    intercept followed by the weights for :func:`build_toxicity_features`. The defaults require no
    labeled data.
    """

    terms: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_TERMS, SEED_WEIGHT)
    )
    harmless: frozenset[str] = frozenset(SEED_ALLOWLIST)
    neighbours: Mapping[str, int] = field(default_factory=dict)
    coefficients: tuple[float, ...] = (-3.0, 4.0, 0.6)

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, list[LexiconHit]]]:
        """Yield the word count and lexicon hits for each non-null text."""
        for chunk in chunk_by_bytes(texts, _BLOCK_BYTES):
            words = TermUnits(texts[chunk])
            vocabulary, codes = words.encoded()
            best_matches = list(map(self._best_reading, to_object_array(vocabulary)))
            hit_indices = np.flatnonzero(
                np.fromiter(map(bool, best_matches), bool)[codes]
            )
            hits: list[list[LexiconHit]] = [[] for _ in words.sizes]
            for word_idx, doc_idx in zip(
                hit_indices.tolist(), words.text_of(hit_indices).tolist()
            ):
                strength, word, term, edits = best_matches[codes[word_idx]]
                contexts = detect_contexts(
                    *_get_context_window(words, doc_idx, word_idx)
                )
                for context in contexts:
                    strength *= CONTEXT_FACTORS[context]
                position = word_idx - int(words.first[doc_idx])
                hits[doc_idx].append(
                    LexiconHit(position, word, term, edits, contexts, strength)
                )
            yield from zip(words.sizes.tolist(), hits)

    @cached_property
    def _automaton(self) -> LexiconAutomaton:
        return LexiconAutomaton(self.terms)

    def _best_reading(self, word: str) -> tuple[float, str, str, int] | None:
        best_match = None
        for term, edits in self._automaton.matches(word):
            if not edits or word not in self.harmless:
                penalty = 1 + self.neighbours.get(term, 0) if edits else 1
                candidate = (
                    self.terms[term] * EDIT_DISCOUNT**edits / penalty,
                    word,
                    term,
                    edits,
                )
                best_match = max(best_match or candidate, candidate)
        return best_match


def score_toxicity(docs: DataFrame, model: ToxicityModel | None = None) -> DataFrame:
    """Add ``score``, the probability that a document is toxic, along with supporting evidence.

    Every word is fuzzy-matched against the lexicon. The strength of each entry in ``hits`` depends
    on its term weight, edit distance and context: quoted, reported or negated insults are
    down-weighted, and those directed at the reader are up-weighted. ``evidence`` is the sum of
    the strengths and ``n_words`` is the word count.

    Null and empty texts have no hits and get the minimum score. Long texts are never truncated.
    Ties between terms go to the last in lexicographic order. Only the text is read; see
    :mod:`tripflow.llm` for the handling of ids, duplicate rows, empty input and other columns.
    """
    model = model or ToxicityModel()
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    scanned = annotate(
        docs,
        lambda texts: broadcast_model.value.scan(texts),
        f"n_words bigint, {_HITS_SCHEMA}",
        sanitize_utf8(),
    )
    evidence = F.aggregate(
        "hits.strength", F.lit(0.0), lambda total, strength: total + strength
    )
    intercept, *weights = model.coefficients
    logit = intercept + sum(map(operator.mul, weights, build_toxicity_features()))
    return scanned.withColumn("evidence", evidence).withColumn(
        "score", 1 / (1 + F.exp(-logit))
    )


def build_toxicity_features() -> list[Column]:
    """Return log-scaled features for total evidence and smoothed evidence per 100 words."""
    density = 100 * F.col("evidence") / (F.col("n_words") + 2 * CONTEXT_WORDS)
    return [F.log1p("evidence"), F.log1p(density)]


def detect_contexts(before: str, after: str) -> list[str]:
    """Return the ``CONTEXT_FACTORS`` keys that apply, given the lowercase text around a word."""
    matches = {
        "quoted": _OPEN_QUOTE.search(before) or _CLOSING_QUOTE.match(after),
        "reported": _REPORTED.search(before),
        "negated": _NEGATED.search(before),
        "aimed": _ADDRESSED.search(before) or _ADDRESSED.search(after),
    }
    return [context for context, match in matches.items() if match]


def _get_context_window(
    words: TermUnits, doc_idx: int, word_idx: int
) -> tuple[str, str]:
    """Return up to ``CONTEXT_WORDS`` words of text on each side of a word, within its document."""
    first_idx = word_idx - CONTEXT_WORDS
    last_idx = word_idx + CONTEXT_WORDS
    start = (
        words.ends[first_idx - 1]
        if first_idx > words.first[doc_idx]
        else words.offsets[doc_idx]
    )
    if last_idx + 1 < words.first[doc_idx] + words.sizes[doc_idx]:
        end = words.begins[last_idx + 1]
    else:
        end = (
            words.offsets[doc_idx + 1]
            if doc_idx + 1 < len(words.offsets)
            else len(words.data)
        )
    before = words.data[start : words.begins[word_idx]]
    after = words.data[words.ends[word_idx] : end]
    return before.decode(), after.decode()
