"""Train a toxicity model's lexicon and calibration on labelled documents."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tripflow.llm.corpus import sanitize_utf8
from tripflow.llm.levenshtein import ANY_ENDING
from tripflow.llm.simhash import near_duplicate_groups
from tripflow.llm.tasks import Batches, chunk_by_bytes, map_batches
from tripflow.llm.toxicity import ToxicityModel, build_toxicity_features, score_toxicity
from tripflow.llm.units import TermUnits
from tripflow.operators.joins import lookup_join
from tripflow.schemas import to_ddl
from tripflow.scratch import stashed

MAX_TRAINING_DOCS = 50_000

# Word prefixes of these lengths are also evaluated as stems, to cover inflected forms.
STEM_LENGTHS = (3, 4, 5, 6, 7)

# A term has one *use* per distinct word it matches in a document. To become a candidate, it must
# meet these minimums for the log-likelihood ratio of its uses (natural log, its own toxic share
# versus the sample's), its toxic share, and its number of toxic documents.
MIN_LOG_LIKELIHOOD_RATIO = 9.0
MIN_TOXIC_SHARE = 0.5
MIN_TOXIC_DOCS = 2

# A candidate and its stems are kept if it has at least this noisy-OR probability of making a
# document toxic on its own.
MIN_BLAME = 0.1

# Smoothing pseudo-count added to each term's uses. These count as non-toxic, except for seeds.
PRIOR_USES = 2.0

# Above this many (toxic document, term) pairs, the E-step runs on the executors, not the driver.
LOCAL_PAIRS = 2**22

_BLOCK_BYTES = 2**22
_COUNTS = ("docs", "toxic_docs", "uses", "toxic_uses")


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_training_docs: int = MAX_TRAINING_DOCS
) -> ToxicityModel:
    """Fit a model to the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    At most ``max_training_docs`` labelled ids are sampled by hash. Null labels and null ids are
    ignored, conflicting labels for an id resolve to toxic, and an id with several texts uses the
    lexicographically greatest. Identical texts with the same label are deduplicated, and
    near-duplicates share the weight of one document. Returns the default model unless both
    classes are present.
    """
    doc_labels = labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    doc_labels = doc_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int") > 0).alias("toxic")
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_training_docs
    )
    texts = lookup_join(
        docs.select("doc_id", sanitize_utf8().alias("text")), sampled_labels, ["doc_id"]
    )
    examples = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    with _weight_examples(examples) as sample:
        class_totals = dict(
            sample.groupBy("toxic").agg(_rounded_sum("weight")).collect()
        )
        model = ToxicityModel()
        if len(class_totals) < 2:
            return model
        terms = _learn_term_weights(
            sample, model.terms, class_totals[True], sum(class_totals.values())
        )
        model = _learn_allowlist(
            sample.filter(~F.col("toxic")), replace(model, terms=terms)
        )
        return replace(model, coefficients=_calibrate(sample, model))


@contextmanager
def _weight_examples(examples: DataFrame) -> Iterator[DataFrame]:
    """Yield deduplicated examples. ``weight`` sums to one per near-duplicate group and label."""
    with stashed(
        examples.groupBy("toxic", "text").agg(F.min("doc_id").alias("doc_id"))
    ) as texts:
        members = near_duplicate_groups(texts).join(texts.drop("text"), "doc_id")
        group_keys = ["component_id", "toxic"]
        group_weights = members.groupBy(group_keys).agg(
            (1 / F.count("*")).alias("weight")
        )
        with stashed(
            lookup_join(members, group_weights, group_keys).select("doc_id", "weight")
        ) as weights:
            yield lookup_join(texts, weights, ["doc_id"], stored=True).drop("doc_id")


def _rounded_sum(name: str) -> Column:
    """Sum a weight column, rounding so that summation order cannot affect threshold checks."""
    return F.round(F.sum(name), 8).alias(name)


def _learn_term_weights(
    sample: DataFrame, seeds: Mapping[str, float], toxic_docs: float, total_docs: float
) -> dict[str, float]:
    """Return the seeds and the terms selected by the noisy-OR model, weighted by toxic share."""
    candidates = _find_candidate_terms(sample, [*seeds], toxic_docs / total_docs)
    extract_terms = partial(
        _extract_document_terms, terms=[row.term for row in candidates]
    )
    toxic_doc_terms = map_batches(
        sample.filter("toxic"), extract_terms, "terms array<int>, weight double"
    )
    with stashed(toxic_doc_terms) as doc_terms:
        term_probs = _fit_noisy_or(
            doc_terms, np.array([row.docs for row in candidates]), total_docs
        )
    toxic_terms = {
        row.term for row, prob in zip(candidates, term_probs) if prob >= MIN_BLAME
    }
    lexicon = {
        *seeds,
        *toxic_terms,
        *(stem for term in toxic_terms for stem in _get_covering_stems(term)),
    }
    smoothed_shares = {
        row.term: (row.toxic_uses + PRIOR_USES * seeds.get(row.term, 0))
        / (row.uses + PRIOR_USES)
        for row in candidates
    }
    return {
        **seeds,
        **{
            term: share**2 for term, share in smoothed_shares.items() if term in lexicon
        },
    }


def _find_candidate_terms(
    sample: DataFrame, seeds: list[str], base_rate: float
) -> list[Row]:
    """Return counts for the seeds and for terms significantly associated with toxic documents.

    A stem is dropped if its additional matches over a longer candidate do not indicate toxicity.
    """
    schema = to_ddl({"term": "string", **dict.fromkeys(_COUNTS, "double")})
    counts = (
        map_batches(sample, _count_terms, schema)
        .groupBy("term")
        .agg(*map(_rounded_sum, _COUNTS))
    )
    toxic_share = F.col("toxic_uses") / F.col("uses")
    is_seed = F.col("term").isin(seeds)
    log_likelihood_ratio = F.col("uses") * _bernoulli_kl_divergence(
        toxic_share, base_rate
    )
    is_significant = (
        (toxic_share >= max(MIN_TOXIC_SHARE, base_rate))
        & (log_likelihood_ratio >= MIN_LOG_LIKELIHOOD_RATIO)
        & (F.col("toxic_docs") >= MIN_TOXIC_DOCS)
    )
    candidates = {
        row.term: row
        for row in sorted(counts.filter(is_seed | is_significant).collect())
    }
    share_threshold = (base_rate + MIN_TOXIC_SHARE) / 2
    overbroad_stems = {
        stem.term
        for row in candidates.values()
        for stem in filter(None, map(candidates.get, _get_covering_stems(row.term)))
        if stem.toxic_uses - row.toxic_uses
        <= share_threshold * (stem.uses - row.uses + 2 * PRIOR_USES)
    }
    return [row for term, row in candidates.items() if term not in overbroad_stems]


def _get_covering_stems(term: str) -> set[str]:
    """Return the other stems that match every word that ``term`` matches."""
    prefix = term.removesuffix(ANY_ENDING)
    return {prefix[:length] + ANY_ENDING for length in STEM_LENGTHS} - {term}


def _bernoulli_kl_divergence(rate: Column, base_rate: float) -> Column:
    """Return the KL divergence of Bernoulli(``rate``) from Bernoulli(``base_rate``)."""
    outcome_probs = ((rate, base_rate), (1 - rate, 1 - base_rate))
    return sum(F.coalesce(p * F.log(p / q), F.lit(0.0)) for p, q in outcome_probs)


def _fit_noisy_or(
    held: DataFrame, doc_freqs: np.ndarray, total_docs: float
) -> np.ndarray:
    """Fit a noisy-OR model by EM and return each term's probability of causing toxicity alone.

    ``held`` lists the terms in each toxic document, and ``doc_freqs`` gives each term's document
    frequency across both classes. A word that only co-occurs with insults, as in many paraphrases
    of one toxic text, is assigned no responsibility. Responsibilities are initialized uniformly
    within each document, because starting thousands of terms at a high probability would
    over-explain it, and EM is slow to correct that.
    """
    pair_count = held.agg(F.sum(F.size("terms"))).first()[0] or 0
    doc_terms = held.toArrow() if pair_count <= LOCAL_PAIRS else held
    term_probs = _sum_responsibilities(
        doc_terms, _uniform_responsibility, len(doc_freqs)
    )[:-1] / (doc_freqs + PRIOR_USES)
    leak_prob = 0.01
    for _ in range(30):
        totals = _sum_responsibilities(
            doc_terms,
            partial(_noisy_or_responsibility, term_probs, leak_prob),
            len(doc_freqs),
        )
        term_probs = term_probs * totals[:-1] / (doc_freqs + PRIOR_USES)
        leak_prob = (leak_prob * totals[-1] + 1) / (total_docs + 2)
    return term_probs


def _uniform_responsibility(held: pa.ListArray) -> np.ndarray:
    return 1 / np.maximum(held.value_lengths().to_numpy(), 1)


def _noisy_or_responsibility(
    chances: np.ndarray, unexplained: float, held: pa.ListArray
) -> np.ndarray:
    """Return 1 / P(toxic) for each document under the noisy-OR model."""
    doc_ids = pc.list_parent_indices(held).to_numpy()
    term_ids = held.flatten().to_numpy()
    log_prob_clean = np.bincount(
        doc_ids, np.log1p(-chances[term_ids]), len(held)
    ) + np.log1p(-unexplained)
    return -1 / np.expm1(log_prob_clean)


def _sum_responsibilities(
    held: DataFrame | pa.Table,
    responsibility_fn: Callable[[pa.ListArray], np.ndarray],
    terms: int,
) -> np.ndarray:
    """Sum weighted document responsibilities per term. The last element sums all documents."""

    def sum_partition(batches: Batches) -> Iterator[dict]:
        totals = np.zeros(terms + 1)
        for batch in batches:
            doc_terms = batch["terms"]
            responsibilities = responsibility_fn(doc_terms) * batch["weight"].to_numpy()
            pair_weights = np.repeat(
                responsibilities, doc_terms.value_lengths().to_numpy()
            )
            totals[:-1] += np.bincount(
                doc_terms.flatten().to_numpy(), pair_weights, terms
            )
            totals[-1] += responsibilities.sum()
        yield {"term": np.flatnonzero(totals), "blame": totals[totals != 0]}

    if isinstance(held, DataFrame):
        partial_sums = map_batches(held, sum_partition, "term bigint, blame double")
        term_sums = (
            partial_sums.groupBy("term").agg(F.sum("blame").alias("blame")).toArrow()
        )
    else:
        term_sums = pa.table(next(sum_partition(iter(held.to_batches()))))
    return np.bincount(
        term_sums["term"].to_numpy(), term_sums["blame"].to_numpy(), terms + 1
    )


def _learn_allowlist(clean: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Allowlist the fuzzy matches that occur outside quotations in non-toxic documents."""
    hits = score_toxicity(clean, model).select(F.inline("hits"))
    fuzzy_hits = hits.filter(
        (F.col("edits") > 0) & ~F.array_contains("contexts", "quoted")
    )
    false_positives = fuzzy_hits.select("word", "term").distinct().collect()
    return replace(
        model,
        harmless=model.harmless | {row.word for row in false_positives},
        neighbours=dict(Counter(row.term for row in false_positives)),
    )


def _calibrate(sample: DataFrame, model: ToxicityModel) -> tuple[float, ...]:
    """Fit a logistic regression by damped Newton steps, with the model's coefficients as prior."""
    scored = score_toxicity(sample, model)
    table = scored.select(
        "toxic", "weight", F.lit(1.0), *build_toxicity_features()
    ).toArrow()
    labels, weights, *columns = (column.to_numpy() for column in table.columns)
    features = np.column_stack(columns)
    prior = np.array(model.coefficients)
    coefficients = prior.copy()
    for _ in range(100):
        probs = 1 / (1 + np.exp(-features @ coefficients))
        gradient = features.T @ (weights * (probs - labels)) + coefficients - prior
        hessian = (features.T * weights * probs * (1 - probs)) @ features + np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / (1 + np.abs(step).max())
    return tuple(coefficients.round(6).tolist())


def _count_terms(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for block in (
            batch[rows] for rows in chunk_by_bytes(batch["text"], _BLOCK_BYTES)
        ):
            is_toxic = block["toxic"].to_numpy(zero_copy_only=False)
            weights = block["weight"].to_numpy()
            for terms, doc_ids, codes, uses in _iter_term_frequencies(block["text"]):
                counts = (1, is_toxic[doc_ids], uses, uses * is_toxic[doc_ids])
                sums = (
                    np.bincount(codes, count * weights[doc_ids], len(terms))
                    for count in counts
                )
                yield {"term": terms, **dict(zip(_COUNTS, sums))}


def _extract_document_terms(batches: Batches, terms: list[str]) -> Iterator[dict]:
    candidates = pa.array(terms, pa.string())
    for batch in batches:
        for block in (
            batch[rows] for rows in chunk_by_bytes(batch["text"], _BLOCK_BYTES)
        ):
            doc_terms: list[list[int]] = [[] for _ in range(len(block))]
            for vocabulary, doc_ids, codes, _ in _iter_term_frequencies(block["text"]):
                term_ids = (
                    pc.index_in(vocabulary, value_set=candidates)
                    .fill_null(-1)
                    .to_numpy()[codes]
                )
                for doc_id, term_id in zip(
                    doc_ids[term_ids >= 0].tolist(), term_ids[term_ids >= 0].tolist()
                ):
                    doc_terms[doc_id].append(term_id)
            yield {"terms": doc_terms, "weight": block["weight"]}


def _iter_term_frequencies(texts: pa.Array) -> Iterator[tuple]:
    """Yield (vocabulary, text indices, term indices, use counts) for words and each stem length."""
    words = TermUnits(texts)
    vocabulary, codes = words.encoded()
    doc_ids, word_ids, _ = _count_pairs(
        np.repeat(np.arange(len(texts)), words.sizes), codes
    )
    yield vocabulary, doc_ids, word_ids, np.ones(len(doc_ids))
    for length in STEM_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(vocabulary, 0, length)
        prefixes = pc.if_else(
            pc.equal(pc.utf8_length(prefixes), length), prefixes, None
        )
        stems = pc.binary_join_element_wise(
            prefixes, ANY_ENDING, ""
        ).dictionary_encode()
        stem_ids = stems.indices.fill_null(-1).to_numpy()[word_ids]
        yield stems.dictionary, *_count_pairs(
            doc_ids[stem_ids >= 0], stem_ids[stem_ids >= 0]
        )


def _count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, ...]:
    pairs, counts = np.unique(left << 32 | right, return_counts=True)
    return pairs >> 32, pairs & (2**32 - 1), counts
