"""Pseudonymize PII and secrets with surrogates that keep the text readable and consistent."""

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial, reduce
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.errors import PipelineError
from tripflow.llm.corpus import join_lookup, sanitize_utf8
from tripflow.llm.pii_detection import find_mentions
from tripflow.llm.pii_surrogates import (
    SurrogateGenerator,
    is_permuted,
    match_original_format,
)
from tripflow.llm.tasks import annotate, to_object_array
from tripflow.operators.joins import lookup_join
from tripflow.schemas import unique_column_name
from tripflow.scratch import materialize, stashed

# First attempt number of each pass. Few entities remain unresolved after the first pass, so later
# passes can afford several candidates per entity.
PASS_START_ATTEMPTS = (0, 1, 4, 8, 16, 24, 32, 48, 64)

_ENTITY_KEY_COLUMNS = ["kind", "value"]
_CANDIDATES_DDL = (
    "entity_id string, draws array<struct<attempt: int, surrogate: string>>"
)
_RESULT_DDL = "text string, entities array<struct<kind: string, start: int, end: int>>"


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text`` with surrogates, and add their kinds and offsets as ``entities``.

    Names, birth dates, addresses (street, email, IP and MAC), numbers (phone, card, account and
    social security) and secrets are replaced with values of the same kind, gender, script and
    format, derived from ``key``. All mentions of an entity map to the same surrogate across the
    corpus, regardless of spacing or case. Distinct entities get distinct surrogates, and no
    surrogate equals another entity's real value, except that common given names and birth dates
    are permuted among themselves. Offsets are measured in code points of the rewritten text.

    Texts without PII are unchanged, nulls stay null, and long texts are not truncated. Duplicate
    rows are rewritten identically. If several entities generate the same surrogate on the same
    attempt, it is assigned to the one with the smallest value. See :mod:`tripflow.llm` for the
    handling of IDs, empty tables and other columns.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    surrogates = SurrogateGenerator(key)
    content_hash = F.xxhash64(sanitize_utf8())
    texts = docs.select(content_hash.alias("content"), sanitize_utf8().alias("text"))
    detected = annotate(
        texts,
        _extract_entities,
        "found array<struct<kind: string, value: string>>",
        "text",
    )

    # Delete the temporary tables that hold raw PII as soon as collisions are resolved.
    with ExitStack() as pii_cleanup:
        mentions = pii_cleanup.enter_context(
            stashed(detected.select("content", F.inline("found")))
        )
        retried_entities = _resolve_collisions(
            mentions.select(*_ENTITY_KEY_COLUMNS).distinct(), surrogates, pii_cleanup
        )
        retried_mentions = lookup_join(
            mentions, retried_entities, _ENTITY_KEY_COLUMNS, stored=True
        )
        attempts = F.map_from_entries(F.collect_set(F.struct("entity_id", "attempt")))
        attempts_col = unique_column_name(docs, "attempts")
        redraws = materialize(
            retried_mentions.groupBy("content").agg(attempts.alias(attempts_col))
        )

    joined = join_lookup(
        docs, redraws, {"content": content_hash}, partial(lookup_join, stored=True)
    )
    text = F.when(F.col("text").isNotNull(), sanitize_utf8())
    return annotate(
        joined, partial(_rewrite_texts, surrogates), _RESULT_DDL, text, attempts_col
    ).drop(attempts_col)


def _resolve_collisions(
    entities: DataFrame, surrogates: SurrogateGenerator, pii_cleanup: ExitStack
) -> DataFrame:
    """Return the entities whose first surrogate collided, with the attempt number that succeeded.

    All real values are reserved up front. Only retried entities need to be joined back to the
    documents, because first attempts are deterministic and can be recomputed on any executor.
    """
    pending = pii_cleanup.enter_context(stashed(entities))
    reserved = pending.select("kind", F.col("value").alias("surrogate"))
    resolved = []
    for start, end in pairwise(PASS_START_ATTEMPTS):
        candidates = annotate(
            pending,
            partial(_generate_candidates, surrogates, range(start, end)),
            _CANDIDATES_DDL,
            *_ENTITY_KEY_COLUMNS,
        )
        claims = _claim_available_surrogates(
            candidates.select(*_ENTITY_KEY_COLUMNS, "entity_id", F.inline("draws")),
            reserved,
        )
        assigned = pii_cleanup.enter_context(
            stashed(_select_earliest_claim(claims) if start else claims)
        )
        resolved.append(assigned.drop("surrogate"))
        reserved = reserved.unionByName(assigned.select("kind", "surrogate"))
        pending = pii_cleanup.enter_context(
            stashed(pending.join(assigned, _ENTITY_KEY_COLUMNS, "left_anti"))
        )
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, resolved).filter(F.col("attempt") > 0)
    raise PipelineError(f"{pending.count()} entities found no free surrogate")


def _claim_available_surrogates(
    candidates: DataFrame, reserved: DataFrame
) -> DataFrame:
    """Assign each unreserved surrogate to the entity with the lowest (attempt, value)."""
    join_keys = ["kind", "surrogate"]
    earliest = F.min(F.struct("attempt", "value", "entity_id")).alias("first")
    return (
        candidates.groupBy(join_keys)
        .agg(earliest)
        .join(reserved, join_keys, "left_anti")
        .select(*join_keys, "first.*")
    )


def _select_earliest_claim(claims: DataFrame) -> DataFrame:
    """Keep the claimed surrogate with the lowest attempt number for each entity."""
    earliest = F.min(F.struct("attempt", "surrogate", "entity_id")).alias("first")
    return (
        claims.groupBy(_ENTITY_KEY_COLUMNS)
        .agg(earliest)
        .select(*_ENTITY_KEY_COLUMNS, "first.*")
    )


def _extract_entities(texts: pa.Array) -> Iterator[tuple]:
    """Yield, for each text, the distinct entities whose surrogates could collide."""
    for text in to_object_array(texts):
        entities = {(mention.kind, mention.value) for mention in find_mentions(text)}
        yield ([entity for entity in entities if not is_permuted(*entity)],)


def _generate_candidates(
    surrogates: SurrogateGenerator, attempts: range, kinds: pa.Array, values: pa.Array
) -> Iterator[tuple]:
    for kind, value in zip(to_object_array(kinds), to_object_array(values)):
        candidates = [
            (attempt, surrogates.draw(kind, value, attempt)) for attempt in attempts
        ]
        yield surrogates.entity_id(kind, value).hex(), candidates


def _rewrite_texts(
    surrogates: SurrogateGenerator, texts: pa.Array, redraws: pa.MapArray
) -> Iterator[tuple]:
    for text, attempt_entries in zip(to_object_array(texts), redraws.to_pylist()):
        attempts = dict(attempt_entries or ())
        parts = []
        entities = []
        read_pos = 0
        write_pos = 0
        for start, end, kind, value in find_mentions(text or ""):
            attempt = attempts.get(surrogates.entity_id(kind, value).hex(), 0)
            surrogate = match_original_format(
                text[start:end], kind, surrogates.draw(kind, value, attempt)
            )
            parts += [text[read_pos:start], surrogate]
            write_pos += start - read_pos + len(surrogate)
            entities.append((kind, write_pos - len(surrogate), write_pos))
            read_pos = end
        yield text and "".join([*parts, text[read_pos:]]), entities
