"""Detect paragraphs that contain a license notice and classify them by license family."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.corpus import sanitize_utf8
from tripflow.llm.license_model import LicenseModel, default_model
from tripflow.llm.license_texts import NONE, PROPRIETARY, UNKNOWN
from tripflow.llm.tasks import annotate, chunk_by_bytes, to_object_array

# Lines up to this length that do not end a sentence are treated as wrapping onto the next line.
WRAP_COLUMNS = 100

_PARAGRAPH_PATTERN = re.compile(
    rf"(?:\S[^\n]{{0,{WRAP_COLUMNS}}}+(?<![.!?])(?<![.!?]\r)\n[ \t]*+(?=\S))*+\S[^\n]*+"
)
_FINDINGS_DDL = """findings array<struct<
    paragraph: int, family: string, probability: double, similarity: double
>>"""
_BLOCK_BYTES = 2**20


class Finding(NamedTuple):
    """A license notice in one paragraph, with its predicted probability and template similarity."""

    paragraph: int
    family: str
    probability: float
    similarity: float


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel | None = None,
    min_probability: float = 0.5,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Add each document's license ``findings``, their distinct ``families`` and its ``license``.

    Every paragraph is classified. If its total probability across license classes reaches
    ``min_probability``, it is compared with the templates of the most likely family. It is
    assigned that family if the family alone reaches ``min_probability`` and one of its templates
    reaches ``min_similarity``. Otherwise it is labeled ``unknown`` if any template reaches
    ``min_similarity``, and produces no finding if none does.

    ``license`` is the first confirmed family, because license texts often mention other licenses
    later on. It falls back to ``unknown``, or to ``none`` if there are no findings. Any other
    confirmed family takes precedence over ``proprietary``, because many license grants start with
    "All rights reserved".

    Null or empty texts have no findings, and long texts are not truncated. Rows are scanned
    independently; see :mod:`tripflow.llm` for the handling of IDs, duplicate rows, empty tables
    and other columns.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model or default_model())

    def scan_batch(texts: pa.Array) -> Iterator[tuple]:
        for rows in chunk_by_bytes(texts, _BLOCK_BYTES):
            chunk = to_object_array(texts[rows])
            for findings in _detect_licenses(
                chunk, broadcast_model.value, min_probability, min_similarity
            ):
                best = max(findings, key=_precedence, default=None)
                yield best.family if best else NONE, findings

    scanned = annotate(
        docs, scan_batch, f"license string, {_FINDINGS_DDL}", sanitize_utf8()
    )
    return scanned.withColumn(
        "families", F.sort_array(F.array_distinct("findings.family"))
    )


def _precedence(finding: Finding) -> tuple[bool, bool]:
    return finding.family != UNKNOWN, finding.family != PROPRIETARY


def _detect_licenses(
    texts: np.ndarray,
    model: LicenseModel,
    min_probability: float,
    min_similarity: float,
) -> list[list[Finding]]:
    paragraphs_by_doc = [_PARAGRAPH_PATTERN.findall(text) for text in texts]
    paragraphs = [
        paragraph
        for doc_paragraphs in paragraphs_by_doc
        for paragraph in doc_paragraphs
    ]
    doc_offsets = np.cumsum([0, *map(len, paragraphs_by_doc)])
    probs = model.probabilities(pa.array(paragraphs, pa.string()))
    probs[:, model.classes.index(NONE)] = 0

    findings: list[list[Finding]] = [[] for _ in paragraphs_by_doc]
    for idx in np.flatnonzero(probs.sum(axis=1) >= min_probability):
        family = model.classes[probs[idx].argmax()]
        probability = probs[idx].max()
        similarities = model.similarities(paragraphs[idx])
        similarity = similarities.get(family, 0.0)
        if (
            family == UNKNOWN
            or probability < min_probability
            or similarity < min_similarity
        ):
            family = UNKNOWN
            probability = probs[idx].sum()
            similarity = max(similarities.values())
        if similarity >= min_similarity:
            doc_idx = np.searchsorted(doc_offsets, idx, "right") - 1
            paragraph_idx = int(idx - doc_offsets[doc_idx])
            findings[doc_idx].append(
                Finding(paragraph_idx, family, round(probability, 6), similarity)
            )
    return findings
