"""Helpers for building small synthetic text corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession

from tests.builders import create_df

DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string"}

_SYLLABLES = "ka lu mi né ofa pu qua ri sü ve wo xe yu zß".split()


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return create_df(spark, enumerate(texts), DOCUMENT_SCHEMA)


def words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random words of two to four syllables, some with non-ASCII characters."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate approximately ``num_words`` words of text, with one sentence per line."""
    return "\n".join(
        " ".join(words(rng, 12)).capitalize() + "." for _ in range(-(-num_words // 12))
    )


def edited(rng: random.Random, original: list[str], num_edits: int) -> list[str]:
    """Return a copy with ``num_edits`` random word insertions, deletions or substitutions."""
    result = list(original)
    for _ in range(num_edits):
        pos, (num_removed, num_added) = rng.randrange(len(result)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        result[pos : pos + num_removed] = words(rng, num_added)
    return result


def generate_texts_with_duplicates(seed: int) -> list[str | None]:
    """Generate original texts along with exact and near duplicates.

    Also includes shared passages, repetitive text, unusual whitespace, and null or empty texts.
    """
    rng = random.Random(seed)
    originals = [words(rng, rng.randint(5, 400)) for _ in range(25)]
    shared_passage = words(rng, 45)
    shared_line = words(rng, 14)
    variants = [
        *originals,
        *rng.choices(originals, k=8),
        *(edited(rng, rng.choice(originals), 3) for _ in range(20)),
        *([*words(rng, 30), *shared_passage, *words(rng, 3)] for _ in range(70)),
        *(
            [*words(rng, 15), *shared_line, *rng.choice(originals)[:12]]
            for _ in range(90)
        ),
        [*shared_passage[::-1], "between", *shared_passage[::-1]],
        ["loop"] * 700,
        words(rng, 7) * 40,
    ]
    texts = [" ".join(variant) for variant in variants]
    texts += [
        " \n" + " \t\r\n".join(originals[0]) + "\x0b",
        " ".join(shared_passage),
        "\0" * 450,
    ]
    texts += [None, "", " "]
    rng.shuffle(texts)
    return texts


def collect_sorted_by_id(df: DataFrame, *columns: Column | str) -> list:
    """Collect ``columns`` ordered by ``doc_id``, as tuples or as scalars for a single column."""
    rows = df.orderBy("doc_id").select(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]
