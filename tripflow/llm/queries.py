"""Queries that run each corpus operator with production settings, given ``(spark, data_dir)``.

``data_dir`` contains the ``documents``, ``labels``, ``benchmark`` and ``pages`` Parquet tables.
The queries report digests and counts where the operators return full text. A query ``name`` has
a matching ``NAME_SQL`` constant if it can be expressed in DuckDB SQL.
"""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.byte_dedup import remove_repeated_bytes
from tripflow.llm.decontamination import find_leaks
from tripflow.llm.html_extraction import extract_main_text
from tripflow.llm.licenses import scan_licenses
from tripflow.llm.packing import split_into_chunks, pack
from tripflow.llm.pii import replace_personal_data
from tripflow.llm.quality_rules import apply_quality_rules
from tripflow.llm.simhash import near_duplicate_groups
from tripflow.llm.substring_dedup import remove_repeated_words
from tripflow.llm.tokenization import tokenize
from tripflow.llm.toxicity import ToxicityModel, score_toxicity
from tripflow.llm.toxicity_training import fit_toxicity
from tripflow.sources.inputs import input_path

log = logging.getLogger(__name__)

TOXICITY_THRESHOLD = 0.5
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
PII_SECRET_SETTING = "spark.tripflow.pii.secret"
INSECURE_DEFAULT_KEY = "for trial runs only"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``data_dir``."""
    return spark.read.parquet(input_path(data_dir, name))


def is_held_out() -> Column:
    """Flag the 20% of document ids whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labels in ``data_dir``, excluding the held-out set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(~is_held_out()))


def get_pii_secret(spark: SparkSession) -> bytes:
    """Return the PII secret from the Spark config, or warn and fall back to a public default."""
    key = spark.conf.get(PII_SECRET_SETTING, None)
    if not key:
        log.warning(
            "%s is not set; anyone can test guesses against these surrogates",
            PII_SECRET_SETTING,
        )
    return (key or INSECURE_DEFAULT_KEY).encode()


def build_token_chunks(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents and split them into chunks, each with a checksum of its token ids."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = split_into_chunks(
        tokenize(docs.select("doc_id", "text"), tokenizer_path, EOS_TOKEN_ID)
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(docs, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("hits").alias("n_hits"),
    )


def license_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence detected in each document, if any, with confidence scores."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "license",
        F.array_join("families", ",").alias("families"),
        F.size("findings").alias("n_paragraphs"),
        F.array_max("findings.probability").alias("probability"),
        F.array_max("findings.similarity").alias("similarity"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after deduplicating 20-word spans, keeping first occurrences."""
    single_spaced = F.trim(F.regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return remove_repeated_words(
        read_table(spark, data_dir, "documents"), min_words=20
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(single_spaced, 256).alias("kept_sha256"),
    )


REPEATED_WORDS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS content, count(*) OVER ahead AS size
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), judged AS (
    SELECT doc_id, place, word,
        size = 20 AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or within a few word edits."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).select(
        "doc_id",
        "contaminated",
        F.size("leaks").alias("n_leaks"),
        F.concat_ws(",", F.array_distinct("leaks.item_id").cast("array<string>")).alias(
            "items"
        ),
        F.array_min("leaks.edits").alias("min_edits"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document of its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return pages.select("page_id", "url", "text", n_chars, "path", "by_consensus")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 4,096-token training sequences and return their positions."""
    return pack(
        build_token_chunks(read_table(spark, data_dir, "documents")).drop("ids")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, the fraction removed by cleaning, and whether it is kept."""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "lost_share",
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII and secrets in each document with surrogates."""
    docs = read_table(spark, data_dir, "documents")
    return replace_personal_data(docs, get_pii_secret(spark)).select(
        "doc_id",
        "text",
        F.size("entities").alias("n_entities"),
        F.array_join(F.sort_array(F.array_distinct("entities.kind")), ",").alias(
            "kinds"
        ),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 200-byte substrings that occur more than once."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
