"""Five-stage pipeline from raw documents to packed training tokens, materializing each stage.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
the ``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns,
regardless of column names. Null or empty texts are treated as clean, and deduplication keeps one
of them. Deduplication also removes duplicate rows. Empty input produces empty output.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import queries
from tripflow.llm.decontamination import find_leaks
from tripflow.llm.packing import pack
from tripflow.llm.pii import replace_personal_data
from tripflow.llm.simhash import drop_near_duplicates
from tripflow.llm.toxicity import score_toxicity
from tripflow.scratch import materialize, stashed


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below the threshold."""
    scored_df = score_toxicity(
        _wrap_row_in_struct(docs), queries.train_toxicity_model(docs, sf_dir)
    )
    return scored_df.filter(F.col("score") < queries.TOXICITY_THRESHOLD).select(
        "document.*"
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    flagged_df = find_leaks(
        _wrap_row_in_struct(docs), queries.read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~F.col("contaminated")).select("document.*")


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets, and recompute ``n_chars`` for modified texts."""
    pseudonymised_df = replace_personal_data(
        _wrap_row_in_struct(docs), queries.get_pii_secret(spark)
    )
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size("entities") > 0, F.length("text")).otherwise(
            F.col("document.n_chars")
        )
        document = document.withField("n_chars", n_chars)
    return pseudonymised_df.select(document.alias("document")).select("document.*")


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a packed sequence."""
    return pack(queries.build_token_chunks(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_dedup", drop_copies),
    ("decontamination", drop_contaminated),
    ("pii", pseudonymise),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as intermediates:
        for stage in upstream_stages:
            docs = intermediates.enter_context(stashed(stage(spark, docs, sf_dir)))
        return materialize(final_stage(spark, docs, sf_dir))


def _wrap_row_in_struct(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the full row as a struct, so operators cannot overwrite input columns."""
    return docs.select("text", F.struct("*").alias("document"))
