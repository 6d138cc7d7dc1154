"""Tests for line-level quality rules and document metrics. The low-quality text is synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.compare import get_physical_plan
from tests.llm.corpora import collect_sorted_by_id, create_documents_df, generate_prose
from tripflow.llm.quality_rules import QualityThresholds, apply_quality_rules

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LINE_CASES = {
    "A sentence that ends well.": None,
    "It costs $5, or 10% more (they say.)": None,
    "One sentence ends. The next is cut": None,
    "这是一个句子。": None,
    "Home | News | Sport | Weather.": "navigation",
    "» Read more...": "navigation",
    "© 2020 Somebody. All Rights Reserved.": "boilerplate",
    "buy### now$$$ cheap***.": "symbols",
    "WOW!! BEST!! EVER!!": "shouting",
    "deal deal deal deal deal today.": "stutter",
    "a heading without an end": "punctuation",
}


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text)
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "a\x01",
        "b",
        "1",
        "é🚕",
        "#|",
        " ",
        " ",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
    ]
    texts = [
        None,
        "",
        "\n \n \n",
        "a a a",
        "a a a a",
        generate_prose(rng, 48),
        generate_prose(rng, 60),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(600))) for _ in range(150)]
    result = apply_quality_rules(create_documents_df(spark, texts))
    assert collect_sorted_by_id(result, *METRIC_COLUMNS) == list(
        map(plain_measures, texts)
    )


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    trigram = [(F.col("id") + offset).cast("string") for offset in range(3)]
    hashes = spark.range(300_000).select(F.shiftleft(F.xxhash64(*trigram), 32))
    assert hashes.distinct().count() < 300_000
    unique_words_text = " ".join(map(str, range(300_002)))
    assert collect_sorted_by_id(
        apply_quality_rules(create_documents_df(spark, [unique_words_text])),
        "n_repeat_words",
    ) == [0]


def test_each_rule_flags_expected_lines(spark):
    counts = collect_sorted_by_id(
        apply_quality_rules(create_documents_df(spark, LINE_CASES)), "removed_lines"
    )
    violated_rules = [
        next((rule for rule, count in row.asDict().items() if count), None)
        for row in counts
    ]
    assert dict(zip(LINE_CASES, violated_rules)) == LINE_CASES


def test_removes_failed_lines_and_keeps_first_duplicate(spark):
    text = "Second.\nHome\n\nFirst.\nSecond.\n\nLast."
    assert collect_sorted_by_id(
        apply_quality_rules(create_documents_df(spark, [text])), "clean_text"
    ) == ["Second.\n\nFirst.\n\nLast."]


def test_rejects_document_only_above_loss_threshold(spark):
    docs = create_documents_df(spark, ["Sounds.\nbad", "Sounds.\nevil"])
    result = apply_quality_rules(docs, QualityThresholds(min_words=1))
    assert collect_sorted_by_id(result, "kept", "lost_share") == [
        (True, 0.3),
        (False, 4 / 11),
    ]


def test_plan_has_no_python_udf_or_shuffle_and_splits_text_once(spark, data_dir):
    plan = get_physical_plan(
        apply_quality_rules(spark.read.parquet(f"{data_dir}/documents.parquet")).where(
            "kept"
        )
    )
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)
    assert plan.count("split(") == 1
