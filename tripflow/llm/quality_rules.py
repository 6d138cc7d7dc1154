"""Remove low-quality lines from documents and reject documents with too little content left.

All rules are row-level built-in Spark expressions, so they need no shuffle or Python UDF.
"""

import operator
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.corpus import alias_columns
from tripflow.schemas import unique_column_name

# Spark regexes only recognise ASCII whitespace.
WORD_PATTERN = r"\S+"
SYMBOLS = "#*$%&|<>"

# Sentence terminators, and separators between menu or breadcrumb entries.
SENTENCE_END_PATTERN = r"""[.!?…](?:["'”’»)\]]*)(?:\s|$)|[。！？]"""
MENU_SEPARATORS = "|·•»›>/"

# Matches the same word five times in a row.
REPEATED_WORD_PATTERN = r" (\S++)(?: \1){4}(?!\S)"

# Navigation labels (matched as whole lines) and page boilerplate (matched as substrings).
MENU_ENTRIES = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "back to top",
    "read more",
    "skip to content",
    "log in",
    "sign in",
    "sign up",
    "contact us",
    "about us",
    "share this",
)
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "enable javascript",
    "subscribe to our",
    "click here",
    "follow us on",
    "lorem ipsum",
)

RULES = ("navigation", "boilerplate", "symbols", "shouting", "stutter", "punctuation")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for removing lines and rejecting documents. Percentages are integers."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 30
    max_symbol_percent: int = 10
    max_menu_entry_chars: int = 30
    max_notice_chars: int = 200


def apply_quality_rules(
    docs: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Remove lines that violate a rule, then check each document against the thresholds.

    The line rules are ``navigation`` (a menu or menu entry), ``boilerplate`` (a short notice or
    a duplicate of an earlier line), ``symbols``, ``shouting`` (runs of exclamation marks),
    ``stutter`` (a word repeated consecutively) and ``punctuation`` (no sentence terminator).
    Adds these columns:

    - ``clean_text``, the remaining lines; ``removed_lines``, the counts per rule; and
      ``lost_share``, the fraction of line characters removed.
    - Input metrics: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
      ``n_repeat_words``, the number of words covered by a trigram that occurs more than once.
    - ``base_failed``, true if there are too few words or too many repeated words, and ``kept``,
      true if those checks pass and the fraction removed is within the threshold.

    Null or empty text has zero for every metric and is rejected. Text is never truncated.
    Thresholds are inclusive. Rows are evaluated independently, so ids, duplicate rows, empty
    tables and other columns follow the conventions of :mod:`tripflow.llm`.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def add_line_metrics(word_metrics: Column) -> Column:
        line_metrics = _compute_line_metrics(F.split(text, "\n"), word_metrics, limits)
        return F.struct(word_metrics.alias("words"), line_metrics.alias("lines"))

    metrics = _bind(_compute_word_metrics(text), add_line_metrics)
    # Explode a single-element array so that downstream filters do not inline the whole expression.
    metrics_col = unique_column_name(docs, "measures")
    metrics_df = docs.withColumn(metrics_col, F.explode(F.array(metrics)))
    word_metrics = F.col(metrics_col).words
    line_metrics = F.col(metrics_col).lines

    base_failed = (word_metrics.total < limits.min_words) | (
        100 * word_metrics.repeated > limits.max_repeat_percent * word_metrics.total
    )
    within_loss_limit = (
        100 * line_metrics.lost_chars <= limits.max_lost_percent * line_metrics.chars
    )
    output_columns = {
        "n_words": word_metrics.total,
        "word_chars": word_metrics.chars,
        "n_symbols": word_metrics.symbols,
        "n_dup_lines": line_metrics.repeats,
        "n_repeat_words": word_metrics.repeated,
        "base_failed": base_failed,
        "kept": ~base_failed & within_loss_limit,
        "lost_share": line_metrics.lost_chars
        / F.greatest(line_metrics.chars, F.lit(1)),
        "removed_lines": line_metrics.removed,
        "clean_text": line_metrics.clean_text,
    }
    return metrics_df.withColumns(output_columns).drop(metrics_col)


def _first_violated_rule(
    line: Column, is_duplicate: Column, word_metrics: Column, limits: QualityThresholds
) -> Column:
    """Return the first of ``RULES`` that a line violates, or null for a valid or blank line.

    Regexes are slow, so ``word_metrics`` or a substring check is used to skip them where possible.
    """
    line_length = F.length(line)
    n_separators = F.regexp_count(line, F.lit(f" [{MENU_SEPARATORS}] "))
    is_menu = _contains_any(line, MENU_SEPARATORS) & (
        n_separators
        >= F.greatest(line_length / limits.max_menu_entry_chars - 1, F.lit(2))
    )
    is_menu_entry = line.rlike(rf"(?i)^\W*+(?:{'|'.join(MENU_ENTRIES)})\W*$")
    has_boilerplate = _bind(
        F.lower(line), lambda text: _contains_any(text, BOILERPLATE_PHRASES)
    )
    exceeds_symbol_limit = (word_metrics.symbols > 0) & (
        100 * _count_symbols(line) / line_length > limits.max_symbol_percent
    )
    return (
        F.when(~line.rlike(WORD_PATTERN), F.lit(None))
        .when(is_menu | is_menu_entry, "navigation")
        .when(
            is_duplicate | ((line_length <= limits.max_notice_chars) & has_boilerplate),
            "boilerplate",
        )
        .when(exceeds_symbol_limit, "symbols")
        .when(
            line.contains("!!") & (F.regexp_count(line, F.lit("!!+")) > 1), "shouting"
        )
        .when(
            word_metrics.stutters
            & F.concat(F.lit(" "), line).rlike(REPEATED_WORD_PATTERN),
            "stutter",
        )
        .when(~line.endswith(".") & ~line.rlike(SENTENCE_END_PATTERN), "punctuation")
    )


def _compute_line_metrics(
    lines: Column, word_metrics: Column, limits: QualityThresholds
) -> Column:
    numbered_lines = F.transform(
        lines, lambda text, i: F.struct(text.alias("text"), i.alias("number"))
    )
    tagged_lines = _bind(
        F.sort_array(numbered_lines),
        lambda sorted_lines: _apply_line_rules(sorted_lines, word_metrics, limits),
    )
    return _bind(F.sort_array(tagged_lines), _aggregate_line_metrics)


def _apply_line_rules(
    sorted_lines: Column, word_metrics: Column, limits: QualityThresholds
) -> Column:
    """Tag each line with its violated rule. Expects lines sorted by text, so duplicates are adjacent."""

    def evaluate_line(line: Column, i: Column) -> Column:
        is_duplicate = line.text.eqNullSafe(
            F.get(sorted_lines, i - 1).text
        ) & line.text.rlike(WORD_PATTERN)
        return F.struct(
            line.number.alias("number"),
            line.text.alias("text"),
            is_duplicate.alias("is_repeat"),
            _first_violated_rule(line.text, is_duplicate, word_metrics, limits).alias(
                "rule"
            ),
        )

    return F.transform(sorted_lines, evaluate_line)


def _aggregate_line_metrics(judged: Column) -> Column:
    def sum_over_lines(value_fn: Callable[[Column], Column]) -> Column:
        zero = F.lit(0).cast("bigint")
        return F.aggregate(
            judged, zero, lambda acc, line: acc + F.coalesce(value_fn(line), zero)
        )

    def count_violations(rule: str) -> Column:
        return sum_over_lines(lambda line: F.when(line.rule == rule, 1)).alias(rule)

    metrics = {
        "chars": sum_over_lines(lambda line: F.length(line.text)),
        "lost_chars": sum_over_lines(
            lambda line: F.when(line.rule.isNotNull(), F.length(line.text))
        ),
        "repeats": sum_over_lines(lambda line: F.when(line.is_repeat, 1)),
        "removed": F.struct(*map(count_violations, RULES)),
        "clean_text": F.array_join(
            F.filter(judged, lambda line: line.rule.isNull()).text, "\n"
        ),
    }
    return F.struct(*alias_columns(metrics))


def _compute_word_metrics(text: Column) -> Column:
    def build_metrics(words: Column, repeat_starts: Column) -> Column:
        def is_repeated_word(i: Column) -> Column:
            return (words[i] == words[i + 1]) & words[i].eqNullSafe(F.get(words, i + 4))

        covered_positions = F.flatten(
            F.transform(repeat_starts, lambda i: F.array(i, i + 1, i + 2))
        )
        counts = {
            "total": F.size(words),
            "chars": F.length(F.concat_ws("", words)),
            "symbols": _count_symbols(text),
            "repeated": F.size(F.array_distinct(covered_positions)),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items()),
            F.exists(repeat_starts, is_repeated_word).alias("stutters"),
        )

    return _bind(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        lambda words: _bind(
            _find_repeated_ngrams(words),
            lambda repeat_starts: build_metrics(words, repeat_starts),
        ),
    )


def _find_repeated_ngrams(words: Column) -> Column:
    """Return the start positions of repeated trigrams, found by sorting position-tagged trigrams.

    Integers sort much faster than strings, so only trigrams sharing a hash are compared as strings.
    """

    def encode_as_hash(i: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(words[i], words[i + 1], words[i + 2]), 32
        ).bitwiseOR(i)

    def encode_as_string(i: Column) -> Column:
        return F.concat_ws(" ", words[i], words[i + 1], words[i + 2], i.cast("string"))

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - 3), encode_as_hash)
    duplicate_hashes = _filter_duplicates_by_key(
        hashes, lambda entry: F.shiftright(entry, 32)
    )
    candidate_starts = F.transform(
        duplicate_hashes, lambda entry: entry.bitwiseAND(2**32 - 1).cast("int")
    )
    candidate_ngrams = F.transform(candidate_starts, encode_as_string)
    duplicate_ngrams = _filter_duplicates_by_key(
        candidate_ngrams, lambda entry: F.substring_index(entry, " ", 3)
    )
    starts = F.transform(
        duplicate_ngrams, lambda entry: F.substring_index(entry, " ", -1).cast("int")
    )
    return F.when(F.size(words) > 3, starts).otherwise(F.array())


def _filter_duplicates_by_key(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return entries whose ``key`` occurs more than once. The key must be a prefix of the entry."""

    def keep_duplicates(sorted_entries: Column, keys: Column) -> Column:
        def has_duplicate_key(_: Column, i: Column) -> Column:
            return (keys[i] == F.get(keys, i - 1)) | (keys[i] == F.get(keys, i + 1))

        return F.filter(sorted_entries, has_duplicate_key)

    return _bind(
        F.sort_array(entries),
        lambda sorted_entries: _bind(
            F.transform(sorted_entries, key),
            lambda keys: keep_duplicates(sorted_entries, keys),
        ),
    )


def _count_symbols(text: Column) -> Column:
    count = F.regexp_count(text, F.lit(f"[{SYMBOLS}]"))
    return F.when(_contains_any(text, SYMBOLS), count).otherwise(0).cast("bigint")


def _contains_any(text: Column, substrings: Iterable[str]) -> Column:
    return reduce(operator.or_, map(text.contains, substrings))


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` reuses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
