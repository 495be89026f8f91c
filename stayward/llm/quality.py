"""Line-level quality filtering: drop the lines that fail a rule, then reject documents that lose too much text.

All logic runs as one projection over the scan. Words and lines stay in per-row arrays, so there is no shuffle.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from stayward.functions.expressions import ratio_or_zero
from stayward.llm.columns import WORD_PATTERN, bind_once, null_to_empty, split_words

REPEAT_WINDOW = 3
LINE_FAILURE_REASONS = ("navigation", "boilerplate", "punctuation")

# Patterns for markup or decorative symbols, menu separators, and sentence-ending punctuation.
SYMBOL_PATTERN = r"[#*$%&|<>]"
MENU_SEPARATOR_PATTERN = r"\s[|>»›·•]\s"
SENTENCE_END_PATTERN = r"""[.!?…。！？؟।:;]["'”’»)\]」]*+"""

# Site navigation labels, matched against the whole line.
NAVIGATION_LABELS = (
    "about us",
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

# Phrases found in legal notices, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "spdx-license-identifier",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level filters.

    A line longer than ``paragraph_chars`` characters is treated as a paragraph and may contain a boilerplate phrase.
    """

    fewest_words: int = 50
    most_repeat_percent: int = 50
    most_lost_share: float = 0.4
    most_symbol_share: float = 0.1
    longest_menu_entry: int = 30
    paragraph_chars: int = 200
    navigation_labels: Sequence[str] = NAVIGATION_LABELS
    boilerplate_phrases: Sequence[str] = BOILERPLATE_PHRASES


def _build_alternation(phrases: Sequence[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases)) or '(?!)'})"


def line_failure_reason(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first rule that the line fails, or null if it passes all of them.

    'navigation' is a menu label or a list of short, delimited entries. 'boilerplate' contains a boilerplate phrase.
    'punctuation' is a line without terminal punctuation, or with a high ratio of symbols and repeated marks.
    A paragraph that contains complete sentences passes even if its last sentence is unfinished.
    """
    length = F.length(line)
    is_short = length <= rules.paragraph_chars
    n_separators = regexp_count(line, lit(MENU_SEPARATOR_PATTERN))
    is_menu = n_separators >= greatest(lit(1), length / rules.longest_menu_entry - 1)
    is_nav_label = is_short & line.rlike(
        rf"(?iu)\A\P{{L}}*+{_build_alternation(rules.navigation_labels)}\P{{L}}*+\z"
    )
    is_boilerplate = is_short & line.rlike(
        f"(?iu){_build_alternation(rules.boilerplate_phrases)}"
    )
    has_sentences = line.rlike(rf"{SENTENCE_END_PATTERN}\s*+\z") | (
        ~is_short & line.rlike(rf"{SENTENCE_END_PATTERN}\s")
    )
    n_noise_chars = length - F.length(
        regexp_replace(line, f"{SYMBOL_PATTERN}+|[!?]{{2,}}", "")
    )
    return (
        when(is_menu | is_nav_label, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(
            ~has_sentences | (n_noise_chars > rules.most_symbol_share * length),
            "punctuation",
        )
    )


def _duplicate_window_starts(sorted_windows: Column) -> Column:
    def is_duplicate(entry: Column, index: Column) -> Column:
        prev_window, next_window = (
            get(sorted_windows, index + offset)["window"] for offset in (-1, 1)
        )
        return (entry["window"] == prev_window) | (entry["window"] == next_window)

    return F.filter(sorted_windows, is_duplicate)["start"]


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows. Each adds the distance to the next start, capped at the window size."""
    increments = transform(
        starts,
        lambda start, index: least(get(starts, index + 1) - start, lit(REPEAT_WINDOW)),
    )
    return aggregate(increments, lit(0).cast("long"), lambda acc, x: acc + x)


def count_repeated_words(words: Column) -> Column:
    """Count the words covered by three-word windows that occur more than once. Sorting makes duplicates adjacent."""
    n_windows = greatest(size(words) - REPEAT_WINDOW + 1, lit(0))

    def build_window(first_word: Column, start: Column) -> Column:
        next_words = [get(words, start + offset) for offset in range(1, REPEAT_WINDOW)]
        return struct(
            concat_ws(" ", first_word, *next_words).alias("window"),
            start.alias("start"),
        )

    sorted_windows = sort_array(transform(F.slice(words, 1, n_windows), build_window))
    return bind_once(
        sort_array(bind_once(sorted_windows, _duplicate_window_starts)),
        _count_covered_words,
    )


def _count_chars(strings: Column) -> Column:
    return F.length(concat_ws("", strings)).cast("long")


def _word_metrics(words: Column) -> Column:
    return struct(
        size(words).cast("long").alias("n_words"),
        _count_chars(words).alias("word_chars"),
        count_repeated_words(words).alias("n_repeat_words"),
    )


def _line_metrics(checked_lines: Column) -> Column:
    def count_failures(reason: str) -> Column:
        return (
            size(F.filter(checked_lines["fault"], lambda x: x == reason))
            .cast("long")
            .alias(f"n_{reason}_lines")
        )

    lines = checked_lines["line"]
    return struct(
        (size(lines) - size(array_distinct(lines))).cast("long").alias("n_dup_lines"),
        *map(count_failures, LINE_FAILURE_REASONS),
        _count_chars(lines).alias("line_chars"),
        array_distinct(
            F.filter(checked_lines, lambda entry: entry["fault"].isNull())["line"]
        ).alias("good_lines"),
    )


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return raw-text metrics, the cleaned text and a ``kept`` flag for each row of ``doc_id, text``.

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` describe the raw text.
      ``base_failed`` is true if it is too short or too repetitive.
    - ``clean_text`` holds the deduplicated lines with no ``line_failure_reason``. ``n_<reason>_lines`` count the failed
      lines, and ``lost_share`` is the fraction of characters removed. Blank lines are dropped but not counted in it.
    - ``kept`` is true unless ``base_failed`` is true or ``lost_share`` exceeds ``most_lost_share``.

    A null text is treated as empty: all metrics are 0 and it is not kept. Texts are never truncated.
    Rows are evaluated independently, including duplicates, and other columns are ignored.
    """
    text = null_to_empty("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    checked_lines = transform(
        lines,
        lambda line: struct(
            line.alias("line"), line_failure_reason(line, rules).alias("fault")
        ),
    )
    metrics = struct(
        bind_once(split_words(text), _word_metrics).alias("words"),
        bind_once(checked_lines, _line_metrics).alias("lines"),
        (F.length(text) - F.length(regexp_replace(text, f"{SYMBOL_PATTERN}+", "")))
        .cast("long")
        .alias("n_symbols"),
    )
    # Wrap the metrics in a generator so they are computed once, even if a caller filters on ``kept``.
    metrics_df = docs.select("doc_id", inline(array(metrics))).select(
        "doc_id", "n_symbols", "words.*", "lines.*"
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.fewest_words) | (
        100 * col("n_repeat_words") > rules.most_repeat_percent * n_words
    )
    removed_ratio = ratio_or_zero(
        col("line_chars") - _count_chars(col("good_lines")), col("line_chars")
    )
    return metrics_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (removed_ratio <= rules.most_lost_share)).alias("kept"),
        *[f"n_{reason}_lines" for reason in LINE_FAILURE_REASONS],
        removed_ratio.alias("lost_share"),
        concat_ws("\n", "good_lines").alias("clean_text"),
    )
