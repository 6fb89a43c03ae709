"""Line-level quality filtering: drop non-prose lines, then flag documents that lose too much content.

Implemented as a single projection of built-in functions, with no shuffle and no Python UDFs.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    exists,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tripledger.llm.tables import (
    WORD_PATTERN,
    PassthroughColumns,
    bind_once,
    repartition_small_input,
)

LINE_RULES = ("navigation", "boilerplate", "punctuation")

_REPEAT_WINDOW_SIZE = 5
_MAX_DUPLICATES_TO_SEARCH = 64
_SYMBOLS = "#*$%&|<>"
_NOISY_PUNCTUATION = "!?#*$%&|<>~^="
_MENU_SEPARATORS = "|>/»›·•"
_SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]?(?:\s|$)|[。！？।؟]"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for ``clean_documents``. Labels and phrases are matched case-insensitively."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_lost_percent: int = 50
    max_words_per_menu_item: int = 3
    max_boilerplate_chars: int = 200
    navigation_labels: tuple[str, ...] = (
        "back to top",
        "home",
        "log in",
        "menu",
        "next page",
        "previous page",
        "read more",
        "share this",
        "sign in",
        "skip to content",
    )
    boilerplate_phrases: tuple[str, ...] = (
        "all rights reserved",
        "cookie policy",
        "enable javascript",
        "lorem ipsum",
        "privacy policy",
        "subscribe to our newsletter",
        "terms of use",
        "use cookies",
        "uses cookies",
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add ``clean_text``, a ``kept`` flag and the underlying quality metrics to each document.

    A non-blank line is removed by the first rule it fails and counted in ``n_<rule>_lines``:

    - ``navigation``: the line is a menu of short, delimited items, or only a label such as "Read more".
    - ``boilerplate``: the line is short and contains a boilerplate phrase, such as a cookie notice.
    - ``punctuation``: the line has no sentence ending, or more symbols like ``!`` and ``#`` than words.

    ``word_chars`` counts the code points in words, and ``lost_chars`` counts how many of them are on removed lines.
    The other metrics cover the full text: ``n_words``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate
    an earlier one) and ``n_repeat_words`` (words covered by repeated 5-grams). A document is ``base_failed`` if it is
    too short or too repetitive, and ``kept`` if it passes both checks and stays within ``max_lost_percent``.

    Null and empty texts have zero counts and fail; ``clean_text`` is null for null text. Texts are never truncated
    and are evaluated in O(n log n) time. Each row is evaluated independently, including duplicates. Other columns
    pass through unless an output column has the same name. Empty input returns an empty DataFrame.
    """
    passthrough = PassthroughColumns(repartition_small_input(docs))
    raw_text = passthrough["text"].cast("string")
    text = coalesce(raw_text, lit(""))

    # Generators stop the optimiser from inlining these expressions into every filter and column that uses them.
    df = passthrough.rows.select(
        "*", inline(array(bind_once(_split_words(text), _compute_word_metrics)))
    )
    df = df.select(
        "*",
        inline(
            array(
                bind_once(
                    split(text, "\n"), lambda lines: _compute_line_metrics(lines, rules)
                )
            )
        ),
    )

    n_words = col("n_words")
    word_chars = col("word_chars")
    lost_chars = col("lost_chars")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    return passthrough.restore(
        df,
        n_words=n_words,
        word_chars=word_chars,
        n_symbols=_count_ascii(text, _SYMBOLS).cast("long"),
        n_dup_lines=col("n_dup_lines"),
        n_repeat_words=col("n_repeat_words"),
        base_failed=base_failed,
        kept=~base_failed & (100 * lost_chars <= rules.max_lost_percent * word_chars),
        **{f"n_{rule}_lines": col(rule) for rule in LINE_RULES},
        lost_chars=lost_chars,
        clean_text=when(raw_text.isNotNull(), col("clean_text")),
    )


def _compute_word_metrics(words: Column) -> Column:
    return struct(
        size(words).cast("long").alias("n_words"),
        length(concat_ws("", words)).cast("long").alias("word_chars"),
        _count_repeated_words(words).cast("long").alias("n_repeat_words"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Candidates are prefiltered by hash, then sorted and compared."""
    ngram_size = lit(_REPEAT_WINDOW_SIZE)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_REPEAT_WINDOW_SIZE)]

    def build_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).cast("binary").alias("words"),
            start.alias("start"),
        )

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_repeated(ngram: Column, i: Column) -> Column:
            return (ngram.words == get(sorted_ngrams, i - 1).words) | (
                ngram.words == get(sorted_ngrams, i + 1).words
            )

        return sort_array(F.filter(sorted_ngrams, is_repeated).start)

    def count_covered_words(starts: Column) -> Column:
        return _array_sum(
            transform(
                starts, lambda start, i: least(get(starts, i + 1) - start, ngram_size)
            )
        )

    hashes = transform(
        sequence(lit(0), size(words) - ngram_size),
        lambda start: xxhash64(*get_ngram(start)),
    )
    candidates = sort_array(
        transform(bind_once(hashes, _find_duplicate_candidates), build_ngram_struct)
    )
    return when(
        size(words) > ngram_size,
        bind_once(bind_once(candidates, find_repeat_starts), count_covered_words),
    ).otherwise(0)


def _find_duplicate_candidates(values: Column) -> Column:
    """Return the indices of duplicated values, or all indices if there are too many to search efficiently."""

    def find_duplicates(sorted_values: Column) -> Column:
        return array_distinct(
            F.filter(sorted_values, lambda value, i: value == get(sorted_values, i + 1))
        )

    def find_indices(duplicates: Column) -> Column:
        all_indices = sequence(lit(0), size(values) - 1)
        exceeds_limit = size(duplicates) > _MAX_DUPLICATES_TO_SEARCH
        return F.filter(
            all_indices, lambda i: exceeds_limit | array_contains(duplicates, values[i])
        )

    has_duplicates = size(array_distinct(values)) < size(values)
    return when(
        has_duplicates,
        bind_once(bind_once(sort_array(values), find_duplicates), find_indices),
    ).otherwise(array())


def _compute_line_metrics(lines: Column, rules: QualityRules) -> Column:
    def build_metrics(failed_rules: Column) -> Column:
        removed_text = concat_ws(
            "", F.filter(lines, lambda _, i: get(failed_rules, i).isNotNull())
        )
        non_blank_lines = F.filter(lines, lambda line: line.rlike(WORD_PATTERN))
        n_dup_lines = bind_once(
            non_blank_lines, lambda arr: size(arr) - size(array_distinct(arr))
        )
        return struct(
            n_dup_lines.cast("long").alias("n_dup_lines"),
            *(
                (size(failed_rules) - size(array_remove(failed_rules, rule)))
                .cast("long")
                .alias(rule)
                for rule in LINE_RULES
            ),
            length(concat_ws("", _split_words(removed_text)))
            .cast("long")
            .alias("lost_chars"),
            concat_ws(
                "\n", F.filter(lines, lambda _, i: get(failed_rules, i).isNull())
            ).alias("clean_text"),
        )

    return bind_once(
        transform(lines, lambda line: _first_failed_line_rule(line, rules)),
        build_metrics,
    )


def _first_failed_line_rule(line: Column, rules: QualityRules) -> Column:
    """Return the first rule a line fails, or null. Cheap checks run first so that few lines need a word count."""
    n_words = regexp_count(line, lit(WORD_PATTERN))
    n_separators = regexp_count(line, lit(f" [{_MENU_SEPARATORS}] "))
    has_short_items = bind_once(
        n_separators,
        lambda n: (n > 0) & (n_words - n <= rules.max_words_per_menu_item * (n + 1)),
    )
    is_short = length(line) <= rules.max_boilerplate_chars
    is_nav_label = is_short & line.rlike(
        rf"(?iU)^\W*{_build_phrase_pattern(rules.navigation_labels)}\W*$"
    )
    phrases = lit([phrase.lower() for phrase in rules.boilerplate_phrases]).cast(
        "array<string>"
    )
    is_boilerplate = is_short & bind_once(
        lower(line),
        lambda lowered: exists(phrases, lambda phrase: lowered.contains(phrase)),
    )
    lacks_sentence_end = (
        ~line.endswith(".")
        & ~line.rlike(_SENTENCE_END_PATTERN)
        & line.rlike(WORD_PATTERN)
    )

    def get_failed_rule(has_symbols: Column) -> Column:
        return (
            when((has_symbols & has_short_items) | is_nav_label, "navigation")
            .when(is_boilerplate, "boilerplate")
            .when(
                (has_symbols & (_count_ascii(line, _NOISY_PUNCTUATION) > n_words))
                | lacks_sentence_end,
                "punctuation",
            )
        )

    return bind_once(
        line.rlike(f"[{_NOISY_PUNCTUATION}{_MENU_SEPARATORS}]"), get_failed_rule
    )


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    return (
        "(?:" + "|".join(re.escape(phrase.lower()) for phrase in phrases) + ")"
        if phrases
        else "(?!)"
    )


def _split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def _count_ascii(text: Column, characters: str) -> Column:
    return octet_length(text) - octet_length(
        regexp_replace(text, f"[{characters}]+", "")
    )


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0), lambda acc, x: acc + x)
