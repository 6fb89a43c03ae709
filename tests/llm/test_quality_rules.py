"""Tests line-level rules on handwritten cases and document-level metrics against a pure Python reference."""

import re
from collections import Counter

from tests.llm import support
from tripledger.llm import queries
from tripledger.llm.quality_rules import QualityRules, clean_documents

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_metrics(text):
    words = support.split_words(text)
    lines = [line for line in (text or "").split("\n") if support.split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_sample_documents_match_reference_metrics_and_labels(spark, sample_dir):
    rows = {
        row.doc_id: row
        for row in queries.line_quality_verdicts(spark, sample_dir).collect()
    }
    expected = {
        i: expected_metrics(text)
        for i, text in support.read_rows(sample_dir, "documents", "doc_id", "text")
    }
    assert {
        i: tuple(row[name] for name in METRIC_COLUMNS) for i, row in rows.items()
    } == expected
    labels = support.read_rows(sample_dir, "labels", "doc_id", "quality")
    assert all(rows[i].kept or rows[i].base_failed for i, quality in labels if quality)
    assert sum(rows[i].kept for i, quality in labels if not quality) <= 2


def test_edge_case_metrics_match_reference(spark):
    long_text = support.generate_text(1, 60_000)
    texts = [
        None,
        "",
        " \n\t\n",
        "a " * 5,
        "a " * 6,
        "😀 é\xa0x\x0b<b>\x1c",
        "x\n\nx\n \n \nx \nx\r\nx",
        "one",
        "one",
    ]
    texts += [
        "a b c d e X a b c d e f Y b c d e f",
        long_text + "\n" + long_text[:9000],
        "na " * 50_000,
    ]
    texts += [
        f"a b c d e {support.generate_text(2, n_filler_words)} a b c d e"
        for n_filler_words in (39, 40)
    ]
    rows = clean_documents(
        support.documents(spark, [(None, text) for text in texts])
    ).collect()
    assert [tuple(row[name] for name in METRIC_COLUMNS) for row in rows] == [
        expected_metrics(text) for text in texts
    ]
    assert [(row.clean_text, row.kept) for row in rows[:2]] == [
        (None, False),
        ("", False),
    ]
    assert [row.kept for row in rows[-2:]] == [False, True]


def test_rules_remove_matching_lines_and_preserve_prose(spark):
    body = support.generate_text(3, 200)
    kept_lines = [
        body,
        "",
        "It costs $5 & is 10% off | really, they told us so.",
        'She said "Stop!" and left',
        "好。",
    ]
    removed_lines = [
        "Home | News | About us | Contact.",
        " READ MORE ",
        "This site uses cookies.",
        "no full stop",
        "BUY!! NOW!!",
    ]
    interleaved = [
        line for pair in zip(kept_lines, removed_lines, strict=True) for line in pair
    ]
    row = clean_documents(support.documents(spark, ["\n".join(interleaved)])).first()
    assert row.clean_text == "\n".join(kept_lines) and row.kept
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (2, 1, 2)
    assert row.lost_chars == len("".join(removed_lines).replace(" ", ""))


def test_max_lost_percent_is_inclusive(spark):
    sentence = "a b c d e f g h i."
    docs = support.documents(
        spark, [f"{sentence}\n{'x' * lost_chars}" for lost_chars in (10, 11)]
    )
    assert [row.kept for row in clean_documents(docs).collect()] == [True, False]
    lenient_rules = QualityRules(
        max_lost_percent=60, boilerplate_phrases=(), navigation_labels=()
    )
    assert [row.kept for row in clean_documents(docs, lenient_rules).collect()] == [
        True,
        True,
    ]


def test_preserves_extra_columns_and_handles_empty_input(spark):
    result = clean_documents(
        support.with_colliding_columns(support.documents(spark, ["a"]))
    )
    support.assert_columns_preserved(result, ["n_words", "kept"])
    assert clean_documents(support.documents(spark, [])).collect() == []


def test_filter_on_kept_does_not_recompute_metrics(spark):
    plan = support.get_physical_plan(
        clean_documents(support.documents(spark, ["a"])).filter("kept")
    )
    assert plan.count("xxhash64(") == 1
    assert "Exchange" not in plan and "Python" not in plan
