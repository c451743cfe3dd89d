"""Tests for quality metrics, policies and ablations against hand-computed values. All texts are synthetic."""

import pytest

from tests.builders import to_sorted_tuples
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from voltrail.llm.quality_rules import (
    BASE_POLICY,
    CURRENT_POLICY,
    ablate_rules,
    apply_policy,
    compare_policies,
    filter_by_policy,
    rule_mask,
    write_ledger,
)

WORDS = [f"word{first}{second}" for first in "abcdef" for second in "abcdefghij"]
CLEAN = " ".join(WORDS)
TEXTS = {
    1: CLEAN,
    2: CLEAN.upper(),
    3: "# ".join(WORDS),
    4: "# ".join(WORDS).upper(),
    5: "again and again " * 20_000,
    6: CLEAN + "\nbye\nbye",
    7: " ".join(word * 3 for word in WORDS) + "\nbye\nbye",
    8: None,
}


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    return write_ledger(
        documents(spark, list(TEXTS.items())),
        str(tmp_path_factory.mktemp("quality") / "ledger"),
    )


def test_computes_metrics_for_edge_case_texts(spark, tmp_path):
    texts = [
        None,
        "",
        " \n\n ",
        "a b c d a b c",
        "x x x x",
        "é😀\u00a0# <\x0b>",
        "hi\n \nhi\n \nhi \nhi",
        "hi",
    ]
    rows = [*enumerate(texts), (7, "hi"), (None, "hi")]
    metrics_df = write_ledger(documents(spark, rows), str(tmp_path / "ledger"))
    assert to_sorted_tuples(
        metrics_df,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ) == [
        (None, 1, 2, 0, 0, 0),
        *((doc_id, 0, 0, 0, 0, 0) for doc_id in range(3)),
        (3, 7, 7, 0, 0, 6),
        (4, 4, 4, 0, 0, 4),
        (5, 3, 6, 3, 0, 0),
        (6, 4, 8, 0, 2, 4),
        *[(7, 1, 2, 0, 0, 0)] * 2,
    ]


def test_policies_reject_different_documents_from_same_ledger(ledger):
    assert to_sorted_tuples(
        apply_policy(ledger, BASE_POLICY).filter("NOT kept"), "doc_id", "policy_version"
    ) == [(5, 1), (8, 1)]
    assert to_sorted_tuples(
        apply_policy(ledger).filter("kept"), "doc_id", "policy_version"
    ) == [(1, 2), (6, 2)]
    newly_rejected_df = compare_policies(ledger, BASE_POLICY, CURRENT_POLICY).filter(
        "kept_before AND NOT kept_after"
    )
    expected_mask = rule_mask(
        "shouting", "many_symbols", "repeated_lines", "long_words"
    )
    assert to_sorted_tuples(newly_rejected_df, "n_docs", "n_words", "rules_failed") == [
        (4, 242, expected_mask)
    ]


def test_ablation_recovers_only_documents_no_other_rule_rejects(ledger):
    assert to_sorted_tuples(ablate_rules(ledger)) == [
        ("long_words", 1, 1, 62, rule_mask("repeated_lines")),
        ("many_symbols", 2, 1, 60, 0),
        ("repeated_lines", 2, 1, 62, 0),
        ("repeated_phrases", 1, 1, 60_000, 0),
        ("shouting", 2, 1, 60, 0),
        ("too_few_words", 1, 1, 0, 0),
    ]


def test_filter_returns_passing_rows_unchanged(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(*row, "own") for row in TEXTS.items()], "n_words")
    )
    passing_rows = filter_by_policy(docs_df).collect()
    assert sorted((row.doc_id, row.text, row.n_words) for row in passing_rows) == [
        (1, CLEAN, "own"),
        (6, TEXTS[6], "own"),
    ]
    assert_conflicting_columns_preserved(passing_rows)


def test_empty_input_returns_no_ablation_rows(spark, tmp_path):
    assert (
        ablate_rules(
            write_ledger(documents(spark, []), str(tmp_path / "ledger"))
        ).collect()
        == []
    )
