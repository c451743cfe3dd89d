"""Tests for cross-site boilerplate removal. All texts and sites are synthetic."""

from tests.builders import to_sorted_tuples
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from voltrail.llm.line_dedup import remove_boilerplate_lines, find_boilerplate_lines

ROWS = [
    (1, "Accept cookies\nfirst\n \nAccept cookies\nOur footer", "a"),
    (2, "second\nOur footer\nAccept cookies \n \nTwo sites", "a"),
    (3, "Accept cookies", "b"),
    (3, "Accept cookies", "b"),
    (3, "Two sites\n \nAccept cookies\n", "b"),
    (None, " \nAccept cookies\nno id", "c"),
    (5, "Two sites\nOur footer", None),
    (6, None, "c"),
    (7, "", "c"),
]


def test_removes_only_lines_that_reach_min_sites(spark):
    result_df = remove_boilerplate_lines(
        with_conflicting_columns(documents(spark, ROWS, "source")), min_sites=3
    )
    assert to_sorted_tuples(result_df, "doc_id", "text", "n_lines", "n_removed") == [
        (None, " \nno id", 3, 1),
        (1, "first\n \nOur footer", 5, 2),
        (2, ROWS[1][1], 5, 0),
        *[(3, "", 1, 1)] * 2,
        (3, "Two sites\n \n", 4, 1),
        (5, "Two sites\nOur footer", 2, 0),
        (6, None, 0, 0),
        (7, "", 1, 0),
    ]
    assert_conflicting_columns_preserved(result_df.collect())


def test_keep_first_preserves_lines_in_first_document(spark):
    result_df = remove_boilerplate_lines(
        documents(spark, ROWS, "source"), min_sites=3, keep_first=True
    )
    assert to_sorted_tuples(result_df.filter("n_removed > 0"), "doc_id") == [
        (None,),
        (3,),
        (3,),
        (3,),
    ]


def test_removes_only_shared_lines_from_very_long_document(spark):
    lines = [f"line {i}" for i in range(150_000)]
    rows = [(1, "\n".join(lines), "a"), (2, "\n".join(lines[::2]), "b")]
    result_df = remove_boilerplate_lines(documents(spark, rows, "source"), min_sites=2)
    assert to_sorted_tuples(result_df, "doc_id", "text") == [
        (1, "\n".join(lines[1::2])),
        (2, ""),
    ]


def test_boilerplate_detection_is_exact_with_low_precision_sketch(spark):
    lines_df = spark.range(1, 700).selectExpr(
        "id AS line", "explode(sequence(1000 * id + 1, 1000 * id + id)) AS site"
    )
    boilerplate_df = find_boilerplate_lines(
        lines_df.union(lines_df), min_sites=200, sketch_bits=6
    )
    assert to_sorted_tuples(boilerplate_df) == [
        (n_sites,) for n_sites in range(200, 700)
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate_lines(documents(spark, [], "source")).collect() == []
