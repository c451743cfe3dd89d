"""Test word-level and byte-level span deduplication against brute-force references."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    by_age,
    documents,
    generate_overlapping_documents,
    random_text,
    with_conflicting_columns,
)
from voltrail.llm.sorted_runs import common_prefix_lengths, front_code, merge_runs
from voltrail.llm.substring_dedup import remove_repeated_words
from voltrail.llm.suffix_array_dedup import remove_repeated_bytes
from voltrail.llm.suffix_automaton import SuffixAutomaton


def to_spans(positions: set[int]) -> tuple:
    runs = [
        list(run)
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    ]
    return tuple((run[0][1], run[-1][1] + 1) for run in runs)


def brute_force_words(rows: list[tuple], window: int) -> Counter:
    first_doc_ids, results = {}, Counter()
    for doc_id, text in sorted(rows, key=by_age):
        words, removed_positions = tuple((text or "").encode().split()), set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_ids.setdefault(words[start : start + window], doc_id)
                != doc_id
            ):
                removed_positions.update(range(start, start + window))
        kept_words = (
            None
            if text is None
            else tuple(
                word for i, word in enumerate(words) if i not in removed_positions
            )
        )
        results[
            doc_id,
            kept_words,
            len(words),
            len(removed_positions),
            to_spans(removed_positions),
        ] += 1
    return results


def brute_force_bytes(rows: list[tuple], window: int) -> Counter:
    seen, results = set(), Counter()
    for (doc_id, text), n_copies in Counter(sorted(rows, key=by_age)).items():
        data, removed_positions = (text or "").encode(), set()
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed_positions.update(range(start, start + window))
            seen.add(data[start : start + window])
        kept_bytes = bytes(
            byte for i, byte in enumerate(data) if i not in removed_positions
        )
        results[
            doc_id,
            kept_bytes,
            len(data),
            len(removed_positions),
            to_spans(removed_positions),
        ] += n_copies
    return results


def word_results(rows: list) -> Counter:
    return Counter(
        (
            row.doc_id,
            None if row.text is None else tuple(row.text.encode().split()),
            row.n_words,
            row.n_removed,
        )
        + (tuple(map(tuple, row.spans)),)
        for row in rows
    )


def byte_results(rows: list) -> Counter:
    return Counter(
        (row.doc_id, row.kept, row.n_bytes, row.n_removed, tuple(map(tuple, row.spans)))
        for row in rows
    )


@pytest.mark.parametrize(
    ("window", "settings"),
    [
        (13, {}),
        (
            13,
            {
                "shard_bytes": 2000,
                "automaton_words": 60,
                "max_broadcast_bytes": 0,
                "crowd": 4,
            },
        ),
        (1, {"shard_bytes": 9000, "crowd": 10}),
    ],
)
def test_word_dedup_matches_brute_force(spark, window, settings):
    rows = generate_overlapping_documents(seed=len(settings))
    result = remove_repeated_words(
        with_conflicting_columns(documents(spark, rows)), window, **settings
    ).collect()
    assert word_results(result) == brute_force_words(rows, window)
    assert_conflicting_columns_preserved(result)


@pytest.mark.parametrize(
    ("window", "settings"),
    [
        (100, {}),
        (100, {"shard_bytes": 2000, "fan_in": 3, "crowd": 3}),
        (20, {"shard_bytes": 5000}),
        (1, {"shard_bytes": 9000, "crowd": 2}),
    ],
)
def test_byte_dedup_matches_brute_force(spark, window, settings):
    rows = generate_overlapping_documents(seed=len(settings))
    result = remove_repeated_bytes(
        with_conflicting_columns(documents(spark, rows)), window, **settings
    ).collect()
    assert byte_results(result) == brute_force_bytes(rows, window)
    assert_conflicting_columns_preserved(result)


def test_dedup_is_correct_when_rows_for_one_id_exceed_shard_size(spark):
    rows = generate_overlapping_documents(seed=8, n_docs=30)
    rows += [
        (rows[3][0], text)
        for _, text in generate_overlapping_documents(seed=9, n_docs=20) + rows[:10]
    ] * 2
    docs = with_conflicting_columns(documents(spark, rows))
    word_dedup_rows = remove_repeated_words(docs, 13, shard_bytes=8000).collect()
    byte_dedup_rows = remove_repeated_bytes(docs, 100, shard_bytes=8000).collect()
    assert word_results(word_dedup_rows) == brute_force_words(rows, 13)
    assert byte_results(byte_dedup_rows) == brute_force_bytes(rows, 100)
    assert_conflicting_columns_preserved(word_dedup_rows + byte_dedup_rows)


def test_long_texts_are_deduplicated_in_full(spark):
    rng = random.Random(5)
    long_text = random_text(rng, 90_000)
    rows = [
        (1, long_text),
        (2, f"{random_text(rng, 500)} {long_text[200_000:]} {random_text(rng, 30)}"),
        (3, "a" * 300_000),
    ]
    assert word_results(
        remove_repeated_words(documents(spark, rows)).collect()
    ) == brute_force_words(rows, 13)
    assert byte_results(
        remove_repeated_bytes(documents(spark, rows)).collect()
    ) == brute_force_bytes(rows, 100)


def test_deduplicated_text_preserves_whitespace_and_is_valid_utf8(spark):
    docs = documents(spark, [(1, "a b c éèè"), (2, "x\n\na  b\tc  y\n©èè z")])
    assert (
        remove_repeated_words(docs, 3).filter("doc_id = 2").first().text
        == "x\n\ny\n©èè z"
    )
    row = remove_repeated_bytes(docs, 5).filter("doc_id = 2").first()
    assert (row.kept, row.text) == (b"x\n\na  b\tc  y\n\xc2 z", "x\n\na  b\tc  y\n z")


def test_extra_columns_of_any_type_pass_through_unchanged(spark):
    extra_columns = [
        "timestamp'2024-03-01 12:00:00.000001' AS fetched",
        "timestamp_ntz'1500-01-01 00:00:00' AS written",
        "map('a', array(1.5BD, NULL)) AS scores",
        "array(named_struct('on', date'2024-03-01', 'at', timestamp'2024-03-01')) AS visits",
        "NULL AS nothing",
        "X'FF00' AS raw",
    ]
    docs = spark.range(2).selectExpr(
        "int(id) AS doc_id", "'same' AS text", *extra_columns
    )
    assert sorted(remove_repeated_bytes(docs).select(docs.columns).collect()) == sorted(
        docs.collect()
    )


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(documents(spark, [])).collect() == []


WORDS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=12)


@given(passages=st.lists(WORDS, max_size=5), words=WORDS, before=st.integers(0, 5))
def test_matching_statistics_use_only_earlier_passages(passages, words, before):
    automaton = SuffixAutomaton()
    for rank, passage in enumerate(passages):
        automaton.add(passage, rank)
    earlier_text = b"|".join(map(b"".join, passages[:before]))
    text = b"".join(words)
    expected = [
        max(n for n in range(end + 1) if text[end - n : end] in earlier_text)
        for end in range(1, len(text) + 1)
    ]
    assert (
        SuffixAutomaton.from_bytes(automaton.to_bytes()).matching_statistics(
            words, before
        )
        == expected
    )


@given(
    st.lists(
        st.lists(st.lists(st.sampled_from([0, 1, 255]), min_size=4, max_size=4)).map(
            sorted
        ),
        max_size=7,
    )
)
def test_loser_tree_merges_runs_and_returns_common_prefix_lengths(runs):
    keys, prefix_lengths, source_indices = merge_runs(
        [front_code(np.array(run, np.uint8).reshape(-1, 4)) for run in runs], width=4
    )
    concatenated_keys = [key for run in runs for key in run]
    assert (
        keys.tolist()
        == sorted(concatenated_keys)
        == [concatenated_keys[i] for i in source_indices]
    )
    assert sorted(source_indices) == list(range(len(concatenated_keys)))
    assert prefix_lengths.tolist() == common_prefix_lengths(keys).tolist()
