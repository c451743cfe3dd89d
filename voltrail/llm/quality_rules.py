"""Rule-based quality filtering using a per-document failure bitmask.

Texts are scanned once to build the ledger, a table of each document's metrics and one bit per failed rule. Filtering,
policy comparison and rule ablation are then bitwise operations on that table.
"""

from collections import Counter
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits, whitespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
)

from voltrail.llm.batches import map_texts
from voltrail.llm.frames import restore_row, pack_row
from voltrail.storage import write_table

# SQL failure condition for each rule. A rule's position determines its bit, so append new rules at the end.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 20 * n_words",
    "shouting": "n_upper > n_lower AND 100 * n_upper > 25 * word_chars",
    "mostly_digits": "100 * n_digits > 50 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 12 * n_words",
}

# The UTF-8 bytes counted by each metric. Continuation bytes are excluded so that each character counts once.
_COUNTED_BYTES = {
    "word_chars": bytes(
        byte
        for byte in range(256)
        if chr(byte) not in whitespace and not 0x80 <= byte < 0xC0
    ),
    "n_symbols": b"#*$%&|<>",
    "n_upper": ascii_uppercase.encode(),
    "n_lower": ascii_lowercase.encode(),
    "n_digits": digits.encode(),
}
MEASUREMENTS = ("n_words", "n_repeat_words", "n_lines", "n_dup_lines", *_COUNTED_BYTES)


def rule_mask(*names: str) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(name) for name in set(names))


@dataclass(frozen=True)
class Policy:
    """Rejects a document that fails any ``fatal`` rule, or more than ``tolerance`` of the ``minor`` ones."""

    version: int
    fatal: int
    minor: int = 0
    tolerance: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        minor_failures = bit_count(failure_bits.bitwiseAND(self.minor))
        return (failure_bits.bitwiseAND(self.fatal) == 0) & (
            minor_failures <= self.tolerance
        )


BASE_POLICY = Policy(version=1, fatal=rule_mask("too_few_words", "repeated_phrases"))
CURRENT_POLICY = Policy(
    version=2,
    fatal=BASE_POLICY.fatal | rule_mask("many_symbols", "shouting", "mostly_digits"),
    minor=rule_mask("repeated_lines", "short_words", "long_words"),
    tolerance=1,
)


def write_ledger(docs: DataFrame, path: str) -> DataFrame:
    """Write and return one row per input row, with ``doc_id``, the quality metrics and ``failure_bits``.

    Words are delimited by ASCII whitespace, and blank lines are not counted. ``n_dup_lines`` counts duplicates of an
    earlier line, and ``n_repeat_words`` counts words covered by a trigram that occurs more than once in the text.
    Null text is treated as empty and so fails ``too_few_words``. Ids may be null or duplicated.
    """
    return write_table(_evaluate_rules(docs, col("doc_id")), path)


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the policy's ``kept`` flag and ``policy_version`` to the ledger."""
    return ledger.withColumns(
        {
            "kept": policy.keeps(col("failure_bits")),
            "policy_version": lit(policy.version),
        }
    )


def filter_by_policy(docs: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Return the rows that pass the policy, unchanged. Rules are evaluated inline to avoid a shuffle."""
    return restore_row(
        apply_policy(_evaluate_rules(docs, pack_row()), policy).filter("kept")
    )


def ablate_rules(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """For each rule with failures, count the additional documents and words the policy would keep without it.

    ``always_with`` is the bitmask of other rules that fail whenever this rule does, making it redundant.
    """
    failure_bits = col("failure_bits")
    rule_bit = col("bit")
    rules = array(
        *(
            struct(lit(name).alias("rule"), lit(rule_mask(name)).alias("bit"))
            for name in RULES
        )
    )
    other_failures = failure_bits.bitwiseXOR(rule_bit)
    newly_kept = (policy.keeps(other_failures) & ~policy.keeps(failure_bits)).cast(
        "long"
    )
    return (
        _count_failure_patterns(ledger)
        .select("*", inline(rules))
        .filter(failure_bits.bitwiseAND(rule_bit) != 0)
        .groupBy("rule")
        .agg(
            F.sum("n_docs").alias("n_failed"),
            F.sum(newly_kept * col("n_docs")).alias("docs_rescued"),
            F.sum(newly_kept * col("n_words")).alias("words_rescued"),
            bit_and(other_failures).alias("always_with"),
        )
    )


def compare_policies(ledger: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Count documents and words by old and new policy outcome, with a bitmask of all rules failed in each group."""
    bits = col("failure_bits")
    return (
        _count_failure_patterns(ledger)
        .groupBy(
            old.keeps(bits).alias("kept_before"), new.keeps(bits).alias("kept_after")
        )
        .agg(
            F.sum("n_docs").alias("n_docs"),
            F.sum("n_words").alias("n_words"),
            bit_or(bits).alias("rules_failed"),
        )
    )


def _count_failure_patterns(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("failure_bits").agg(
        count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )


def _evaluate_rules(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    metrics = map_texts(
        _measure_texts, ", ".join(f"{name} long" for name in MEASUREMENTS)
    )
    failure_bits_sql = " | ".join(
        f"if({condition}, {rule_mask(name)}L, 0L)" for name, condition in RULES.items()
    )
    metrics_df = docs.select(passthrough_col, metrics.alias("measured"))
    return metrics_df.select(metrics_df.columns[0], "measured.*").withColumn(
        "failure_bits", expr(failure_bits_sql)
    )


def _measure_texts(texts: pa.Array) -> pa.Array:
    byte_masks = np.array(
        [
            [byte in members for byte in range(256)]
            for members in _COUNTED_BYTES.values()
        ],
        np.int64,
    )
    rows = []
    for text in texts.to_pylist():
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.strip()]
        byte_counts = byte_masks @ np.bincount(
            np.frombuffer(text, np.uint8), minlength=256
        )
        rows.append(
            [
                len(words),
                _count_repeated_words(words),
                len(lines),
                len(lines) - len(set(lines)),
                *byte_counts,
            ]
        )
    return pa.StructArray.from_arrays(list(np.array(rows, np.int64).T), MEASUREMENTS)


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    starts = [start for start, trigram in enumerate(trigrams) if counts[trigram] > 1]
    return 3 + int(np.minimum(np.diff(starts), 3).sum())
