"""Test URL rules and the trained URL classifier. All URLs are synthetic."""

import random

import pytest
from pyspark.sql.functions import avg, expr

from tests.builders import make_dataframe, to_sorted_tuples
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from voltrail.llm.url_filter import UrlRule, classify_urls, train_url_model

LABELLED_SCHEMA = "url string, blocked boolean"
RULES = [
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
]


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate (url, blocked) pairs using three abuse signals, so no single feature separates the classes."""
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        signal = rng.choice([None, None, None, "digits", "parameters", "suffix"])
        domain = "".join(
            rng.choices(
                "abcdef0123456789" if signal == "digits" else "aeioulmnrst",
                k=rng.randrange(8, 16),
            )
        )
        path = "/".join(rng.choices(["news", "2024", "shop", "a"], k=rng.randrange(4)))
        n_parameters = (
            rng.randrange(4, 8) if signal == "parameters" else rng.randrange(3)
        )
        query = "&".join(f"p{i}=x" for i in range(n_parameters))
        rows.append(
            (
                f"https://{domain}.{'invalid' if signal == 'suffix' else 'example'}/{path}?{query}",
                signal is not None,
            )
        )
    return rows


@pytest.fixture(scope="module")
def untrained(spark):
    return train_url_model(
        make_dataframe(spark, [("https://unlabelled.example/", None)], LABELLED_SCHEMA)
    )


def test_longest_matching_rule_takes_precedence(spark, untrained):
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (
            "HTTP://Shop.EXAMPLE.net/en/X?a=1#b",
            "shop.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        ("example.net/fr/", "", "", None, "allow"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        (
            "http://example.com/de/a://b/",
            "example.com",
            "/de/a://b/",
            "example.com/de/",
            "block",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://planet/" + "x" * 50_000, "planet", "/" + "x" * 50_000, None, "allow"),
        ("http://Ä😀\n.org#/", "Ä😀\n.org", "", None, "allow"),
    ]
    pages_df = with_conflicting_columns(
        make_dataframe(
            spark, [(row[0], "stale") for row in expected], "url string, host string"
        )
    )
    classified_df = classify_urls(pages_df, untrained, RULES)
    assert (
        to_sorted_tuples(classified_df, "url", "host", "path", "rule", "verdict")
        == expected
    )
    assert_conflicting_columns_preserved(classified_df.collect())
    assert classify_urls(pages_df.limit(0), untrained).collect() == []


def test_model_is_accurate_on_held_out_urls_despite_label_noise(spark, capsys):
    noisy_rows = [
        (url, blocked != (i % 20 == 0))
        for i, (url, blocked) in enumerate(generate_labelled_urls(1, 1500))
    ]
    model = train_url_model(
        make_dataframe(
            spark,
            [*noisy_rows, (None, True), ("", False), ("://😀", False)],
            LABELLED_SCHEMA,
        ),
        n_trees=4,
    )
    classified_df = classify_urls(
        make_dataframe(spark, generate_labelled_urls(2, 600), LABELLED_SCHEMA), model
    )
    assert (
        classified_df.agg(avg(expr("int((verdict = 'block') = blocked)"))).first()[0]
        > 0.97
    )
    classified_df.explain()
    assert "Python" not in capsys.readouterr().out
