"""Tests for URL rules (hand-computed cases) and boosted trees (held-out data). All URLs are synthetic."""

import random

import pytest

from tests.llm.support import create_df_with_extra_columns
from tests.support.rows import create_df, get_executed_plan, collect_rows
from tidegate.llm.boosting import BoostingParams
from tidegate.llm.queries import URL_RULES
from tidegate.llm.url_filter import classify_urls, label_by_keywords, train_url_model

LABELLED_URLS_SCHEMA = "url string, blocked boolean"

CASES = {
    "https://A.Example.ORG/es/1?x#y": (
        "a.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
    "http://example.org/en/21": ("example.org", "/en/21", "org/", "allow"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org?/es/": ("example.org", "", None, "allow"),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "x://com/de/://y/fr/": ("com", "/de/://y/fr/", "com/de/", "block"),
    "://É.com/fr/\n#/": ("É.com", "/fr/\n", "com/fr/", "allow"),
    "http://a.net/" + "ab" * 100_000: ("a.net", "/" + "ab" * 100_000, None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


@pytest.fixture(scope="module")
def untrained(spark):
    return train_url_model(create_df(spark, LABELLED_URLS_SCHEMA, []))


def test_longest_matching_rule_takes_precedence(spark, untrained):
    pages_df = create_df_with_extra_columns(
        spark, "url string", [(url,) for url in CASES] * 2, "host", "domain"
    )
    rows = collect_rows(classify_urls(pages_df, URL_RULES, untrained))
    assert len(rows) == 2 * len(CASES)
    for row in rows:
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == CASES[
            row["url"]
        ]
        assert (row["block_score"], row["domain"]) == (0.5, "extra")


def test_keyword_labels_match_only_whole_words_in_host(spark):
    labels = {
        "x://Big-Casino7.test": True,
        "x://roads.test": False,
        "x://a.test/casino": False,
    }
    assert (
        dict(label_by_keywords(create_df(spark, "url string", zip(labels))).collect())
        == labels
    )


def test_block_rule_wins_ties_and_empty_input_returns_no_rows(spark, untrained):
    rules = {"a.net/": "allow", "net/xy": "block"}
    pages_df = create_df(spark, "url string", [("http://a.net/xy",)])
    assert classify_urls(pages_df, rules, untrained).first().verdict == "block"
    assert not collect_rows(classify_urls(pages_df.limit(0), {}, untrained))


def test_model_learns_lexical_and_suffix_patterns_without_python_udfs(spark):
    rng = random.Random(7)

    def random_word():
        return "".join(rng.choices("aeinorst", k=rng.randrange(3, 12)))

    def make_example():
        variant = rng.randrange(6)
        hosts = {
            0: f"{random_word()}.invalid",
            1: f"{random_word()}-{random_word()}-{random_word()}.test",
        }
        query_string = {2: f"?a={rng.getrandbits(60)}&b=1&c=2", 3: "?page=2"}.get(
            variant, ""
        )
        return (
            f"https://{hosts.get(variant, random_word() + '.test')}/{random_word()}{query_string}",
            variant < 3,
        )

    train_rows = [make_example() for _ in range(1500)] + [
        (None, False),
        ("http://a.test/", None),
    ]
    model = train_url_model(
        create_df_with_extra_columns(spark, LABELLED_URLS_SCHEMA, train_rows),
        BoostingParams(n_trees=4),
    )
    test_rows = [make_example() for _ in range(500)] + [(url, None) for url in CASES]
    classified_df = classify_urls(
        create_df(spark, LABELLED_URLS_SCHEMA, test_rows), {}, model
    )
    predictions = collect_rows(classified_df)
    assert (
        sum((row["verdict"] == "block") == row["blocked"] for row in predictions) >= 490
    )
    assert all(0 < row["block_score"] < 1 for row in predictions)
    assert not any(
        name in get_executed_plan(classified_df)
        for name in ("Python", "Arrow", "Pandas")
    )
