"""URL filtering with allow/block rules and a gradient-boosted tree fallback on lexical features.

Parsing, feature extraction, training statistics and scoring all run in Spark SQL, with no Python UDFs.
"""

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from tidegate.functions.literals import literal, record, text
from tidegate.llm.boosting import BoostingParams, fit_boosted_trees
from tidegate.llm.rows import ascii_lower, restore_columns, prefix_columns
from tidegate.llm.salting import salted_lookup
from tidegate.llm.staging import Workspace, stage
from tidegate.operators.frames import with_columns, aggregate_by

ALLOW, BLOCK = "allow", "block"

# Keywords common in the hostnames of gambling, adult, drug, piracy and advertising sites.
BLOCKLIST_WORDS = (
    "bet bets betting casino lottery poker slots adult escort porn xxx pharma pills viagra "
    "torrent warez ads payday spam"
).split()

_URL_PARTS_PATTERN = "'://([^/?#]*)([^?#]*)[?]?([^#]*)'"
# Limits target leakage: a rare suffix's block rate would mostly reflect the example's own label.
_MIN_SUFFIX_EXAMPLES = 20


def _log_bin_sql(count: str) -> str:
    """Build SQL that maps a count to one of a few hundred log-scale bins, keeping small counts distinct."""
    return f"floor(8 * log2(1 + {count}))"


def _percent_sql(numerator: str, denominator: str) -> str:
    return f"floor(100 * {numerator} / greatest({denominator}, 1))"


def _count_chars_sql(column: str, characters: str) -> str:
    return f"(length({column}) - length(translate({column}, '{characters}', '')))"


_ENTROPY_SQL = """aggregate(
    transform(array_distinct(regexp_extract_all(url, '(?s).', 0)),
        c -> 1 - length(replace(url, c, '')) / length(url)),
    0d, (total, p) -> total - p * nvl(log2(p), 0))"""

_SUFFIX_EXPRS = {
    "top_domain": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "extension": "lower(regexp_extract(path, '[.]([A-Za-z0-9]{1,8})$'))",
}

_FEATURE_EXPRS = {
    "url_length": _log_bin_sql("length(url)"),
    "host_length": _log_bin_sql("length(host)"),
    "path_length": _log_bin_sql("length(path)"),
    "host_depth": _log_bin_sql(_count_chars_sql("host", ".")),
    "path_depth": _log_bin_sql(_count_chars_sql("path", "/")),
    "host_hyphens": _log_bin_sql(_count_chars_sql("host", "-")),
    "digit_ratio": _percent_sql(_count_chars_sql("url", "0123456789"), "length(url)"),
    "entropy": f"floor(20 * {_ENTROPY_SQL})",
    "n_parameters": _log_bin_sql("regexp_count(query, '[^&]+')"),
    "n_tracking_parameters": _log_bin_sql("regexp_count(query, '(^|&)(utm_|ref=)')"),
    **{f"{kind}_count": _log_bin_sql(f"nvl({kind}_seen, 0)") for kind in _SUFFIX_EXPRS},
    **{
        f"{kind}_block_rate": _percent_sql(
            f"(nvl({kind}_blocked, 0) + 1)", f"nvl({kind}_seen, 0) + 2"
        )
        for kind in _SUFFIX_EXPRS
    },
}


class UrlModel(NamedTuple):
    """Per-suffix ``seen`` and ``blocked`` counts, and the tree ensemble as a SQL expression."""

    suffixes: DataFrame
    block_probability: str


def _parse_urls(pages: DataFrame) -> DataFrame:
    df = with_columns(prefix_columns(pages), url="coalesce(row_url, '')")
    parts = enumerate(("host", "path", "query"), 1)
    df = with_columns(
        df,
        **{
            name: f"regexp_extract(url, {_URL_PARTS_PATTERN}, {i})" for i, name in parts
        },
    )
    return with_columns(with_columns(df, host=ascii_lower("host")), **_SUFFIX_EXPRS)


def _add_url_features(df: DataFrame, suffix_stats: DataFrame) -> DataFrame:
    """Join the suffix statistics and add the feature columns.

    Spark broadcasts the staged suffix table if it is small enough. Frequent suffixes are salted.
    """
    for kind in _SUFFIX_EXPRS:
        lookup_df = suffix_stats.where(f"kind = '{kind}'").selectExpr(
            f"suffix AS {kind}", f"seen AS {kind}_seen", f"blocked AS {kind}_blocked"
        )
        df = salted_lookup(
            df, lookup_df, [kind], identity="url", like=lookup_df, weight=f"{kind}_seen"
        )
    return with_columns(df, **_FEATURE_EXPRS)


def _match_rule_sql(rules: Mapping[str, str]) -> str:
    """Build SQL for the longest matching ``rule`` and its ``verdict``. Block rules win ties."""
    branches = [f"WHEN false THEN {record(rule=text(None), verdict=text(None))}"]
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != BLOCK, rule)
    ):
        if rules[rule] not in (ALLOW, BLOCK):
            raise ValueError(f"rule {rule} must say {ALLOW} or {BLOCK}")
        host, slash, path = rule.partition("/")
        host_matches = f"endswith('.' || host, {ascii_lower(text(f'.{host}'))})"
        path_matches = f"startswith(path, {text(slash + path)})"
        outcome = record(rule=text(rule), verdict=text(rules[rule]))
        branches.append(f"WHEN {host_matches} AND {path_matches} THEN {outcome}")
    return f"CASE {' '.join(branches)} END"


def label_by_keywords(
    pages: DataFrame, keywords: Collection[str] = BLOCKLIST_WORDS
) -> DataFrame:
    """Generate weak labels, marking each ``url`` as ``blocked`` if a host token is in ``keywords``.

    Use this when no labelled data is available. The keywords are not model features, so the model
    learns what else these URLs have in common.
    """
    keywords_sql = f"array({', '.join(map(text, keywords))})"
    is_blocked = f"arrays_overlap(split(host, '[^a-z]+'), {keywords_sql})"
    return _parse_urls(pages).selectExpr("url", f"{is_blocked} AS blocked")


def train_url_model(
    labelled: DataFrame, boosting: BoostingParams = BoostingParams()
) -> UrlModel:
    """Train on ``url`` and ``blocked`` without sampling or deduplicating. Null labels are skipped."""
    with Workspace(labelled.sparkSession) as workspace:
        valid_df = labelled.select("url", "blocked").where("blocked IS NOT NULL")
        urls = workspace.keep(
            _parse_urls(valid_df)
            .drop("row_url")
            .withColumnRenamed("row_blocked", "blocked")
        )
        stack_args = ", ".join(f"'{kind}', {kind}" for kind in _SUFFIX_EXPRS)
        suffixes = urls.selectExpr(
            "blocked", f"stack({len(_SUFFIX_EXPRS)}, {stack_args}) AS (kind, suffix)"
        )
        counts = aggregate_by(
            suffixes, ["kind", "suffix"], seen="count(*)", blocked="count_if(blocked)"
        )
        suffix_stats = stage(counts.where(f"seen >= {_MIN_SUFFIX_EXAMPLES}"))
        feature_cols = list(_FEATURE_EXPRS)
        train_df = aggregate_by(
            _add_url_features(urls, suffix_stats),
            feature_cols,
            n="count(*)",
            n_positive="count_if(blocked)",
        )
        return UrlModel(
            suffix_stats,
            fit_boosted_trees(workspace.keep(train_df), feature_cols, boosting),
        )


def classify_urls(
    pages: DataFrame, rules: Mapping[str, str], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Classify each page's URL, adding ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. A rule matches URLs on its host or any
    subdomain by path prefix. The longest match takes precedence, and block rules win ties. If no
    rule matches, the URL is blocked when its model score exceeds ``threshold``, which never happens
    with an untrained model.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path
    runs from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. URLs are
    never truncated, and duplicate rows get the same result. Other columns pass through unless an
    output column has the same name. Empty input returns an empty DataFrame.
    """
    df = _add_url_features(_parse_urls(pages), model.suffixes)
    df = with_columns(df, fit=_match_rule_sql(rules), score=model.block_probability)
    model_verdict = f"IF(score > {literal(float(threshold))}, '{BLOCK}', '{ALLOW}')"
    return restore_columns(
        df,
        host="host",
        path="path",
        rule="fit.rule",
        verdict=f"coalesce(fit.verdict, {model_verdict})",
        block_score="score",
    )
