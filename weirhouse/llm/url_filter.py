"""Allow or block URLs by rule, falling back to a classifier over host and path words.

Names such as ``cheappills`` are segmented by Viterbi over a unigram model, and multinomial naive
Bayes scores the words. The vocabulary, rules and model are all joined, so none has a size limit.
"""

import math
import string
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.operators.joins import skew_join
from weirhouse.runtime import create_local_dataframe
from weirhouse.sinks.location import Workspace

# Host keywords that indicate gambling, adult content, pill sales or ad spam.
BLOCKED_WORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "jackpot",
    "adult",
    "porn",
    "xxx",
    "escort",
    "pills",
    "viagra",
    "spam",
    "ads",
    "adserver",
    "warez",
)
MAX_WORD_LETTERS = 24

# DNS limits on label length and count. Longer letter sequences are split into multiple names.
_NAME_PATTERN = r"\p{L}{1,63}"
_MAX_HOST_LABELS = 127
_BLOCKED_WORD_NEG_LOG_PROB = -math.log(1e-4)
_UNKNOWN_LETTER_COST = math.log(10)
_SMOOTHING = 0.1


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path after the first ``://``; empty if absent."""
    url, pattern = F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)"
    host, path = (F.regexp_extract(url, pattern, group) for group in (1, 2))
    normalized_host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return normalized_host.alias("host"), path.alias("path")


def count_words_in_pages(pages_df: DataFrame) -> DataFrame:
    """Return the ``count`` of each lowercased ``word`` in the ``html`` column, excluding tags."""
    words = F.split(F.col("html").cast("string"), r"<[^<>]*>|[^\p{L}<]+|<")
    words_df = pages_df.select(F.explode(words).alias("word"))
    valid_words_df = words_df.filter(F.length("word").between(1, MAX_WORD_LETTERS))
    return valid_words_df.groupBy(F.lower("word").alias("word")).count()


def find_best_segmentation(
    name: str, costs: Mapping[str, float], oov_base_cost: float
) -> list[str]:
    """Return the minimum-cost segmentation of ``name``, breaking ties by the longest last word.

    An out-of-vocabulary word starts at ``oov_base_cost`` and is ten times less likely per letter.
    """
    best_paths = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        candidates = []
        for start in range(end):
            oov_cost = oov_base_cost + (end - start) * _UNKNOWN_LETTER_COST
            candidates.append(
                (best_paths[start][0] + costs.get(name[start:end], oov_cost), start)
            )
        best_paths.append(min(candidates))
    words, end = [], len(name)
    while end:
        words.append(name[best_paths[end][1] : end])
        end = best_paths[end][1]
    return words[::-1]


def segment_names(
    names_df: DataFrame,
    word_counts_df: DataFrame,
    extra_words: Sequence[str] = BLOCKED_WORDS,
) -> DataFrame:
    """Segment each distinct ``name`` into ``words``, adding ``extra_words`` to the vocabulary."""
    oov_base_cost = math.log((word_counts_df.agg(F.sum("count")).first()[0] or 0) + 1)
    extra_word_costs = [(word, _BLOCKED_WORD_NEG_LOG_PROB) for word in extra_words]
    costs_df = word_counts_df.select(
        "word", (oov_base_cost - F.log("count")).alias("cost")
    ).union(
        create_local_dataframe(
            names_df.sparkSession, extra_word_costs, "word string, cost double"
        )
    )
    substrings = F.expr(
        "flatten(transform(sequence(1, length(name)), start -> transform("
        f"sequence(1, least({MAX_WORD_LETTERS}, length(name) - start + 1)), "
        "letters -> substring(name, start, letters))))"
    )

    def segment_batch(names: pa.Array, word_costs: pa.Array) -> pa.Array:
        cost_maps = (
            {entry["word"]: entry["cost"] for entry in entries}
            for entries in word_costs.to_pylist()
        )
        pairs = zip(names.to_pylist(), cost_maps, strict=True)
        return pa.array(
            [find_best_segmentation(*pair, oov_base_cost) for pair in pairs],
            pa.list_(pa.string()),
        )

    # Entries are sorted by descending cost, so a duplicate word's lower cost overwrites the higher.
    cost_entry = F.when(F.isnotnull("cost"), F.struct("cost", "word"))
    substrings_df = (
        names_df.select("name")
        .distinct()
        .withColumn("word", F.explode(F.array_distinct(substrings)))
    )
    return (
        skew_join(substrings_df, costs_df, ["word"], "left", ["name"])
        .groupBy("name")
        .agg(F.sort_array(F.collect_list(cost_entry), asc=False).alias("known"))
        .select(
            "name",
            F.arrow_udf(segment_batch, "array<string>")("name", "known").alias("words"),
        )
    )


def compute_naive_bayes_log_odds(
    tokens_df: DataFrame, labels_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Compute the ``log_odds`` that each ``address`` is blocked, given its ``token`` rows.

    ``labels_df`` holds ``blocked`` training labels for a subset of addresses. Tokens unseen in
    training do not affect the score. If there is only one class, all addresses get the same odds.
    """
    blocked_count = F.count_if("blocked")
    allowed_count = F.count_if(~F.col("blocked"))
    n_blocked, n_allowed = labels_df.agg(blocked_count, allowed_count).first()
    if not (n_blocked and n_allowed):
        constant_log_odds = F.lit(math.inf if n_blocked else -math.inf)
        return tokens_df.select(
            "address", constant_log_odds.alias("log_odds")
        ).distinct()

    by_token = tokens_df.join(labels_df, "address").groupBy("token")
    counts_df = workspace.materialize(
        by_token.agg(blocked_count.alias("bad"), allowed_count.alias("good"))
    )
    vocab_size, n_blocked_tokens, n_allowed_tokens = counts_df.agg(
        F.count("*"), F.sum("bad"), F.sum("good")
    ).first()

    def log_likelihood(count_column: str, total: int | None) -> Column:
        return F.log(
            (F.col(count_column) + _SMOOTHING)
            / ((total or 0) + _SMOOTHING * max(vocab_size, 1))
        )

    log_ratio = (
        log_likelihood("bad", n_blocked_tokens)
        - log_likelihood("good", n_allowed_tokens)
    ).alias("evidence")
    scored_df = skew_join(
        tokens_df, counts_df.select("token", log_ratio), ["token"], "left", ["address"]
    )
    log_odds = math.log(n_blocked / n_allowed) + F.zeroifnull(F.sum("evidence"))
    return scored_df.groupBy("address").agg(F.round(log_odds, 6).alias("log_odds"))


def filter_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    word_counts_df: DataFrame,
    workspace: Workspace,
    examples_df: DataFrame | None = None,
    blocked_words: Sequence[str] = BLOCKED_WORDS,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``log_odds``.

    A rule has a ``host``, ``path`` and ``verdict``. It matches its host and all subdomains by path
    prefix. The longest rule takes precedence, with ties resolved to ``block``. The classifier is
    trained on the ``url`` and ``verdict`` columns of ``examples_df``. If omitted, it is trained on
    all pages, labeling those whose host contains one of ``blocked_words`` as blocked.

    A null or malformed ``url`` has an empty host and path. It is allowed, as is any other URL that
    matches no rule and has either no letters or even odds. Duplicate rows get the same verdict and
    count once in training. Rules and examples with nulls are ignored, as are extra columns. URLs
    are never truncated, and empty input returns no rows.
    """
    parsed_df = _parse_urls(pages_df, "page_id")
    addresses_df = parsed_df.drop("page_id")
    if examples_df is not None:
        examples_df = _parse_urls(
            examples_df.dropna(subset=["url", "verdict"]), "verdict"
        )
        addresses_df = addresses_df.union(examples_df.drop("verdict"))
    addresses_df = workspace.materialize(addresses_df.distinct())

    names_df = _extract_name_parts(addresses_df, "host").union(
        _extract_name_parts(addresses_df, "path")
    )
    segments_df = segment_names(
        names_df, workspace.materialize(word_counts_df), blocked_words
    )
    words_df = skew_join(
        names_df, workspace.materialize(segments_df), ["name"], "inner", ["address"]
    )
    words_df = words_df.select("address", "part", F.explode("words").alias("word"))
    tokens_df = workspace.materialize(
        words_df.select("address", F.concat_ws(":", "part", "word").alias("token"))
    )

    if examples_df is None:
        training_df = tokens_df
        is_blocked = F.col("token").isin([f"host:{word}" for word in blocked_words])
    else:
        training_df = examples_df
        is_blocked = F.col("verdict") == "block"
    labels_df = training_df.groupBy("address").agg(
        F.bool_or(is_blocked).alias("blocked")
    )
    results_df = addresses_df.select("address").join(
        _match_best_rules(addresses_df, rules_df), "address", "left"
    )
    results_df = results_df.join(
        compute_naive_bayes_log_odds(tokens_df, labels_df, workspace), "address", "left"
    )
    verdict = F.coalesce(
        "verdict", F.when(F.col("log_odds") > 0, "block").otherwise("allow")
    )
    return skew_join(parsed_df, results_df, ["address"], "inner", ["page_id"]).select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "log_odds"
    )


def _parse_urls(df: DataFrame, passthrough_column: str) -> DataFrame:
    parsed_df = df.select(
        passthrough_column, *extract_host_and_path(F.col("url").cast("string"))
    )
    return parsed_df.withColumn("address", F.unhex(F.md5(F.concat("host", "path"))))


def _extract_name_parts(addresses_df: DataFrame, url_part: str) -> DataFrame:
    name = F.explode(F.regexp_extract_all(F.lower(url_part), F.lit(_NAME_PATTERN), 0))
    return addresses_df.select(
        "address", F.lit(url_part).alias("part"), name.alias("name")
    )


def _match_best_rules(addresses_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    n_labels = F.least(F.size(F.split("host", r"\.")), F.lit(_MAX_HOST_LABELS))
    domains_df = addresses_df.withColumn(
        "labels", F.explode(F.sequence(F.lit(1), n_labels))
    )
    domains_df = domains_df.selectExpr(
        "address", "path", "substring_index(host, '.', -labels) AS domain"
    )
    valid_rules_df = rules_df.selectExpr(
        "host AS domain", "path AS prefix", "verdict"
    ).dropna()
    candidates_df = skew_join(
        domains_df, valid_rules_df, ["domain"], "inner", ["address"]
    )
    rule = F.concat("domain", "prefix")
    best_rule = F.max(F.struct(F.length(rule), "verdict", rule.alias("rule"))).alias(
        "best"
    )
    best_matches_df = (
        candidates_df.filter(F.startswith("path", "prefix"))
        .groupBy("address")
        .agg(best_rule)
    )
    return best_matches_df.select("address", "best.rule", "best.verdict")
