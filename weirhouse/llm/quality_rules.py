"""Quality rules with statistically calibrated cutoffs, using only built-in Spark functions.

Cutoffs are calibrated with Learn then Test (Angelopoulos et al., 2021). A proposal split of the
labelled documents is used to fit one cutoff per rule. On the holdout split, increasingly strict
multiples of those cutoffs are checked per stratum with an exact binomial test, and only a multiple
that passed is used.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.llm.corpus import document_key, text_or_empty
from weirhouse.operators.joins import skew_join
from weirhouse.sinks.location import Workspace

REPEAT_NGRAM_SIZE = 5
SYMBOLS = "#*$%&|<>"

# Each rule caps a ratio, given as (numerator column, denominator column).
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_passages": ("n_repeat_words", "n_words"),
    "stutter": ("n_stutter_words", "n_words"),
}

_RATIO_LEVELS = 200
# Step s scales the proposed cutoffs by 2 ** (s / 8), ranging from 0.5x to 8x.
_STEPS_PER_DOUBLING = 8
_STRICTEST_STEP, _MILDEST_STEP = -8, 24


@dataclass(frozen=True)
class RiskControlConfig:
    """Base rule thresholds and the false rejection budget for the calibrated rules.

    With probability ``confidence``, simultaneously across all strata, the calibrated rules reject
    at most ``max_false_rejection`` of the good documents that pass the base rules. One in every
    ``proposal_one_in`` labelled documents goes to the proposal split.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    stratum: str = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.9
    proposal_one_in: int = 3


def binomial_p_value(errors: Column, trials: Column, rate: float) -> Column:
    """Return the exact binomial P(X <= ``errors``), or 1 if ``errors`` is at or above the mean.

    The tail is summed relative to its last term. Terms over 40 standard deviations below it are
    negligible at double precision, so the cost is O(sqrt(``trials``)).
    """
    tail_width = F.ceil(40 * F.sqrt(trials * rate) + 40)
    relative_tail = F.aggregate(
        F.sequence(F.greatest(errors - tail_width, F.lit(0)), errors),
        F.lit(1.0),
        lambda acc, k: 1 + acc * k * (1 - rate) / ((trials - k + 1) * rate),
    )
    log_comb = (
        _log_factorial(trials)
        - _log_factorial(errors)
        - _log_factorial(trials - errors)
    )
    log_pmf = log_comb + errors * math.log(rate) + (trials - errors) * math.log1p(-rate)
    return F.when(errors < trials * rate, F.exp(log_pmf) * relative_tail).otherwise(1.0)


def measure_documents(
    docs: DataFrame, config: RiskControlConfig = RiskControlConfig()
) -> DataFrame:
    """Compute each row's ``key``, ``stratum``, ``base_failed`` and the counts used by ``RULES``.

    Words are split on ASCII whitespace and lines on line feeds; blank lines are ignored. A repeated
    word is part of a word 5-gram that occurs at least twice in the text, and a stuttered word
    equals the previous word. Runs in O(n log n) for a text of n words.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    stratum = F.coalesce(F.col(config.stratum).cast("string"), F.lit("")).alias(
        "stratum"
    )
    parsed_columns = {
        "words": F.array_remove(
            F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), ""
        ),
        "lines": F.filter(
            F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
        ),
        "marks": F.regexp_replace(text, f"[^A-Z{SYMBOLS}]+", ""),
    }
    n_symbols = F.length(F.regexp_replace("marks", "[A-Z]+", ""))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": n_symbols,
        "n_capitals": F.length("marks") - n_symbols,
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(F.col("runs")),
        "n_stutter_words": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
    }
    statistics = F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )
    stats_df = (
        docs.select(
            document_key(), stratum, F.make_valid_utf8(text_or_empty()).alias("text")
        )
        .withColumns(parsed_columns)
        .withColumn("runs", _word_ngrams(words))
        .withColumn("statistics", statistics)
        # The generator blocks predicate pushdown, which would re-split the text for every word.
        .select("key", "stratum", F.inline(F.array("statistics")))
    )
    is_repetitive = 100 * F.col("n_repeat_words") > config.max_repeat_percent * F.col(
        "n_words"
    )
    return stats_df.withColumn(
        "base_failed", (F.col("n_words") < config.min_words) | is_repetitive
    )


def calibrate_cutoffs(
    stats_df: DataFrame,
    labels: DataFrame,
    workspace: Workspace,
    config: RiskControlConfig,
) -> DataFrame:
    """Return ``cutoffs`` and test statistics for each ``stratum`` that passes the holdout test.

    Within a stratum, fixed-sequence testing starts at the most lenient step and stops at the first
    failure; across strata the significance level is split evenly (Bonferroni). All passing steps
    are therefore simultaneously valid, so the one with the fewest misclassifications is selected,
    with ties going to the step closest to the proposal.
    """
    doc_labels = labels.groupBy(F.col("doc_id").alias("labelled_id")).agg(
        F.bool_or(F.col("quality") == 1).alias("good")
    )
    eligible_df = stats_df.filter("NOT base_failed")
    labelled_df = eligible_df.join(
        doc_labels.dropna(), F.col("key.doc_id") == F.col("labelled_id")
    )
    labelled_df = workspace.materialize(labelled_df.distinct())
    # Split by text hash so duplicates cannot leak from the proposal split into the holdout.
    in_proposal_split = F.pmod("key.text_hash", F.lit(config.proposal_one_in)) == 0
    proposal = _propose_cutoffs(labelled_df.filter(in_proposal_split))

    min_scale = F.greatest(
        *(_share(rule) / cutoff for rule, cutoff in proposal.items())
    )
    min_step = F.coalesce(
        F.ceil(F.log2(min_scale) * _STEPS_PER_DOUBLING), F.lit(_STRICTEST_STEP)
    )
    # Duplicates are not independent trials, so each text counts once.
    holdout_df = labelled_df.filter(~in_proposal_split).select(
        "stratum", "key.text_hash", "good", min_step.alias("level")
    )
    curves_df = _error_curves(
        holdout_df.distinct(), "stratum", _STRICTEST_STEP, _MILDEST_STEP
    )
    alpha = (1 - config.confidence) / max(
        holdout_df.select("stratum").distinct().count(), 1
    )

    p_value = binomial_p_value(
        F.col("n_rejected"), F.col("n_good"), config.max_false_rejection
    )
    stratum_window = Window.partitionBy("stratum")
    valid_steps_df = (
        curves_df.withColumn("p_value", p_value)
        .withColumn(
            "worst", F.max("p_value").over(stratum_window.orderBy(F.desc("level")))
        )
        .filter(F.col("worst") <= alpha)
    )
    rank_window = stratum_window.orderBy("n_errors", F.abs("level"), F.desc("level"))
    scale = F.pow(2.0, F.col("level") / _STEPS_PER_DOUBLING)
    cutoffs = F.struct(
        *((scale * cutoff).alias(rule) for rule, cutoff in proposal.items())
    )
    return (
        valid_steps_df.withColumn("choice", F.row_number().over(rank_window))
        .filter("choice = 1")
        .select("stratum", cutoffs.alias("cutoffs"), "n_good", "n_rejected", "p_value")
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    workspace: Workspace,
    config: RiskControlConfig = RiskControlConfig(),
) -> DataFrame:
    """Apply the base and calibrated quality rules to each document.

    Returns ``doc_id``, statistics, ``base_failed``, ``failed_rules``, ``kept`` and ``key`` per row.

    ``labels`` has a ``doc_id`` and a ``quality`` of 1 for good documents. Null labels are ignored,
    and conflicting labels resolve to good. A stratum with too few labels for the guarantee uses
    only the base rules; null is treated as a regular stratum. A null or empty text has no words
    and fails the base rules. A ratio equal to its cutoff passes. Texts are never truncated.
    Duplicate rows and rows with a null id are evaluated normally, extra columns are ignored, and
    empty input returns no rows.
    """
    stats_df = workspace.materialize(measure_documents(docs, config))
    cutoffs_df = calibrate_cutoffs(stats_df, labels, workspace, config).select(
        "stratum", "cutoffs"
    )
    joined_df = skew_join(
        stats_df, workspace.materialize(cutoffs_df), ["stratum"], "left", ["key"]
    )
    violations = (F.when(_share(rule) > F.col("cutoffs")[rule], rule) for rule in RULES)
    failed_rules = F.array_compact(F.array(*violations))
    passed = ~F.col("base_failed") & (F.size(failed_rules) == 0)
    return joined_df.select(
        "key.doc_id",
        *stats_df.columns,
        failed_rules.alias("failed_rules"),
        passed.alias("kept"),
    )


def _propose_cutoffs(labelled_df: DataFrame) -> dict[str, float]:
    """Return, per rule, the geometric midpoint of the cutoffs that minimise misclassifications."""
    levels = (
        F.struct(
            F.lit(rule).alias("rule"),
            F.ceil(_share(rule) * _RATIO_LEVELS).alias("level"),
        )
        for rule in RULES
    )
    levels_df = labelled_df.select("good", F.inline(F.array(*levels)))
    curves_df = _error_curves(levels_df, "rule", 1, _RATIO_LEVELS)
    lowest_best = F.min_by("level", F.struct("n_errors", "level"))
    highest_best = F.min_by("level", F.struct("n_errors", -F.col("level")))
    midpoints_df = curves_df.groupBy("rule").agg(
        F.sqrt(lowest_best * highest_best) / _RATIO_LEVELS
    )
    return dict.fromkeys(RULES, 1.0) | dict(midpoints_df.collect())


def _error_curves(
    df: DataFrame, group_col: str, min_level: int, max_level: int
) -> DataFrame:
    """Count false rejections and total errors per group, using each level as the cutoff."""
    level = F.least(F.greatest("level", F.lit(min_level)), F.lit(max_level + 1)).alias(
        "level"
    )
    counts_df = df.groupBy(group_col, level).agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")
    )
    all_levels = F.explode(F.sequence(F.lit(min_level), F.lit(max_level))).alias(
        "level"
    )
    grid_df = counts_df.select(group_col).distinct().select(group_col, all_levels)
    group_window = Window.partitionBy(group_col)
    n_accepted = {
        name: F.zeroifnull(F.sum(name).over(group_window.orderBy("level")))
        for name in ("good", "bad")
    }
    n_good = F.sum("good").over(group_window)
    curves_df = counts_df.unionByName(grid_df, allowMissingColumns=True).withColumns(
        {
            "n_good": n_good,
            "n_rejected": n_good - n_accepted["good"],
            "n_errors": n_good - n_accepted["good"] + n_accepted["bad"],
        }
    )
    return curves_df.filter("good IS NULL").drop("good", "bad")


def _share(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return F.col(numerator) / F.greatest(denominator, F.lit(1))


def _let(func: Callable[[Column], Column], value: Column) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once per row."""
    return F.transform(F.array(value), func)[0]


def _word_ngrams(words: Column) -> Column:
    """Return word n-grams as strings. Words have no spaces, so distinct n-grams never collide."""
    n_ngrams = F.greatest(F.size(words) - REPEAT_NGRAM_SIZE + 1, F.lit(0))
    shifted = (
        F.slice(words, offset + 1, n_ngrams) for offset in range(REPEAT_NGRAM_SIZE)
    )
    return F.arrays_zip(*shifted).cast("array<string>")


def _count_repeated_words(ngrams: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    Sorting makes duplicates adjacent. Most texts have none and skip the sort.
    """

    def find_duplicate_starts(entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["run"].isin(
                F.get(entries, i - 1)["run"], F.get(entries, i + 1)["run"]
            )

        return F.sort_array(F.filter(entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_NGRAM_SIZE)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    indexed = F.transform(
        ngrams, lambda ngram, i: F.struct(ngram.alias("run"), i.alias("start"))
    )
    n_repeated = _let(
        count_covered_words, _let(find_duplicate_starts, F.sort_array(indexed))
    )
    return F.when(F.size(F.array_distinct(ngrams)) == F.size(ngrams), 0).otherwise(
        n_repeated
    )


def _log_factorial(n: Column) -> Column:
    """Return log(n!). Above Spark's factorial limit, Stirling's series gives double precision."""
    x = n.cast("double")
    series = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - 1 / (1680 * x**7)
    stirling = x * F.log(x) - x + F.log(2 * math.pi * x) / 2 + series
    return F.when(n <= 20, F.log(F.factorial(n))).otherwise(stirling)
