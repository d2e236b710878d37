"""Apply document quality rules and block hosts with high failure rates.

Each host's failure rate is shrunk towards a beta prior fitted to all hosts, so a small host is not
blocked because of a few chance failures. All row processing runs in the JVM.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    count,
    count_if,
    get,
    greatest,
    ifnull,
    least,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from townmark.llm.words import WORD_PATTERN
from townmark.operators.joins import join_many_to_one
from townmark.sources.scratch import materialize

SYMBOL_RUN = "[#*$%&|<>]+"
REPEAT_WINDOW = 5

# Bounds on the prior strength, in documents. The minimum matches a uniform prior, and the maximum
# keeps the strength finite when hosts differ by no more than sampling noise.
PRIOR_STRENGTH_RANGE = (2.0, 1000.0)


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds for the quality rules. The first two define the base rules."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 30
    max_mean_word_length: int = 20
    max_host_failure_rate: float = 0.5


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda in ``func`` uses it."""
    return transform(array(value), func)[0]


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at the given ascending start positions."""
    width = lit(REPEAT_WINDOW)
    increments = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, width)
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)


def _repeated_window_starts(ngrams: Column) -> Column:
    """Return the start positions of n-grams that occur more than once, in ascending order."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_ngram = get(sorted_entries, i - 1)["window"]
            next_ngram = get(sorted_entries, i + 1)["window"]
            return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    entries = transform(
        ngrams, lambda text, i: struct(text.alias("window"), i.alias("start"))
    )
    return _bind(sort_array(entries), find_duplicate_starts)


def _count_repeated_words(words: Column) -> Column:
    def build_ngram(first_word: Column, i: Column) -> Column:
        return concat_ws(
            " ", first_word, *(words[i + step] for step in range(1, REPEAT_WINDOW))
        )

    def count_repeats(ngrams: Column) -> Column:
        all_distinct = F.size(array_distinct(ngrams)) == F.size(ngrams)
        return when(all_distinct, 0).otherwise(
            _bind(_repeated_window_starts(ngrams), _count_covered_words)
        )

    ngram_count = greatest(F.size(words) - REPEAT_WINDOW + 1, lit(0))
    return _bind(transform(F.slice(words, 1, ngram_count), build_ngram), count_repeats)


def compute_text_metrics(documents_df: DataFrame, host: Column) -> DataFrame:
    """Return doc_id, host and the metrics used by the quality rules, computed over the full text.

    ``n_lines`` counts lines containing a word, and ``n_dup_lines`` those repeating an earlier line.
    ``n_repeat_words`` counts the words covered by 5-grams that occur more than once.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    filled_df = documents_df.select(
        "doc_id", host.alias("host"), ifnull(text, lit("")).alias("text")
    )
    tokenized_df = filled_df.withColumns(
        {
            "words": regexp_extract_all(text, lit(WORD_PATTERN), 0),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        }
    )
    metrics = {
        "n_words": F.size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": octet_length(text)
        - octet_length(regexp_replace(text, SYMBOL_RUN, "")),
        "n_dup_lines": F.size(lines) - F.size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
    }
    return tokenized_df.select(
        "doc_id",
        "host",
        *(metric.cast("long").alias(name) for name, metric in metrics.items())
    )


def with_rule_failures(metrics_df: DataFrame, rules: RuleThresholds) -> DataFrame:
    """Add a ``base_failed`` flag and a ``failed_rules`` array of rule names."""

    def exceeds_percent(numerator: str, percent: int, denominator: str) -> Column:
        return 100 * col(numerator) > percent * col(denominator)

    failures = {
        "too_short": col("n_words") < rules.min_words,
        "repeated_words": exceeds_percent(
            "n_repeat_words", rules.max_repeat_percent, "n_words"
        ),
        "symbols": exceeds_percent("n_symbols", rules.max_symbol_percent, "word_chars"),
        "repeated_lines": exceeds_percent(
            "n_dup_lines", rules.max_dup_line_percent, "n_lines"
        ),
        "long_words": col("word_chars") > rules.max_mean_word_length * col("n_words"),
    }
    failed_rules = array(*(when(failed, name) for name, failed in failures.items()))
    base_failed = failures["too_short"] | failures["repeated_words"]
    return metrics_df.withColumns(
        {"base_failed": base_failed, "failed_rules": array_compact(failed_rules)}
    )


def fit_beta_prior(hosts_df: DataFrame) -> tuple[float, float]:
    """Estimate the mean and strength of a beta prior on failure rates by the method of moments.

    Binomial noise explains a known part of the variance between hosts' rates. The rest is due to
    the correlation of documents within a host, which is ``1 / (strength + 1)``.
    """
    size = col("documents").cast("double")
    failed = col("failures").cast("double")
    moments = (
        count("*"),
        F.sum(size),
        F.sum(failed),
        F.sum(failed**2 / size),
        F.sum(size**2),
    )
    n_hosts, n_docs, n_failures, weighted_squares, size_squares = hosts_df.agg(
        *moments
    ).first()
    min_strength, max_strength = PRIOR_STRENGTH_RANGE
    if n_hosts == 0:
        return 0.0, max_strength
    mean = n_failures / n_docs
    variance = mean * (1 - mean)
    excess = weighted_squares - n_docs * mean**2 - variance * (n_hosts - 1)
    max_excess = variance * (n_docs - size_squares / n_docs - (n_hosts - 1))
    if excess <= 0 or max_excess <= 0:
        return mean, max_strength
    return mean, min(max(max_excess / excess - 1, min_strength), max_strength)


def evaluate_hosts(checked_df: DataFrame, rules: RuleThresholds) -> DataFrame:
    """Return documents, failures, smoothed ``host_failure_rate`` and ``host_blocked`` per host."""
    failures = count_if(F.size("failed_rules") > 0).alias("failures")
    with_host_df = checked_df.filter(col("host").isNotNull())
    hosts_df = materialize(
        with_host_df.groupBy("host").agg(count("*").alias("documents"), failures)
    )
    mean, strength = fit_beta_prior(hosts_df)
    rate = (col("failures") + mean * strength) / (col("documents") + strength)
    return hosts_df.withColumns(
        {"host_failure_rate": rate, "host_blocked": rate > rules.max_host_failure_rate}
    )


def apply_host_rules(
    documents_df: DataFrame, host: Column, rules: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Return metrics, rule failures, host status and ``kept`` for each document (doc_id, text).

    A document is kept if it passes every rule and its host is not blocked. ``host`` can be any
    expression, such as a source column or the host part of a URL. Text is scanned once and never
    shuffled.

    A null text has no words, so it fails as too short. A document with a null host is subject only
    to document-level rules. Duplicate rows and rows with a null id are all counted and returned.
    Empty input returns no rows, and other columns are not read.
    """
    checked_df = with_rule_failures(
        materialize(compute_text_metrics(documents_df, host)), rules
    )
    host_status_df = evaluate_hosts(checked_df, rules).select(
        "host", "host_failure_rate", "host_blocked"
    )
    joined_df = join_many_to_one(checked_df, host_status_df, ["host"]).fillna(
        {"host_blocked": False}
    )
    return joined_df.withColumn(
        "kept", (F.size("failed_rules") == 0) & ~col("host_blocked")
    )
