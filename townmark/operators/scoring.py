"""Two small models that help data stewards prioritize their review queue. Neither assigns codes.

Both are count tables: they are trained in one aggregation, are human-readable, and produce the
same scores regardless of partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    create_map,
    element_at,
    exp,
    explode,
    isnotnull,
    least,
    lit,
    log,
    log2,
    map_concat,
    regexp_extract_all,
    rlike,
    sha2,
    size,
    substring,
    try_divide,
    unhex,
    when,
)

from townmark.functions import names
from townmark.model import NAME
from townmark.operators import similarity
from townmark.operators.joins import flag_matches, join_many_to_one
from townmark.operators.ordering import with_running_total
from townmark.sources.scratch import checkpoint

# Padding markers for a name. A two-character context is followed by a letter, a space or END.
START, END = "^", "$"
ALPHABET_SIZE = 28

# Each feature value's approval rate is smoothed toward the overall rate with this many
# pseudo-observations, so rare values have little influence.
PRIOR_PSEUDOCOUNT = 3


def _explode_trigrams(name_col: str) -> Column:
    """Explode the padded name into one row per character trigram."""
    padded = concat(lit(START * 2), name_col, lit(END))
    return explode(regexp_extract_all(padded, lit("(?=(...))"), 1)).alias("triple")


def count_trigrams(authority: DataFrame) -> DataFrame:
    """Count each trigram in the distinct official names. The alphabet allows about 22,000."""
    official_names = authority.select(
        names.normalize("cityname").alias("name")
    ).distinct()
    return official_names.select(_explode_trigrams("name")).groupBy("triple").count()


def compute_junk_scores(gaps: DataFrame, trigram_counts: DataFrame) -> DataFrame:
    """Score each name in ``gaps`` by its mean trigram surprisal under the ``count_trigrams`` model.

    The alphabet bounds the size of the count tables, so they are broadcast, which avoids skew from
    common trigrams.
    """
    context = substring("triple", 1, 2).alias("context")
    context_counts = trigram_counts.groupBy(context).agg(
        F.sum("count").alias("context_count")
    )
    surprisal = -log((col("count") + 1) / (col("context_count") + ALPHABET_SIZE))
    # A name can be pages of pasted text, so key its trigram rows by a hash instead of the full name.
    unmatched_names = checkpoint(
        gaps.groupBy("citynamenorm")
        .agg(F.sum("listings").alias("listings"))
        .withColumn("digest", unhex(sha2("citynamenorm", 256)))
    )
    scores = (
        unmatched_names.select("digest", _explode_trigrams("citynamenorm"))
        .select("*", context)
        .join(broadcast(trigram_counts), "triple", "left")
        .join(broadcast(context_counts), "context", "left")
        .fillna(0)
        .groupBy("digest")
        .agg(avg(surprisal).alias("junk_score"))
    )
    return unmatched_names.join(scores, "digest").drop("digest")


def summarize_rulings_by_name(rulings: DataFrame) -> DataFrame:
    """Return each name's ``first_ruled`` date and whether any ruling ``approved`` minting."""
    return rulings.groupBy(*NAME).agg(
        bool_or(col("ruling") == "mint").alias("approved"),
        F.min("decidedon").alias("first_ruled"),
    )


def _log2_bucket(count_col: str) -> Column:
    """Bucket a count on a log2 scale: null or 0 -> 0, 1 -> 1, 2-3 -> 2, 4-7 -> 3, 8+ -> 4."""
    return least(ceil(log2(coalesce(count_col, lit(0)) + 1)), lit(4))


def extract_name_features(
    distinct_names: DataFrame, combos: DataFrame, authority: DataFrame
) -> DataFrame:
    """Add ``features`` to each name: a string map of the signals a data steward would review."""
    usage = combos.groupBy(*NAME).agg(
        F.sum("listings").alias("listings"), count("*").alias("counties")
    )
    official_names = authority.select(
        "stateabbr", names.normalize("cityname").alias("citynamenorm")
    )
    county_names = authority.select(
        "stateabbr", names.normalize("county").alias("citynamenorm")
    )
    known_names = official_names.withColumnRenamed(
        "citynamenorm", "targetname"
    ).distinct()
    enriched = distinct_names.join(usage, NAME, "left").join(
        similarity.find_single_edit_matches(distinct_names, known_names, ["stateabbr"]),
        NAME,
        "left",
    )
    enriched = flag_matches(enriched, official_names, NAME, "in_state")
    enriched = flag_matches(enriched, county_names, NAME, "is_county")
    enriched = flag_matches(enriched, official_names, ["citynamenorm"], "anywhere")
    # County names and misspellings are rarely also towns elsewhere, so use one categorical feature.
    match_type = (
        when(col("in_state"), "official name")
        .when(col("is_county"), "county")
        .when(col("anywhere"), "official in another state")
        .when(isnotnull("nearest_name"), "one edit from an official name")
        .otherwise("none")
    )
    words = names.words("citynamenorm")
    features = {
        "listings": _log2_bucket("listings"),
        "counties": _log2_bucket("counties"),
        "resemblance": match_type,
        "last_word": when(size(words) > 1, element_at(words, -1)).otherwise(""),
        "has_initial": rlike("citynamenorm", lit(r"\b[A-Z]\b")),
    }
    entries = [(lit(name), value.cast("string")) for name, value in features.items()]
    feature_map = create_map(*(part for entry in entries for part in entry))
    return enriched.select(*distinct_names.columns, feature_map.alias("features"))


def _explode_features(features_df: DataFrame) -> DataFrame:
    """Explode to one row per name and feature, adding an intercept feature for the prior odds."""
    features = map_concat("features", create_map(lit("overall"), lit("")))
    return features_df.select("*", explode(features).alias("feature", "value")).drop(
        "features"
    )


def _log_odds(rate: Column) -> Column:
    return log(rate / (1 - rate))


def train_approval_model(training_df: DataFrame) -> DataFrame:
    """Train a Naive Bayes model: each feature value adds a ``weight`` to the log odds of approval.

    Weights are stored as decimals so that their sum does not depend on summation order.
    """
    num_ruled, num_approved = training_df.agg(count("*"), count_if("approved")).first()
    prior = lit((num_approved + 1) / (num_ruled + 2))
    rate = (col("approved") + PRIOR_PSEUDOCOUNT * prior) / (
        col("ruled") + PRIOR_PSEUDOCOUNT
    )
    weight = when(col("feature") == "overall", _log_odds(prior)).otherwise(
        _log_odds(rate) - _log_odds(prior)
    )
    return (
        _explode_features(training_df)
        .groupBy("feature", "value")
        .agg(count("*").alias("ruled"), count_if("approved").alias("approved"))
        .withColumn("weight", weight.cast("decimal(12, 8)"))
    )


def predict_approval(features_df: DataFrame, model: DataFrame) -> DataFrame:
    """Replace ``features`` with a ``score`` from 0 to 1, ignoring values not seen in training."""
    weights = model.select("feature", "value", "weight")
    log_odds = coalesce(F.sum("weight").cast("double"), lit(0.0))
    return (
        join_many_to_one(_explode_features(features_df), weights, ["feature", "value"])
        .groupBy(*features_df.drop("features").columns)
        .agg((1 / (1 + exp(-log_odds))).alias("score"))
    )


def evaluate_scores(predictions: DataFrame) -> DataFrame:
    """Evaluate predicted scores against the rulings.

    ``auc`` is the probability that an approved name scores higher than an unapproved one, with
    ties counting as half. ``brier`` is the mean squared error.
    """
    score_counts = predictions.groupBy("score").agg(
        count_if("approved").alias("yes"), count_if(~col("approved")).alias("no")
    )
    positives = col("yes")
    negatives = col("no")
    score = col("score")
    u_statistic = F.sum(positives * (col("no_up_to") - negatives / 2))
    squared_error = F.sum(positives * (1 - score) ** 2 + negatives * score**2)
    return with_running_total(score_counts, "no_up_to", negatives, ["score"]).agg(
        F.sum(positives).alias("approved_names"),
        F.sum(negatives).alias("other_names"),
        try_divide(try_divide(u_statistic, F.sum(positives)), F.sum(negatives)).alias(
            "auc"
        ),
        try_divide(squared_error, F.sum(positives + negatives)).alias("brier"),
    )
