"""Code provenance: trace each place's code to a source file or a steward's decision."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from townmark.functions import codes
from townmark.model import NAME, PLACE_KEY
from townmark.operators.corrections import filter_by_kind
from townmark.operators.edits import coded


def trace_code_sources(
    lookup: DataFrame,
    authority: DataFrame,
    delivery: DataFrame,
    fixes: DataFrame,
    rulings: DataFrame,
) -> DataFrame:
    """Return each place in the lookup with the highest-priority ``source`` of its code, or 'none'.

    Only evidence from the place's own state counts. The lookup's notes are not used as evidence.
    """
    source_codes = authority.select(*PLACE_KEY).union(delivery.select(*PLACE_KEY))
    approved_names = rulings.filter(col("ruling") == "mint").select(*NAME).distinct()
    minted = (
        lookup.filter(codes.is_minted("citycode")).select(*NAME, "citycode").distinct()
    )
    sources_by_priority = {
        "dot": authority,
        "research": delivery,
        "township": source_codes.withColumn(
            "citycode", codes.township_code("citycode")
        ),
        "homonym": filter_by_kind(fixes, "homonym").withColumnRenamed(
            "newcode", "citycode"
        ),
        "mint": minted.join(approved_names, NAME, "left_semi"),
        "none": lookup,
    }
    ranked_sources = (
        coded(df).select(*PLACE_KEY, lit(rank).alias("rank"))
        for rank, df in enumerate(sources_by_priority.values())
    )
    return (
        reduce(DataFrame.union, ranked_sources)
        .groupBy(*PLACE_KEY)
        .agg(F.min("rank").alias("strongest"), F.max("rank").alias("weakest"))
        .filter(col("weakest") == list(sources_by_priority).index("none"))
        .select(
            *PLACE_KEY, lit(list(sources_by_priority))[col("strongest")].alias("source")
        )
    )
