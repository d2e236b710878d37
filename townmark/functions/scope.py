"""Filters for in-scope listings, shared by all jobs so that their counts reconcile."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, equal_null, isnotnull, lit, trim, when

# The property type to include and the source feeds to exclude.
PROPERTY_TYPE = "Residential"
EXCLUDED_PARTNERS = ("CAAR", "CVR", "WMB")


def _requirements() -> dict[str, Column]:
    """Return the scope predicates in audit order, keyed by failure reason. Null is a failure."""
    return {
        "property_type": col("propertytype") == PROPERTY_TYPE,
        "deleted": ~equal_null("isdeleted", lit(True)),
        "oeyn": ~equal_null("oeyn", lit(True)),
        "partner": ~col("listingsourcebusinesspartner").isin(*EXCLUDED_PARTNERS),
        "service_area": col("serviceareayn"),
        "no_city": trim("postalcity") != "",
        "no_county": isnotnull("countyfipscode"),
    }


def in_scope() -> Column:
    """Return true for an in-scope listing, otherwise false or null."""
    return reduce(operator.and_, _requirements().values())


def scope_outcome() -> Column:
    """Return the name of the first requirement that a listing fails, or 'in_scope'."""
    failures = [
        when(~equal_null(cond, lit(True)), reason)
        for reason, cond in _requirements().items()
    ]
    return coalesce(*failures, lit("in_scope"))
