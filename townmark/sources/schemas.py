"""Explicit schemas for the input tables. Codes are strings to preserve leading zeros."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from townmark.model import PUBLISHED_COLUMNS


def _string_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


_LISTING_FIELDS = [
    StructField("listingid", LongType()),
    *_string_fields(
        "stateorprovince", "countyfipscode", "county", "postalcity", "propertytype"
    ),
    StructField("isdeleted", BooleanType()),
    StructField("oeyn", BooleanType()),
    *_string_fields("listingsourcebusinesspartner"),
    StructField("serviceareayn", BooleanType()),
    StructField("listprice", LongType()),
    StructField("listdate", DateType()),
    StructField("modifiedat", TimestampType()),
]

_FIELDS_BY_TABLE = {
    "listings": _LISTING_FIELDS,
    "listing_updates": [
        StructField("updateid", LongType()),
        *_LISTING_FIELDS,
        StructField("receivedat", TimestampType()),
    ],
    "place_lookup": _string_fields(
        *PUBLISHED_COLUMNS, "countycitycode", "crosscountyflag"
    ),
    "lookup_snapshots": [
        StructField("snapshotdate", DateType()),
        *_string_fields(*PUBLISHED_COLUMNS),
    ],
    "research_places": _string_fields(
        "cityname",
        "county",
        "stateabbr",
        "countyfipscode",
        "citycode",
        "countycitycode",
        "citydisplayname",
        "crosscountyflag",
        "notes",
    ),
    "dot_places": _string_fields(
        "stateabbr", "countyfipscode", "county", "cityname", "citycode"
    ),
    "census_subdivisions": _string_fields(
        "stateabbr", "countyfipscode", "municipalityname", "sourcevintage"
    ),
    "name_rulings": [
        *_string_fields("stateabbr", "citynamenorm", "ruling", "targetname"),
        StructField("decidedon", DateType()),
    ],
    "manual_fixes": [
        StructField("fixid", LongType()),
        *_string_fields("kind", "stateabbr", "countyfipscode", "citynamenorm"),
        *_string_fields("oldcode", "newcode", "citydisplayname"),
    ],
    "dropdown_picks": [
        StructField("pickid", LongType()),
        StructField("pickedat", TimestampType()),
        *_string_fields("typedtext", "stateabbr", "citycode"),
    ],
    "counties": _string_fields("countyfipscode", "stateabbr", "county"),
    "county_adjacency": _string_fields("countyfipscode", "neighborfipscode"),
}

SCHEMAS = {table: StructType(fields) for table, fields in _FIELDS_BY_TABLE.items()}
