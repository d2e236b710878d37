"""Builders for small test input tables. All names, codes and prices in the tests are synthetic."""

from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from townmark.sources.schemas import SCHEMAS

START = datetime(2026, 7, 1, tzinfo=timezone.utc)


def timestamp_at_hour(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def fips(county: int) -> str:
    return f"{county:05d}"


def _place_key(name: str | None, county: int | None, state: str) -> dict:
    fips_code = None if county is None else fips(county)
    return {"stateabbr": state, "countyfipscode": fips_code, "citynamenorm": name}


def row(
    name: str, code: str | None = None, county: int = 1, state: str = "AA", **overrides
) -> dict:
    """Build a row for the lookup table, a snapshot, the research file or the DOT file."""
    city_fields = {"cityname": name, "county": f"SHIRE {county}", "citycode": code}
    return _place_key(name, county, state) | city_fields | overrides


def listing(
    listing_id: int, city: str | None, county: int = 1, state: str = "AA", **overrides
) -> dict:
    """Build a listing row that is in scope by default."""
    return {
        "listingid": listing_id,
        "stateorprovince": state,
        "countyfipscode": fips(county),
        "postalcity": city,
        "propertytype": "Residential",
        "listingsourcebusinesspartner": "MAIN",
        "serviceareayn": True,
        "listdate": date(2026, 1, 15),
        "modifiedat": START,
    } | overrides


def update(update_id: int, listing_id: int, city: str, at: float, **overrides) -> dict:
    """Build a listing update, modified and received ``at`` hours after ``START``."""
    update_fields = {
        "updateid": update_id,
        "modifiedat": timestamp_at_hour(at),
        "receivedat": timestamp_at_hour(at),
    }
    return listing(listing_id, city, **(update_fields | overrides))


def municipality(name: str, county: int = 1, **overrides) -> dict:
    return (
        _place_key(None, county, "AA")
        | {"municipalityname": name, "sourcevintage": "2024"}
        | overrides
    )


def ruling(
    name: str, decision: str, target: str | None = None, state: str = "AA", **overrides
) -> dict:
    return (
        _place_key(name, None, state)
        | {"ruling": decision, "targetname": target}
        | overrides
    )


def fix(
    fix_id: int, kind: str, name: str | None, county: int | None = 1, **overrides
) -> dict:
    return _place_key(name, county, "AA") | {"fixid": fix_id, "kind": kind} | overrides


def adjacency_row(county: int, neighbor: int) -> dict:
    return {"countyfipscode": fips(county), "neighborfipscode": fips(neighbor)}


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the declared schema. Missing fields are null; extras are ignored."""
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))


def create_dataframe(spark: SparkSession, table_name: str, *rows: dict) -> DataFrame:
    return spark.createDataFrame(
        to_arrow_table(table_name, list(rows)), SCHEMAS[table_name]
    )


def write_inputs(input_dir: Path, **tables: list[dict]) -> str:
    """Write the given tables as Parquet, and create empty tables for any that don't exist yet."""
    input_dir.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        path = input_dir / f"{table_name}.parquet"
        if table_name in tables or not path.exists():
            pq.write_table(to_arrow_table(table_name, tables.get(table_name, [])), path)
    return str(input_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples (nulls last), or as scalars if one column is given."""
    records = [
        tuple(record) for record in (df.select(*columns) if columns else df).collect()
    ]
    records.sort(key=lambda record: [(value is None, value) for value in record])
    return [record[0] for record in records] if len(columns) == 1 else records
