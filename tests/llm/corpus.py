"""Builders for small test corpora. All words, addresses, numbers and chat turns are synthetic."""

from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()


def words(count: int, seed: int, max_syllables: int = 4) -> list[str]:
    rng = Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, max_syllables)))
        for _ in range(count)
    ]


def random_text(word_count: int, seed: int) -> str:
    return " ".join(words(word_count, seed))


def table(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its doc_id."""
    return table(spark, "doc_id long, text string", list(enumerate(texts))).coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses internally."""
    return df.withColumns({name: lit("clash") for name in (*names, "odd.name")})


def run_sql(input_dir: Path, sql: str) -> pa.Table:
    conn = duckdb.connect()
    for name in ("documents", "embeddings", "conversations"):
        conn.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{input_dir}/{name}.parquet')"
        )
    return conn.sql(sql).to_arrow_table()
