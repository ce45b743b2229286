"""Data checks: membership filters between tables and column-name hygiene."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.functions.names import clean_label, needs_rename, snake_case
from carbonlens.operators.broadcast import bounded
from carbonlens.sources.tables import Archive, columns_of


def _norm(c: str):
    return F.lower(clean_label(F.col(c)))


def keep_named(first: DataFrame, first_col: str, second: DataFrame, second_col: str) -> DataFrame:
    """Rows of `first` whose name (trimmed, lower-cased) occurs in `second`'s name column.

    Rows stay unchanged and repeated rows stay repeated; nulls match nothing.
    The distinct second-side names are broadcast while their count is small.
    """
    names = second.select(_norm(second_col).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return first.withColumn("_k", _norm(first_col)).join(bounded(names), "_k", "left_semi").drop("_k")


def name_filter(
    spark: SparkSession,
    data_dir: str,
    first: str = "emissions",
    first_col: str = "target_name",
    second: str = "cities",
    second_col: str = "nameascii",
) -> DataFrame:
    """Emission rows whose city name occurs in the gazetteer, ignoring case and surrounding spaces."""
    a = Archive(spark, data_dir)
    return keep_named(a.table(first), first_col, a.table(second), second_col)


CHECKED_TABLES = ["emissions", "gdp", "sites", "cities"]


def column_name_check(spark: SparkSession, data_dir: str, tables: list[str] | None = None) -> DataFrame:
    """Each column of each table (1-based position) with its snake_case name and a flag for awkward names."""
    rows = []
    for t in tables or CHECKED_TABLES:
        for i, c in enumerate(columns_of(spark, data_dir, t), start=1):
            rows.append((t, i, c, snake_case(c), needs_rename(c)))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, new_name string, flagged boolean"
    )


# SQL stating the expected result (DuckDB dialect): emission rows whose trimmed, lower-cased name is a gazetteer name.
NAMED_EMISSIONS_SQL = r"""
SELECT e.* FROM emissions e
WHERE lower(regexp_replace(e.target_name, '^[ \t\r\n\x0B\f]+|[ \t\r\n\x0B\f]+$', '', 'g')) IN (
    SELECT lower(regexp_replace(nameascii, '^[ \t\r\n\x0B\f]+|[ \t\r\n\x0B\f]+$', '', 'g')) FROM cities WHERE nameascii IS NOT NULL)
"""


def rename_columns(df: DataFrame) -> DataFrame:
    """Rename every column to snake_case (see snake_case), e.g. 'GDP [billion USD]' -> 'gdp_billion_usd'."""
    return df.withColumnsRenamed({c: snake_case(c) for c in df.columns if snake_case(c) != c})
