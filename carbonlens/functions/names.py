"""Cleaning and splitting of target labels, sequence names and column headers."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters stripped from both ends of a label: space, tab, carriage return, newline,
# vertical tab and form feed.
_EDGE_SPACE = r"^[ \t\r\n\x0B\f]+|[ \t\r\n\x0B\f]+$"


def clean_label(label: Column) -> Column:
    """Remove surrounding white space; inner characters and case are kept, null stays null."""
    return F.regexp_replace(label, _EDGE_SPACE, "")


def strip_prefix_all(text: Column, token: str) -> Column:
    """Remove every occurrence of a literal token (no pattern characters)."""
    return F.replace(text, F.lit(token), F.lit(""))


def parse_target_names(names: DataFrame, countries: DataFrame, name_col: str = "target_name") -> DataFrame:
    """Split target labels into (city, country) using a country-name list.

    Every 'fossil_' is removed, the rest is split on '_'. The country is the
    longest suffix of 3, 2 or 1 tokens whose space-joined text equals a listed
    country name ignoring case, else the last token; the city is what precedes
    it. The work runs once per distinct label, joined to the (small, fixed)
    country list by exact lower-cased text, so no per-row Python is involved.
    """
    distinct = names.select(F.col(name_col).alias("_label")).where(F.col("_label").isNotNull()).distinct()
    tokens = distinct.withColumn("_tok", F.split(strip_prefix_all(F.col("_label"), "fossil_"), "_"))
    tokens = tokens.withColumn("_n", F.size("_tok"))
    # One candidate row per suffix length 1..3 that fits into the token list.
    cand = tokens.withColumn("_k", F.explode(F.array(F.lit(1), F.lit(2), F.lit(3)))).where(
        F.col("_k") <= F.col("_n")
    )
    cand = cand.withColumn(
        "_suffix",
        F.lower(F.array_join(F.slice("_tok", F.col("_n") - F.col("_k") + 1, F.col("_k")), " ")),
    )
    listed = countries.select(F.lower(F.col("name")).alias("_suffix")).where(F.col("_suffix").isNotNull()).distinct()
    matched = (
        cand.join(F.broadcast(listed), "_suffix", "left_semi")
        .groupBy("_label")
        .agg(F.max("_k").alias("_best"))
    )
    out = tokens.join(matched, "_label", "left").withColumn("_k", F.coalesce(F.col("_best"), F.lit(1)))
    # A label without tokens after prefix removal still yields one empty token.
    country = F.array_join(F.slice("_tok", F.greatest(F.col("_n") - F.col("_k") + 1, F.lit(1)), F.col("_k")), " ")
    city = F.when(
        F.col("_n") > F.col("_k"), F.array_join(F.slice("_tok", F.lit(1), F.col("_n") - F.col("_k")), " ")
    ).otherwise(F.lit(""))
    return out.select(F.col("_label").alias(name_col), city.alias("city"), country.alias("country"))


def parse_sequence_name(name: Column) -> tuple[Column, Column]:
    """(city, country) of a fluorescence sequence name by token position.

    With n tokens split on '_': city is tokens 2..n-1 joined by spaces when
    n > 2, else ''; country is the last token when n > 1, else ''.
    """
    tok = F.split(name, "_")
    n = F.size(tok)
    city = F.when(n > 2, F.array_join(F.slice(tok, 2, F.greatest(n - 2, F.lit(1))), " ")).otherwise(F.lit(""))
    country = F.when(n > 1, F.element_at(tok, -1)).otherwise(F.lit(""))
    return city, country


def snake_case(name: str) -> str:
    """Header to snake_case: lower-case, runs of other characters to one '_', trimmed;
    a leading digit gets the prefix 'y' (so a year column '2024' becomes 'y2024')."""
    out = re.sub(r"[\W_]+", "_", name.lower()).strip("_")
    if out[:1].isdigit():
        out = "y" + out
    return out


def needs_rename(name: str) -> bool:
    """A header still holding a space or '[' is awkward to use as a column name."""
    return " " in name or "[" in name
