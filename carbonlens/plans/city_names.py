"""Finding gazetteer cities whose names are a few letters away from those of a study.

Two names at most `d` edits apart turn into the same text when at most `d` letters
are taken out of each. Every name is listed under all texts that this can give, so names
meet in an equi-join, and only those that meet are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.sources.tables import Archive

GREATEST_DISTANCE = 2


def plain_name(name: Column) -> Column:
    """A name as it is compared: lower case, without white space around it."""
    return F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))


def shortened(name: Column, letters: int) -> Column:
    """All distinct texts that taking out up to `letters` characters can give, the name itself included."""
    found = F.array(name)
    for _ in range(letters):
        without = lambda text: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))
        )
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, without))))
    return found


def similar_names(left: DataFrame, right: DataFrame, most: int = GREATEST_DISTANCE) -> DataFrame:
    """All pairs of rows of `left` and `right`, each with a column `name`, whose names are at most `most` edits apart.

    Returns the columns left, right (the rows as structs) and distance.
    """
    side = lambda df, column: df.where("name is not null").select(F.struct("*").alias(column), F.explode(shortened(F.col("name"), most)).alias("part"))
    met = side(left, "left").join(side(right, "right"), "part").select("left", "right").distinct()
    return met.withColumn("distance", F.levenshtein("left.name", "right.name")).where(F.col("distance") <= most)


def match_city_names(spark: SparkSession, data_dir: str, most: int = GREATEST_DISTANCE) -> DataFrame:
    """Gazetteer cities whose names are within `most` edits of a study city's name, with the distance."""
    a = Archive(spark, data_dir)
    study = a.emissions.select("target_name", "country", plain_name(F.col("target_name")).alias("name"))
    cities = a.cities.select("city_id", "nameascii", "adm0name", plain_name(F.col("nameascii")).alias("name"))
    same = F.coalesce(F.col("left.country") == F.col("right.adm0name"), F.lit(False)).alias("same_country")
    return similar_names(study, cities, most).select("left.target_name", "right.city_id", "right.nameascii", "distance", same)
