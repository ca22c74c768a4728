"""Rating coercion and rating-derived features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ELO_SCALE = 400.0


def coerce_rating(value: Column) -> Column:
    """A JSON rating (a variant) as a whole number, or null.

    Numbers are truncated toward zero, ``true``/``false`` give 1/0, strings of
    an optional sign and digits (outer blanks ignored) are parsed; anything
    else - fractional strings, arrays, objects, JSON null - is null.
    """
    return F.try_variant_get(value, "$", "bigint")


def json_value_type(value: Column) -> Column:
    """Coarse JSON type of a variant: integer, number, string, boolean,
    null or other.  Null when the value is absent."""
    return json_type_name(value, F.schema_of_variant(value))


def json_type_name(value: Column, t: Column) -> Column:
    """``json_value_type`` from an already computed ``schema_of_variant``.

    JSON integers parse as integers; a decimal without fraction digits was
    written as a float, like ``2245.0``."""
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(t.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.lit("integer"))
            .when(t.isin("FLOAT", "DOUBLE") | t.startswith("DECIMAL"), F.lit("number"))
            .when(t == "STRING", F.lit("string"))
            .when(t == "BOOLEAN", F.lit("boolean"))
            .when(t == "VOID", F.lit("null"))
            .otherwise(F.lit("other")))


def json_number_text(value: Column, t: Column) -> Column:
    """The JSON text of a variant; whole floats keep their ``.0``, which a
    variant's own text drops."""
    whole = t.rlike(r"^DECIMAL\(\d+,0\)$")
    return F.when(whole, F.concat(F.to_json(value), F.lit(".0"))).otherwise(F.to_json(value))


def elo_expectation(white_rating: Column, black_rating: Column,
                    scale: float = ELO_SCALE) -> Column:
    """White's expected score 1 / (1 + 10^(-(W - B) / scale)); null if a
    rating is missing."""
    diff = (white_rating - black_rating).cast("double")
    return F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), -diff / F.lit(scale)))


def rating_columns(white_rating: Column, black_rating: Column) -> list[Column]:
    """Both ratings, their difference, absolute difference and mean."""
    diff = white_rating - black_rating
    return [
        white_rating.cast("bigint").alias("white_rating"),
        black_rating.cast("bigint").alias("black_rating"),
        diff.cast("bigint").alias("rating_diff"),
        F.abs(diff).cast("bigint").alias("abs_rating_diff"),
        ((white_rating + black_rating).cast("double") / F.lit(2.0)).alias("mean_rating"),
    ]
