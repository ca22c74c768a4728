"""Catalog of stored API documents.

Every ``api_docs`` row is parsed once, on the map side, and reduced to the few
fields the traversal needs (round links, group links, the games with their
used fields, fair-play removals).  The PGN text and player lists never leave
the scan task, so the shuffle that collapses repeated copies of a URL moves a
small fraction of the stored bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.functions.ratings import coerce_rating, json_number_text, json_type_name
from rookery.functions.urls import DEFAULT_API_BASE, document_kind

# Why a stored document cannot be used.
HTTP_ERROR, CORRUPT, JSON_NULL, OK = "http_error", "corrupt", "json_null", "ok"


def _game(game: Column, texts: tuple[str, ...] = ()) -> Column:
    """The used fields of one game object of a group document, and its fields ``texts``.

    Scalar fields are read as text; the sides and the end time stay small
    variants and are typed after the games are exploded (see
    ``typed_game_columns``), outside this per-element lambda.
    """
    return F.struct(
        F.try_variant_get(game, "$.url", "string").alias("url"),
        F.try_variant_get(game, "$.uuid", "string").alias("uuid"),
        F.try_variant_get(game, "$.rules", "string").alias("rules"),
        F.try_variant_get(game, "$.time_class", "string").alias("time_class"),
        F.try_variant_get(game, "$.time_control", "string").alias("time_control"),
        F.try_variant_get(game, "$.rated", "boolean").alias("rated"),
        F.try_variant_get(game, "$.eco", "string").alias("eco"),
        *[F.try_variant_get(game, f"$.{name}", "string").alias(name) for name in texts],
        F.variant_get(game, "$.end_time", "variant").alias("end_time"),
        F.variant_get(game, "$.white", "variant").alias("white"),
        F.variant_get(game, "$.black", "variant").alias("black"),
    )


def typed_game_columns(game: DataFrame, prefix: str = "game") -> DataFrame:
    """Type the variant parts of exploded games: sides (presence, username,
    coerced rating with its JSON type and text, result) and the end time.

    Works in flat projections so each JSON type is computed once per value.
    """
    g = prefix
    step = game.select(
        "*",
        *[F.variant_get(F.col(f"{g}.{s}"), "$.rating", "variant").alias(f"_{s}_rv")
          for s in ("white", "black")],
        F.schema_of_variant(F.col(f"{g}.end_time")).alias("_et_t"),
    )
    step = step.select(
        "*",
        *[F.schema_of_variant(F.col(f"_{s}_rv")).alias(f"_{s}_rt") for s in ("white", "black")],
    )
    out = []
    for s in ("white", "black"):
        node = F.col(f"{g}.{s}")
        rv, rt = F.col(f"_{s}_rv"), F.col(f"_{s}_rt")
        out += [
            (node.isNotNull() & ~F.is_variant_null(node)).alias(f"{s}_present"),
            F.try_variant_get(node, "$.username", "string").alias(f"{s}_username"),
            coerce_rating(rv).alias(f"{s}_rating"),
            F.try_variant_get(node, "$.result", "string").alias(f"{s}_result"),
            json_type_name(rv, rt).alias(f"{s}_rating_type"),
            json_number_text(rv, rt).alias(f"{s}_rating_json"),
        ]
    et = F.col(f"{g}.end_time")
    is_number = json_type_name(et, F.col("_et_t")).isin("integer", "number")
    out.append(F.when(is_number, F.timestamp_seconds(F.try_variant_get(et, "$", "double")))
               .alias("end_time"))
    return step.select("*", *out).drop("_white_rv", "_black_rv", "_et_t", "_white_rt",
                                       "_black_rt")


def payload_reason(http_status: Column, body: Column, parsed: Column) -> Column:
    return (F.when((http_status != 200) | body.isNull(), F.lit(HTTP_ERROR))
            .when(parsed.isNull(), F.lit(CORRUPT))
            .when(F.is_variant_null(parsed), F.lit(JSON_NULL))
            .otherwise(F.lit(OK)))


def document_catalog(api_docs: DataFrame, api_base: str = DEFAULT_API_BASE,
                     texts: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct URL: kind, usability, copies and parsed links.

    Columns: url, kind, reason, usable, copies, rounds (array<string>),
    groups (array<string>), games (array<struct>), removals (array<string>).
    Games also have the text fields ``texts``.
    Repeated rows of one URL are identical copies, so any copy stands for all.
    """
    # A repeated key is valid JSON; its last value counts.
    api_docs.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = F.try_parse_json(F.col("body"))
    doc = api_docs.select(
        "url",
        F.col("http_status"),
        F.col("body"),
    ).withColumn("v", F.when((F.col("http_status") == 200), parsed))
    doc = doc.select(
        "url",
        payload_reason(F.col("http_status"), F.col("body"), F.col("v")).alias("reason"),
        F.try_variant_get("v", "$.rounds", "array<string>").alias("rounds"),
        F.try_variant_get("v", "$.groups", "array<string>").alias("groups"),
        F.transform(F.try_variant_get("v", "$.games", "array<variant>"),
                    lambda game: _game(game, texts))
        .alias("games"),
        F.try_variant_get("v", "$.fair_play_removals", "array<string>").alias("removals"),
    )
    catalog = doc.groupBy("url").agg(
        F.count(F.lit(1)).alias("copies"),
        F.any_value("reason").alias("reason"),
        F.any_value("rounds").alias("rounds"),
        F.any_value("groups").alias("groups"),
        F.any_value("games").alias("games"),
        F.any_value("removals").alias("removals"),
    )
    return catalog.select(
        "url",
        document_kind(F.col("url"), api_base).alias("kind"),
        "reason",
        (F.col("reason") == OK).alias("usable"),
        "copies", "rounds", "groups", "games", "removals",
    )


def payload_status(api_docs: DataFrame, api_base: str = DEFAULT_API_BASE) -> DataFrame:
    """Usability of every stored URL: url, kind, reason, usable, copies."""
    return document_catalog(api_docs, api_base).select(
        "url", "kind", "reason", "usable", "copies")


def quarantine(api_docs: DataFrame, api_base: str = DEFAULT_API_BASE) -> DataFrame:
    """The stored rows of unusable documents, with kind and reason, for a
    quarantine table."""
    status = payload_status(api_docs, api_base).filter(~F.col("usable"))
    return api_docs.join(status.select("url", "kind", "reason"), "url")
