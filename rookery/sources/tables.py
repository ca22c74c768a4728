"""Readers for the raw input tables, each with a declared schema.

Declaring the schema keeps the scans independent of whatever a file happens to
contain and lets Parquet prune nested columns (the PGN text of a feed game is
never read unless asked for).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MEET_REGISTRY_SCHEMA = (
    "event_pos BIGINT, label STRING, slug STRING, starts_at TIMESTAMP, "
    "event_format STRING, source STRING, n_rounds INT")

API_DOCS_SCHEMA = "url STRING, body STRING, http_status INT, fetched_at TIMESTAMP"

_SIDE = "STRUCT<username: STRING, rating: BIGINT, result: STRING>"
FEED_GAME_TYPE = (
    "STRUCT<url: STRING, uuid: STRING, rules: STRING, time_class: STRING, "
    "time_control: STRING, rated: BOOLEAN, end_time: TIMESTAMP, eco: STRING, "
    f"pgn: STRING, white: {_SIDE}, black: {_SIDE}>")
GAME_FEED_SCHEMA = (
    "feed_id BIGINT, event STRING, round_number INT, group_number INT, "
    f"board INT, ingested_at TIMESTAMP, game {FEED_GAME_TYPE}")

FAIR_PLAY_NOTICES_SCHEMA = (
    "notice_id BIGINT, username STRING, event STRING, noticed_at TIMESTAMP")

SCHEMAS = {
    "meet_registry": MEET_REGISTRY_SCHEMA,
    "api_docs": API_DOCS_SCHEMA,
    "game_feed": GAME_FEED_SCHEMA,
    "fair_play_notices": FAIR_PLAY_NOTICES_SCHEMA,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{tables_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RawTables:
    """The four raw inputs of the service."""

    registry: DataFrame
    api_docs: DataFrame
    game_feed: DataFrame
    notices: DataFrame


def load_tables(spark: SparkSession, tables_dir: str) -> RawTables:
    """Lazily open the raw tables of one folder."""
    return RawTables(
        registry=read_table(spark, tables_dir, "meet_registry"),
        api_docs=read_table(spark, tables_dir, "api_docs"),
        game_feed=read_table(spark, tables_dir, "game_feed"),
        notices=read_table(spark, tables_dir, "fair_play_notices"),
    )


def tables_version(spark: SparkSession, tables_dir: str, names: list[str]) -> tuple:
    """What identifies the present content of the named tables: their files with
    size and time of change."""
    meta = F.col("_metadata")
    found = []
    for name in names:
        files = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet").select(
            meta["file_path"].alias("path"), meta["file_size"].alias("size"),
            meta["file_modification_time"].cast("double").alias("changed"))
        each = F.xxhash64("path", "size", "changed")
        found.append((name, *files.distinct().agg(F.count("*"), F.bit_xor(each)).first()))
    return (tables_dir.rstrip("/"), *found)
