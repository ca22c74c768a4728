"""Shared, lazily built plans for the named jobs of one tables folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.operators.splits import (SplitSet, complete_cases, default_splits,
                                      temporal_name, temporal_test_events)
from rookery.plans.dataset import OutcomeDataset, build_outcome_dataset
from rookery.plans.ingest import Ingest, ingest
from rookery.operators.sizing import spread_if_underpartitioned
from rookery.session import checkpoint_root, work_path
from rookery.sources.documents import document_catalog
from rookery.sources.tables import RawTables, load_tables


class Workspace:
    """Plans over one folder of raw tables, built on first use.

    ``modeling`` (complete cases) is checkpointed to the shared folder so that
    iterative fits do not replay ingest, and persisted for the fits.  Games carry
    the further text fields ``texts``, or only the ``parts`` computed from them.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, texts: tuple[str, ...] = (),
                 parts: dict[str, Column] | None = None):
        self.parts = parts
        self.texts = texts
        self.spark = spark
        self.tables_dir = tables_dir

    @cached_property
    def tables(self) -> RawTables:
        return load_tables(self.spark, self.tables_dir)

    def _materialize(self, df: DataFrame, name: str) -> DataFrame:
        path = work_path(self.spark, name)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def catalog(self) -> DataFrame:
        """The parsed document catalog, written once to the shared folder so
        that every action of a job reads it instead of parsing again."""
        return self._materialize(
            document_catalog(spread_if_underpartitioned(self.tables.api_docs), texts=self.texts), "catalog")

    @cached_property
    def ingest(self) -> Ingest:
        found = ingest(self.tables, catalog=self.catalog, texts=self.texts)
        return found.with_parts(**self.parts) if self.parts else found

    @cached_property
    def games(self) -> DataFrame:
        """Deduplicated games (wide schema), written once per job."""
        return self._materialize(self.ingest.games, "games")

    @cached_property
    def dataset(self) -> OutcomeDataset:
        return build_outcome_dataset(self.games, self.ingest.accounts)

    @cached_property
    def modeling(self) -> DataFrame:
        checkpoint_root(self.spark)
        cc = complete_cases(self.dataset.rows, self.dataset.features)
        return cc.checkpoint(eager=True).persist()

    @cached_property
    def splits(self) -> SplitSet:
        rows = self.dataset.rows
        cc = self.modeling
        return default_splits_from(rows, cc, self.dataset.features)

    @cached_property
    def temporal(self) -> tuple[str, DataFrame]:
        """(split name, rows with part) of the default temporal holdout."""
        test = temporal_test_events(self.modeling)
        name = temporal_name(test)
        rows = self.modeling.select("*", F.lit(name).alias("split"),
                                    F.when(F.col("event").isin(*test), F.lit("test"))
                                    .otherwise(F.lit("train")).alias("part"))
        return name, rows


def default_splits_from(dataset: DataFrame, cc: DataFrame, features: list[str]) -> SplitSet:
    """``default_splits`` over already-cleaned rows ``cc`` of ``dataset``."""
    return default_splits(dataset, features, cleaned=cc)
