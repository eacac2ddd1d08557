"""The scoring bundle, fitted preprocessing and classifier saved side by side,
and the registry of published bundles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, FloatType, StringType

from clinrisk.functions import CSV_NULL_TOKENS, nan_to_null, null_if_in
from clinrisk.modeling.models import score
from clinrisk.modeling.preprocessing import Preprocessing
from clinrisk.spec import TableSpec


@dataclass
class Bundle:
    preprocessing: Preprocessing
    model: Model

    def save(self, spark: SparkSession, path: str) -> None:
        self.preprocessing.save(spark, f"{path}/preprocessing")
        PipelineModel([self.model]).write().overwrite().save(f"{path}/model")

    @classmethod
    def load(cls, spark: SparkSession, spec: TableSpec, path: str) -> "Bundle":
        return cls(Preprocessing.load(spark, spec, f"{path}/preprocessing"),
                   PipelineModel.load(f"{path}/model").stages[0])

    def score_raw(self, raw: DataFrame, keep, null_tokens=CSV_NULL_TOKENS) -> DataFrame:
        """Score raw rows: null tokens and NaN become null, then the train
        fill values, codes, levels and bounds apply.  One row out per row in."""
        cols = []
        for f in raw.schema.fields:
            c = raw[f.name]
            if isinstance(f.dataType, StringType) and null_tokens:
                c = null_if_in(c, null_tokens)
            elif isinstance(f.dataType, (DoubleType, FloatType)):
                c = nan_to_null(c)
            cols.append(c.alias(f.name))
        prepared = self.preprocessing.prepare(raw.select(*cols), keep)
        return score(self.model, prepared, keep)


class Registry:
    """Published bundles, of which the newest is the current one.

    Each is saved in a folder of its own and counts once its line in the
    ``published`` table is written, so readers never see half a bundle.
    """

    LINE = "version bigint, path string"

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def publish(self, bundle: Bundle, version: int) -> None:
        path = f"{self.root}/bundles/{version}"
        bundle.save(self.spark, path)
        self.spark.createDataFrame([(version, path)], self.LINE).coalesce(1).write.mode("append").json(f"{self.root}/published")

    def current(self, spec: TableSpec) -> tuple[int, Bundle]:
        """Version and bundle of the latest publication."""
        published = self.spark.read.schema(self.LINE).json(f"{self.root}/published")
        version, path = published.orderBy("version", ascending=False).first()
        return version, Bundle.load(self.spark, spec, path)
