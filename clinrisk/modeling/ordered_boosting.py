"""Boosted trees on ordered category statistics.

Each categorical column is one feature, the share of positive labels of its level
(see :mod:`clinrisk.operators.category_codes`), beside the scaled numerics.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinrisk.modeling.boosting import BoostedTrees, BoostingSettings, fit_boosted_trees
from clinrisk.modeling.preprocessing import Preprocessing
from clinrisk.operators.category_codes import category_statistics, codes_of_new, ordered_codes
from clinrisk.sources.feature_tables import FEATURES
from clinrisk.spec import TableSpec


@dataclass
class OrderedBoosting:
    """A fitted model with all that it needs to score new records."""
    preprocessing: Preprocessing
    statistics: DataFrame
    trees: BoostedTrees

    @classmethod
    def fit(cls, preprocessing: Preprocessing, train: DataFrame, settings: BoostingSettings = BoostingSettings()) -> "OrderedBoosting":
        """``train`` holds imputed records with their label."""
        spec = preprocessing.spec
        codes = ordered_codes(train, spec.categorical, spec.key, spec.label)
        rows = _with_codes(preprocessing, train, codes, [spec.label])
        return cls(preprocessing, category_statistics(train, spec.categorical, spec.label),
                   fit_boosted_trees(rows, settings, spec.key, spec.label))

    def score(self, imputed: DataFrame) -> DataFrame:
        """Key, ``prediction`` and ``probability`` of class 1, one row per record."""
        spec = self.preprocessing.spec
        codes = codes_of_new(imputed, self.statistics, spec.categorical, spec.key)
        return self.trees.score(_with_codes(self.preprocessing, imputed, codes), [spec.key])

    def save(self, spark: SparkSession, path: str) -> None:
        self.preprocessing.save(spark, f"{path}/preprocessing")
        self.statistics.write.mode("overwrite").parquet(f"{path}/category_statistics")
        self.trees.save(spark, f"{path}/trees")

    @classmethod
    def load(cls, spark: SparkSession, spec: TableSpec, path: str) -> "OrderedBoosting":
        return cls(Preprocessing.load(spark, spec, f"{path}/preprocessing"), spark.read.parquet(f"{path}/category_statistics"),
                   BoostedTrees.load(spark, f"{path}/trees"))


def _with_codes(preprocessing: Preprocessing, imputed: DataFrame, codes: DataFrame, keep=()) -> DataFrame:
    """Key, ``keep`` and ``features``: the scaled numerics, then one code per category."""
    spec = preprocessing.spec
    by_column = codes.groupBy(spec.key).agg(F.map_from_entries(F.collect_list(F.struct("column_name", "code"))).alias("codes"))
    numerics = preprocessing.features(imputed, [spec.key, *keep]).withColumn(FEATURES, F.slice(FEATURES, 1, len(spec.scaled)))
    own = F.array(*(F.element_at("codes", F.lit(c)) for c in spec.categorical))
    return numerics.join(by_column, spec.key).select(spec.key, *keep, F.concat(FEATURES, own).alias(FEATURES))
