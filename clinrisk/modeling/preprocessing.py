"""The fitted preprocessing: fill values, levels and scaling bounds.

Fitting follows the training recipe:

1. medians of the numeric columns and modes of the categorical columns from
   the train rows (before label cleaning);
2. both splits imputed; rows without a finite numeric label dropped;
3. train rows fenced, column by column, by interquartile range;
4. from the fenced train rows: the median year, the one-hot levels (sorted,
   first dropped) and the min-max bounds of the numeric columns.

Applying it is a single projection with every learned value a literal; it
never filters rows, so scoring returns one row per input row.  The learned
values are saved as a small table (column, kind, value as text).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinrisk.functions import first_year, map_codes, nan_to_null
from clinrisk.operators.cleaning import FenceStep, clean_label, fill_statistics, fill_values, sequential_fences
from clinrisk.operators.encoding import indicator_name, indicators, minmax_expr, observed_levels
from clinrisk.operators.quantiles import quantile_values
from clinrisk.sources.feature_tables import FEATURES, with_feature_names
from clinrisk.spec import TableSpec

KINDS = ("median", "mode", "year_median", "level", "min", "max")


def _text(v) -> str:
    return repr(float(v)) if isinstance(v, (int, float)) else str(v)


@dataclass
class Preprocessing:
    spec: TableSpec
    medians: dict = field(default_factory=dict)
    modes: dict = field(default_factory=dict)
    year_median: float | None = None
    levels: dict = field(default_factory=dict)  # kept indicator levels per one-hot column
    bounds: dict = field(default_factory=dict)  # (min, max) per scaled column

    # ------------------------------------------------------------ names

    @property
    def feature_names(self) -> list[str]:
        s = self.spec
        names = list(s.scaled)
        if s.code_column:
            names.append(s.code_column)
        if s.year_group_column:
            names.append(s.year_column)
        for c in s.one_hot:
            names += [indicator_name(c, lv) for lv in self.levels.get(c, [])]
        return names

    # ------------------------------------------------------------ apply

    def impute(self, df: DataFrame, numerics: bool = True) -> DataFrame:
        """Fill nulls with the train medians (numerics as double) and modes;
        without ``numerics``, with the modes only."""
        fills = {**(self.medians if numerics else {}), **self.modes}
        return fill_values(df, fills, as_double=self.spec.numeric if numerics else ())

    def feature_array(self, missing: float = 0.0):
        """The features of an imputed row as one array, in feature order.
        ``missing`` stands for numerics that are still null."""
        s = self.spec
        exprs = []
        for c in s.scaled:
            lo, hi = self.bounds.get(c, (None, None))
            exprs.append(minmax_expr(c, lo, hi))
        if s.code_column:
            exprs.append(map_codes(s.code_column, s.code_map, s.code_default).cast("double"))
        if s.year_group_column:
            year = first_year(s.year_group_column)
            if self.year_median is not None:
                year = F.coalesce(year, F.lit(self.year_median))
            exprs.append(year)
        # MLlib needs every element; a column with no train values at all becomes 0.
        plain = F.array(*[F.coalesce(e.cast("double"), F.lit(missing)) for e in exprs]).cast("array<double>")
        return F.concat(plain, *[indicators(c, self.levels[c]) for c in s.one_hot if self.levels.get(c)])

    def features(self, imputed: DataFrame, keep, missing: float = 0.0) -> DataFrame:
        """``keep`` columns plus the ordered ``features`` array (names as metadata)."""
        out = imputed.select(*[F.col(c) for c in keep], self.feature_array(missing).alias(FEATURES))
        return with_feature_names(out, self.feature_names)

    def prepare(self, raw: DataFrame, keep) -> DataFrame:
        """Impute then encode raw rows; no row is filtered."""
        return self.features(self.impute(raw), keep)

    def prepare_with_gaps(self, raw: DataFrame, keep) -> DataFrame:
        """Encode raw rows with NaN for each numeric without a value, for models
        that learn what a missing value means."""
        return self.features(self.impute(raw, numerics=False), keep, missing=float("nan"))

    # ------------------------------------------------------------ persist

    def to_rows(self) -> list[tuple[str, str, str]]:
        rows = [(c, "median", _text(v)) for c, v in self.medians.items() if v is not None]
        rows += [(c, "mode", _text(v)) for c, v in self.modes.items()]
        if self.year_median is not None:
            rows.append((self.spec.year_column, "year_median", _text(self.year_median)))
        rows += [(c, "level", lv) for c, lvs in self.levels.items() for lv in lvs]
        for c, (lo, hi) in self.bounds.items():
            if lo is not None:
                rows += [(c, "min", _text(lo)), (c, "max", _text(hi))]
        return rows

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.to_rows(), "column_name string, kind string, value string")

    def save(self, spark: SparkSession, path: str) -> None:
        # The learned values are one row each: a single small file.
        self.to_frame(spark).coalesce(1).write.mode("overwrite").json(path)

    @classmethod
    def from_rows(cls, spec: TableSpec, rows) -> "Preprocessing":
        p = cls(spec)
        lows, highs = {}, {}
        for c, kind, value in rows:
            if kind == "median":
                p.medians[c] = float(value)
            elif kind == "mode":
                p.modes[c] = value
            elif kind == "year_median":
                p.year_median = float(value)
            elif kind == "level":
                p.levels.setdefault(c, []).append(value)
            elif kind == "min":
                lows[c] = float(value)
            elif kind == "max":
                highs[c] = float(value)
        for c in p.levels:
            p.levels[c] = sorted(p.levels[c])
        p.bounds = {c: (lows[c], highs.get(c)) for c in spec.scaled if c in lows}
        return p

    @classmethod
    def load(cls, spark: SparkSession, spec: TableSpec, path: str) -> "Preprocessing":
        rows = spark.read.schema("column_name string, kind string, value string").json(path).collect()
        return cls.from_rows(spec, [(r[0], r[1], r[2]) for r in rows])


@dataclass
class FitResult:
    preprocessing: Preprocessing
    train: DataFrame          # fenced train rows, imputed, label as int
    test: DataFrame           # test rows, imputed, label as int
    fences: list[FenceStep]


def fit_preprocessing(spark: SparkSession, train_raw: DataFrame, test_raw: DataFrame, spec: TableSpec,
                      work_dir: str, fence: bool = True, approx: bool = False) -> FitResult:
    """Fit on ``train_raw`` following the training recipe.

    The imputed and label-cleaned splits are written under ``work_dir`` so the
    fence passes and later stages scan a materialised table, not the lineage.
    """
    p = Preprocessing(spec)
    p.medians, p.modes = fill_statistics(train_raw, spec.numeric, spec.categorical, spec.unknown_level, approx)
    train = clean_label(p.impute(train_raw), spec.label)
    test = clean_label(p.impute(test_raw), spec.label)
    train.write.mode("overwrite").parquet(f"{work_dir}/imputed_train")
    test.write.mode("overwrite").parquet(f"{work_dir}/imputed_test")
    train = spark.read.parquet(f"{work_dir}/imputed_train")
    test = spark.read.parquet(f"{work_dir}/imputed_test")
    steps: list[FenceStep] = []
    if fence:
        train, steps = sequential_fences(train, spec.fenced, keep_nulls=False, approx=approx)
    p.levels = {c: lv[1:] for c, lv in observed_levels(train, spec.one_hot).items()}
    aggs = []
    for c in spec.scaled:
        x = nan_to_null(F.col(c).cast("double"))
        aggs += [F.min(x).alias(f"{c}__lo"), F.max(x).alias(f"{c}__hi")]
    row = train.agg(*aggs).first()
    p.bounds = {c: (row[f"{c}__lo"], row[f"{c}__hi"]) for c in spec.scaled}
    if spec.year_group_column:
        years, _ = quantile_values(train, {"year": first_year(spec.year_group_column)}, [0.5])
        p.year_median = years["year"][0] if years["year"] else None
    return FitResult(p, train, test, steps)
