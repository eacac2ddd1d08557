"""Profiles: the tables of numbers behind a data profile and its plots.

Each profile is one or two aggregates over the whole table, whatever the
number of columns; wide aggregates are turned into long rows inside Spark
(``explode`` of an array of structs), so nothing but fitted thresholds passes
through the driver.  Grouping keys with few values (column names, labels)
are safe from skew because every aggregate here combines map-side first.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from clinrisk.functions import nan_to_null
from clinrisk.operators.cleaning import APPROX_ACCURACY
from clinrisk.operators.quantiles import grouped_quantiles, quantile_values

QUARTILES = [0.25, 0.5, 0.75]


def _x(c: str):
    return nan_to_null(F.col(c).cast("double"))


def _long(one_row: DataFrame, entries) -> DataFrame:
    return one_row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def table_info(df: DataFrame) -> DataFrame:
    """Per column, in table order: position, stored type, present values, and
    the table's row and column counts."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        present = c.isNotNull() & ~F.isnan(c) if isinstance(f.dataType, (DoubleType, FloatType)) else c.isNotNull()
        aggs.append(F.count_if(present).alias(f"c{i}"))
    counts = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"c{i}").alias("non_null"),
            F.col("__rows").alias("row_count"), F.lit(len(fields)).alias("column_count"),
        )
        for i, f in enumerate(fields)
    ]
    return _long(counts, entries)


def missing_percent(df: DataFrame) -> DataFrame:
    """Percent of null (or NaN) cells per column, rounded half to even to 2
    places, ranked by the unrounded share, highest first, ties by name."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        miss = c.isNull() | F.isnan(c) if isinstance(f.dataType, (DoubleType, FloatType)) else c.isNull()
        aggs.append(F.count_if(miss).alias(f"c{i}"))
    counts = df.agg(*aggs)
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"c{i}").alias("n"), F.col("__rows").alias("rows"))
               for i, f in enumerate(fields)]
    share = F.try_divide(F.col("n") * F.lit(100.0), F.col("rows"))
    # One row per column: a window over this result is bounded by the schema.
    w = Window.orderBy(F.desc(share), F.col("column_name"))
    return _long(counts, entries).select(
        "column_name",
        F.coalesce(F.bround(share, 2), F.lit(0.0)).alias("missing_pct"),
        F.rank().over(w).cast("int").alias("rank"),
    )


def class_distribution(df: DataFrame, label: str) -> DataFrame:
    """Count and percent of rows per label value; null labels left out."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).count()
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(label, "count", (F.col("count") * 100.0 / total).alias("percent"))


def _summary_entry(c: str, quantiles: str):
    return F.struct(
        F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("count"), F.col(f"{c}__mean").alias("mean"),
        F.col(f"{c}__std").alias("std"), F.col(f"{c}__min").alias("min"),
        F.col(quantiles.format(c))[0].alias("q25"), F.col(quantiles.format(c))[1].alias("q50"),
        F.col(quantiles.format(c))[2].alias("q75"), F.col(f"{c}__max").alias("max"),
    )


def describe_numeric(df: DataFrame, columns, approx: bool = False) -> DataFrame:
    """count, mean, sample sd, min, quartiles (interpolated, or approximate) and max per column."""
    aggs = []
    exact = {} if approx else quantile_values(df, {c: _x(c) for c in columns}, QUARTILES)[0]
    for c in columns:
        x = _x(c)
        if approx:
            q = F.percentile_approx(x, QUARTILES, APPROX_ACCURACY)
        else:  # known by now; any aggregate of a literal is that literal
            q = F.array(*(F.max(F.lit(v).cast("double")) for v in exact[c] or [None] * 3))
        aggs += [
            F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"), q.alias(f"{c}__q"), F.max(x).alias(f"{c}__max"),
        ]
    return _long(df.agg(*aggs), [_summary_entry(c, "{}__q") for c in columns])


def box_stats(df: DataFrame, columns, group: str | None = None, factor: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (furthest values within ``factor`` IQR of the
    quartiles) and the number of values beyond the whiskers, per column
    (and per value of ``group``, however many there are).

    The quartiles are joined back to the values as a table, which Spark
    broadcasts when it is small.
    """
    keys = ["column_name"] + ([group] if group else [])
    rows = df.where(F.col(group).isNotNull()) if group else df
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), _x(c).alias("x")) for c in columns])
    values = rows.select(*keys[1:], F.explode(entries).alias("e")).select("e.column_name", *keys[1:], "e.x").where("x is not null")
    q, x = F.col("q"), F.col("x")
    low, high = q[0] - factor * (q[2] - q[0]), q[2] + factor * (q[2] - q[0])
    found = values.join(grouped_quantiles(values, keys, QUARTILES), keys).groupBy(*keys).agg(
        F.first(q[0]).alias("q1"), F.first(q[1]).alias("median"), F.first(q[2]).alias("q3"),
        F.min(F.when(x >= low, x)).alias("lower_whisker"), F.max(F.when(x <= high, x)).alias("upper_whisker"),
        F.count_if((x < low) | (x > high)).alias("n_outliers"),
    )
    if group:
        return found
    # A column without values has a row too.
    names = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, columns))).alias("column_name"))
    return names.join(found, "column_name", "left").withColumn("n_outliers", F.coalesce("n_outliers", F.lit(0).cast("long")))


def histogram(df: DataFrame, bins: dict[str, int]) -> DataFrame:
    """Equal-width counts per column over [min, max], empty bins included.

    Bin i holds [lower_i, upper_i) and the last bin also holds the maximum; a
    constant column's range is widened by 0.5 each way.  Bin edges follow
    ``min + i * (max - min) / k`` with the last edge exactly ``max``.
    """
    columns = list(bins)
    ranges = df.agg(*[F.min(_x(c)).alias(f"{c}__min") for c in columns],
                    *[F.max(_x(c)).alias(f"{c}__max") for c in columns]).first()
    entries, grid = [], []
    for c in columns:
        k = bins[c]
        lo, hi = ranges[f"{c}__min"], ranges[f"{c}__max"]
        if lo is None:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        step = (hi - lo) / k
        x = _x(c)
        i0 = F.least(F.floor((x - F.lit(lo)) / F.lit(hi - lo) * F.lit(k)).cast("int"), F.lit(k - 1))
        i1 = F.when(x < F.lit(lo) + i0 * F.lit(step), i0 - 1).otherwise(i0)
        i2 = F.when((i1 != k - 1) & (x >= F.lit(lo) + (i1 + 1) * F.lit(step)), i1 + 1).otherwise(i1)
        entries.append(F.struct(F.lit(c).alias("column_name"), F.when(x.isNotNull(), i2).alias("bin")))
        for i in range(k):
            upper = hi if i == k - 1 else lo + (i + 1) * step
            grid.append((c, i, lo + i * step, upper))
    spark = df.sparkSession
    schema = "column_name string, bin int, lower double, upper double"
    if not entries:
        return spark.createDataFrame([], schema + ", count bigint")
    counts = (
        df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
        .where(F.col("bin").isNotNull()).groupBy("column_name", "bin").count()
    )
    # The grid has one row per bin of each column: its size is set by the bin counts.
    edges = spark.createDataFrame(grid, schema)
    return (
        edges.join(F.broadcast(counts), ["column_name", "bin"], "left")
        .select("column_name", "bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("long").alias("count"))
    )


def density_curve(df: DataFrame, bins: dict[str, int], points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max, scaled to
    histogram counts.  Bandwidth ``s * n ** (-1/5)`` with s the sample sd.

    Values are first counted per distinct value, then each distinct value adds
    its weighted kernel to the fixed grid; the sums combine map-side.
    """
    columns = list(bins)
    stats = df.agg(*[F.count(_x(c)).alias(f"{c}__n") for c in columns],
                   *[F.stddev_samp(_x(c)).alias(f"{c}__s") for c in columns],
                   *[F.min(_x(c)).alias(f"{c}__min") for c in columns],
                   *[F.max(_x(c)).alias(f"{c}__max") for c in columns]).first()
    params, entries = [], []
    for c in columns:
        n, s = stats[f"{c}__n"], stats[f"{c}__s"]
        if n is None or n < 2 or not s or s <= 0:
            continue
        lo, hi = stats[f"{c}__min"], stats[f"{c}__max"]
        h = s * n ** (-0.2)
        width = (hi - lo) / bins[c]
        params += [F.lit(c), F.struct(F.lit(float(lo)).alias("lo"), F.lit(float(hi)).alias("hi"),
                                      F.lit(float(h)).alias("h"), F.lit(int(n)).alias("n"),
                                      F.lit(float(width)).alias("w"))]
        entries.append(F.struct(F.lit(c).alias("column_name"), _x(c).alias("v")))
    spark = df.sparkSession
    if not entries:
        return spark.createDataFrame([], "column_name string, point int, x double, density double, scaled double")
    values = (
        df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
        .where(F.col("v").isNotNull()).groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("m"))
    )
    p = F.create_map(*params)[F.col("column_name")]
    j = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    grid_x = p["lo"] + F.col("point") * (p["hi"] - p["lo"]) / F.lit(points - 1)
    kernel = F.col("m") * F.exp(-0.5 * F.pow((grid_x - F.col("v")) / p["h"], 2))
    summed = values.select("column_name", "v", "m", j).groupBy("column_name", "point").agg(
        F.sum(kernel).alias("k")
    )
    norm = 1.0 / math.sqrt(2.0 * math.pi)
    density = F.col("k") * F.lit(norm) / (p["n"] * p["h"])
    return summed.select(
        "column_name", F.col("point").cast("int"), grid_x.alias("x"), density.alias("density"),
        (density * p["n"] * p["w"]).alias("scaled"),
    )


def _pearson(a: str, b: str):
    """Pearson r over rows where both are present; null when undefined."""
    xa, xb = _x(a), _x(b)
    sxy, sxx, syy = F.regr_sxy(xa, xb), F.regr_sxx(xa, xb), F.regr_syy(xa, xb)
    n = F.regr_count(xa, xb)
    if a == b:
        r = F.when((n >= 2) & (sxx > 0), F.lit(1.0))
    else:
        raw = sxy / F.sqrt(sxx * syy)
        r = F.when((n >= 2) & (sxx > 0) & (syy > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))
    return r, n


def correlation_matrix(df: DataFrame, columns) -> DataFrame:
    """Pearson correlation for every ordered pair, the diagonal included, each
    over the rows where both values are present.

    Each row becomes one (pair, x, y) row per column pair with both values
    present; a grouped aggregate per pair combines map-side, so the few, large
    pair groups never meet whole in one task.  A grid of all pairs (its size
    set by the column list) keeps pairs without overlap, with r null.
    """
    columns = list(columns)
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    entries = [F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), _x(a).alias("x"), _x(b).alias("y"))
               for a, b in pairs]
    both = (df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
            .where(F.col("x").isNotNull() & F.col("y").isNotNull()))
    stats = both.groupBy("column_a", "column_b").agg(
        F.count(F.lit(1)).alias("n"), F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"),
        F.covar_pop("x", "y").alias("cxy"),
    )
    grid = df.sparkSession.createDataFrame(pairs, "column_a string, column_b string")
    joined = grid.join(F.broadcast(stats), ["column_a", "column_b"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    defined = (n >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    raw = F.col("cxy") / F.sqrt(F.col("vx") * F.col("vy"))
    r = F.when(defined & (F.col("column_a") == F.col("column_b")), F.lit(1.0)).when(
        defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))
    upper = joined.select("column_a", "column_b", r.alias("r"), n.alias("n_pairs"))
    lower = upper.where(F.col("column_a") != F.col("column_b")).select(
        F.col("column_b").alias("column_a"), F.col("column_a").alias("column_b"), "r", "n_pairs")
    return upper.unionByName(lower)


def label_correlation(df: DataFrame, columns, label: str) -> DataFrame:
    """Correlation of each column (and the label itself) with the label,
    ranked by signed value, highest first, nulls last, ties by name."""
    cols = list(columns) + [label]
    aggs, entries = [], []
    for c in cols:
        r, _ = _pearson(c, label)
        aggs.append(r.alias(c))
        entries.append(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("r")))
    w = Window.orderBy(F.desc_nulls_last("r"), F.col("column_name"))
    return _long(df.agg(*aggs), entries).withColumn("rank", F.row_number().over(w).cast("int"))


def category_counts_by_label(df: DataFrame, columns, label: str) -> DataFrame:
    """Rows per (column, level, label value); null levels left out."""
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in columns]
    return (
        df.select(F.col(label), F.explode(F.array(*entries)).alias("e"))
        .select("e.column_name", "e.level", label)
        .where(F.col("level").isNotNull())
        .groupBy("column_name", "level", label).count()
    )


def missing_by_group(df: DataFrame, columns, group: str) -> DataFrame:
    """Percent of null cells per column and group value, rounded half to even."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    per_group = df.groupBy(group).agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in columns]
    return per_group.select(F.col(group), F.col("__rows").alias("rows"), F.explode(F.array(*entries)).alias("e")).select(
        "e.column_name", group, "rows", F.bround(F.col("e.nulls") * 100.0 / F.col("rows"), 2).alias("missing_pct")
    )


def approx_level_counts(df: DataFrame, columns, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct non-null values per column (HyperLogLog++).

    A relative standard deviation of 2% keeps estimates within 5% of the exact
    count in about 99% of runs while keeping the sketch at 4,096 registers.
    """
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("approx_distinct"))
               for c in columns]
    return _long(df.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in columns]), entries)


def preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The ``n`` records with the smallest key (a top-k, not a global sort)."""
    return df.orderBy(F.col(key)).limit(n)
