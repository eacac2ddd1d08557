"""Reference SQL (DuckDB dialect) for the curated-table queries, over views
named after the tables.  Tests compare each query with its SQL."""

from __future__ import annotations

from clinrisk.functions import CSV_NULL_TOKENS
from clinrisk.spec import CATEGORICAL, MEASUREMENTS, NUMERIC

_TEXT = ("_id", "heart_flag", "gender", "anchor_year_group", "race", "marital_status", "admission_type",
         "insurance")
_ALL = ("_id", "heart_flag") + MEASUREMENTS + ("gender", "anchor_age", "anchor_year_group", "race",
                                                 "marital_status", "admission_type", "insurance")
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _scanned_cols(with_id: bool = False) -> str:
    cols = []
    if with_id:
        cols.append("id")
    for c in _ALL:
        if c in _TEXT:
            cols.append(f"CASE WHEN {c} = 'na' THEN NULL ELSE {c} END AS {c}")
        elif c in MEASUREMENTS:
            cols.append(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}")
        else:
            cols.append(c)
    return ", ".join(cols)


_DOCS = f"(SELECT {_scanned_cols()} FROM heart_records)"
_LABEL = (f"CASE WHEN regexp_full_match(trim(heart_flag), '{_DECIMAL}') "
          f"AND isfinite(TRY_CAST(trim(heart_flag) AS DOUBLE)) "
          f"THEN CAST(trunc(TRY_CAST(trim(heart_flag) AS DOUBLE)) AS INTEGER) END")
_LABELLED = f"(SELECT * REPLACE ({_LABEL} AS heart_flag) FROM {_DOCS} WHERE {_LABEL} IS NOT NULL)"
_SPLIT = (f"(SELECT *, CASE WHEN row_number() OVER (ORDER BY md5('42:' || _id), _id) "
          f"<= ceil(0.25 * count(*) OVER ()) THEN 'test' ELSE 'train' END AS split FROM {_DOCS})")
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in CSV_NULL_TOKENS)

SCANNED_DOCUMENTS_SQL = f"SELECT * FROM {_DOCS}"

DROPPED_ID_COLUMNS_SQL = "SELECT * EXCLUDE (id, _id) FROM heart_records"

NULLED_MARKERS_SQL = f"SELECT {_scanned_cols(with_id=True)} FROM heart_records"

CSV_ROUND_TRIP_SQL = ("SELECT _id, id, heart_flag, "
                      + ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in MEASUREMENTS)
                      + ", gender, anchor_age, anchor_year_group, race, marital_status, admission_type, insurance "
                      "FROM heart_records")

CSV_TOKENS_AS_NULL_SQL = (
    "SELECT " + ", ".join(
        f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" if c in _TEXT
        else (f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c in MEASUREMENTS else c)
        for c in ("_id", "id", "heart_flag") + MEASUREMENTS + ("gender", "anchor_age", "anchor_year_group",
                                                                "race", "marital_status", "admission_type",
                                                                "insurance")
    ) + " FROM heart_records"
)

MEDIAN_FILLED_SQL = (
    "SELECT _id, " + ", ".join(
        f"coalesce(CAST({c} AS DOUBLE), (SELECT quantile_cont(CAST({c} AS DOUBLE), 0.5) FROM {_DOCS})) AS {c}"
        for c in NUMERIC
    ) + f" FROM {_DOCS}"
)


def _mode(c: str) -> str:
    return (f"coalesce((SELECT v FROM (SELECT {c} AS v, count(*) AS n FROM {_DOCS} WHERE {c} IS NOT NULL "
            f"GROUP BY {c}) ORDER BY n DESC, v LIMIT 1), 'Unknown')")


MODE_FILLED_SQL = "SELECT _id, " + ", ".join(f"coalesce({c}, {_mode(c)}) AS {c}" for c in CATEGORICAL) + f" FROM {_DOCS}"

CLEAN_LABEL_SQL = f"SELECT _id, heart_flag FROM {_LABELLED}"


def _fenced(columns, keep_nulls: bool, source: str = _DOCS) -> str:
    """Chained materialised steps: each fence from the rows the earlier ones kept."""
    parts = [f"s0 AS MATERIALIZED (SELECT * FROM {source})"]
    for i, c in enumerate(columns, start=1):
        prev = f"s{i - 1}"
        x = f"CAST({c} AS DOUBLE)"
        q = (f"(SELECT quantile_cont({x}, 0.25) AS q1, quantile_cont({x}, 0.75) AS q3 FROM {prev} "
             f"WHERE {c} IS NOT NULL)")
        inside = f"{x} BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)"
        cond = f"({c} IS NULL OR q.q1 IS NULL OR {inside})" if keep_nulls else inside
        parts.append(f"s{i} AS MATERIALIZED (SELECT {prev}.* FROM {prev}, {q} q WHERE {cond})")
    return "WITH " + ", ".join(parts) + f" SELECT * FROM s{len(columns)}"


FENCED_IDS_SQL = f"SELECT _id FROM ({_fenced(MEASUREMENTS, False)})"

FENCED_IDS_KEEPING_NULLS_SQL = f"SELECT _id FROM ({_fenced(NUMERIC, True)})"


def _fence_report() -> str:
    parts = [f"s0 AS MATERIALIZED (SELECT * FROM {_DOCS})"]
    rows = []
    for i, c in enumerate(MEASUREMENTS, start=1):
        prev = f"s{i - 1}"
        parts.append(
            f"b{i} AS MATERIALIZED (SELECT quantile_cont({c}, 0.25) - 1.5 * (quantile_cont({c}, 0.75) - "
            f"quantile_cont({c}, 0.25)) AS lo, quantile_cont({c}, 0.75) + 1.5 * (quantile_cont({c}, 0.75) - "
            f"quantile_cont({c}, 0.25)) AS hi FROM {prev})"
        )
        parts.append(f"s{i} AS MATERIALIZED (SELECT {prev}.* FROM {prev}, b{i} WHERE {c} BETWEEN b{i}.lo AND b{i}.hi)")
        rows.append(
            f"SELECT {i} AS step, '{c}' AS column_name, b{i}.lo AS lower, b{i}.hi AS upper, "
            f"(SELECT count(*) FROM {prev}) AS rows_before, (SELECT count(*) FROM s{i}) AS rows_after FROM b{i}"
        )
    body = " UNION ALL ".join(rows)
    return (
        "WITH " + ", ".join(parts) + f", r AS ({body}) SELECT step, column_name, lower, upper, "
        "CAST(rows_before AS BIGINT) AS rows_before, CAST(rows_after AS BIGINT) AS rows_after, "
        "round_even(100.0 * (rows_before - rows_after) / (SELECT count(*) FROM s0), 2) AS pct_of_initial, "
        "CASE WHEN rows_before = 0 THEN 0.0 ELSE round_even(100.0 * (rows_before - rows_after) / rows_before, 2) "
        "END AS pct_of_previous FROM r"
    )


FENCE_REPORT_SQL = _fence_report()

HASHED_SPLIT_SQL = f"SELECT _id, split FROM {_SPLIT}"

DISTINCT_DOCUMENTS_SQL = (f"SELECT min(_id) AS _id, count(*) AS copies, min(split) <> max(split) AS in_both_splits "
                          f"FROM {_SPLIT} GROUP BY {', '.join(c for c in _ALL if c != '_id')}")

INGEST_SPLIT_SQL = f"SELECT * EXCLUDE (split), split FROM {_SPLIT}"

SAMPLE_CAP_SQL = ("SELECT * FROM heart_records WHERE (SELECT count(*) FROM heart_records) <= 1000 OR _id IN "
                  "(SELECT _id FROM heart_records ORDER BY md5('42:' || _id), _id LIMIT 1000)")

FOLD_SQL = "SELECT _id, CAST(CAST('0x' || substr(md5('42:' || _id), 1, 8) AS UBIGINT) % 5 AS INTEGER) AS fold FROM heart_records"

GENDER_CODE_SQL = (f"SELECT _id, CASE WHEN gender = 'F' THEN 0 WHEN gender = 'M' THEN 1 ELSE -1 END AS gender "
                   f"FROM {_DOCS}")

LABEL_CODE_SQL = ("SELECT _id, CASE WHEN heart_flag = 'yes' THEN 0 WHEN heart_flag = 'no' THEN 1 END AS code, "
                  "CASE WHEN heart_flag = 'yes' THEN 'yes' WHEN heart_flag = 'no' THEN 'no' END AS back "
                  "FROM heart_records")

FIRST_YEAR_SQL = (f"SELECT _id, CAST(NULLIF(regexp_extract(anchor_year_group, '[0-9]{{4}}'), '') AS DOUBLE) "
                  f"AS anchor_year FROM {_DOCS}")


def _one_hot(source: str) -> str:
    levels = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, level FROM (SELECT DISTINCT {c} AS level FROM {source} WHERE {c} IS NOT NULL)"
        for c in ("race", "marital_status", "admission_type", "insurance")
    )
    values = " UNION ALL ".join(
        f"SELECT _id, '{c}' AS column_name, {c} AS v FROM {source}"
        for c in ("race", "marital_status", "admission_type", "insurance")
    )
    return (
        f"WITH l AS (SELECT column_name, level, row_number() OVER (PARTITION BY column_name ORDER BY level) AS r "
        f"FROM ({levels})), v AS ({values}) "
        f"SELECT v._id, l.column_name, l.level, CASE WHEN v.v = l.level THEN 1 ELSE 0 END AS value "
        f"FROM v JOIN l ON v.column_name = l.column_name WHERE l.r > 1"
    )


ONE_HOT_LONG_SQL = _one_hot(_DOCS)


def _train_stats_long(value_expr) -> str:
    filled = (
        "SELECT _id, split, " + ", ".join(
            f"coalesce(CAST({c} AS DOUBLE), (SELECT quantile_cont(CAST({c} AS DOUBLE), 0.5) FROM {_DOCS})) AS {c}"
            for c in NUMERIC
        ) + f" FROM {_SPLIT}"
    )
    rows = " UNION ALL ".join(
        f"SELECT _id, split, '{c}' AS column_name, {c} AS x FROM f" for c in NUMERIC
    )
    return (f"WITH f AS MATERIALIZED ({filled}), l AS ({rows}), "
            f"s AS (SELECT column_name, min(x) AS lo, max(x) AS hi, avg(x) AS m, stddev_pop(x) AS sd, "
            f"avg(x * x * x) AS unused FROM l WHERE split = 'train' GROUP BY column_name), "
            f"k AS (SELECT l.column_name, avg(power(x - s.m, 3)) / power(avg(power(x - s.m, 2)), 1.5) AS skew "
            f"FROM l JOIN s USING (column_name) WHERE split = 'train' GROUP BY l.column_name) "
            f"SELECT l._id, l.split, l.column_name, {value_expr} FROM l JOIN s USING (column_name) "
            f"JOIN k USING (column_name)")


MINMAX_LONG_SQL = _train_stats_long(
    "CASE WHEN s.hi = s.lo THEN x - s.lo ELSE (x - s.lo) / (s.hi - s.lo) END AS value")

STANDARDIZED_LONG_SQL = _train_stats_long(
    "CASE WHEN s.sd = 0 THEN x - s.m ELSE (x - s.m) / s.sd END AS value")

SKEW_CORRECTED_LONG_SQL = _train_stats_long(
    "CASE WHEN abs(k.skew) > 1 THEN sign(x) * ln(1 + abs(x)) ELSE x END AS value, "
    "coalesce(abs(k.skew) > 1, false) AS transformed")

_SCAN_COLUMNS = ("_id", "heart_flag") + MEASUREMENTS + ("gender", "anchor_age", "anchor_year_group", "race",
                                                          "marital_status", "admission_type", "insurance")


def _per_column(select_for) -> str:
    return " UNION ALL ".join(select_for(i, c) for i, c in enumerate(_SCAN_COLUMNS, start=1))


_SPARK_TYPES = {**{c: "string" for c in _TEXT}, **{c: "double" for c in MEASUREMENTS}, "anchor_age": "int"}

TABLE_INFO_SQL = _per_column(
    lambda i, c: f"SELECT '{c}' AS column_name, {i} AS position, '{_SPARK_TYPES[c]}' AS data_type, "
                 f"count({c}) AS non_null, "
                 f"count(*) AS row_count, {len(_SCAN_COLUMNS)} AS column_count FROM {_DOCS}"
)

MISSING_PERCENT_SQL = (
    "SELECT column_name, round_even(100.0 * n / rows, 2) AS missing_pct, "
    "CAST(rank() OVER (ORDER BY 1.0 * n / rows DESC, column_name) AS INTEGER) AS rank FROM ("
    + _per_column(lambda i, c: f"SELECT '{c}' AS column_name, count(*) - count({c}) AS n, count(*) AS rows "
                               f"FROM {_DOCS}") + ")"
)

CLASS_SHARE_SQL = (f"SELECT heart_flag, count(*) AS count, 100.0 * count(*) / sum(count(*)) OVER () AS percent "
                   f"FROM {_LABELLED} GROUP BY heart_flag")


def _numeric_long(source: str, extra: str = "") -> str:
    return " UNION ALL ".join(f"SELECT '{c}' AS column_name, {extra}CAST({c} AS DOUBLE) AS x FROM {source}"
                              for c in NUMERIC)


NUMERIC_SUMMARY_SQL = (
    f"SELECT column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, "
    f"quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max "
    f"FROM ({_numeric_long(_DOCS)}) GROUP BY column_name"
)


def _box(source: str, group: str | None) -> str:
    g = f"{group}, " if group else ""
    extra = f"{group}, " if group else ""
    keys = "column_name" + (f", {group}" if group else "")
    return (
        f"WITH l AS ({_numeric_long(source, extra)}), q AS (SELECT {keys}, quantile_cont(x, 0.25) AS q1, "
        f"quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM l WHERE x IS NOT NULL "
        f"GROUP BY {keys}) "
        f"SELECT q.column_name, {('q.' + group + ', ') if group else ''}q.q1, q.median, q.q3, "
        f"min(CASE WHEN x >= q1 - 1.5 * (q3 - q1) THEN x END) AS lower_whisker, "
        f"max(CASE WHEN x <= q3 + 1.5 * (q3 - q1) THEN x END) AS upper_whisker, "
        f"count(CASE WHEN x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1) THEN 1 END) AS n_outliers "
        f"FROM l JOIN q USING ({keys}) GROUP BY q.column_name, {('q.' + group + ', ') if group else ''}"
        f"q.q1, q.median, q.q3"
    ).replace(g + g, g)


BOX_PLOT_SQL = _box(_DOCS, None)

BOX_PLOT_BY_LABEL_SQL = _box(_LABELLED, "heart_flag")


def _pearson(a: str, b: str, source: str) -> str:
    cond = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    if a == b:
        r = f"CASE WHEN count(*) >= 2 AND var_pop({a}) > 0 THEN 1.0 END"
    else:
        r = (f"CASE WHEN count(*) >= 2 AND var_pop({a}) > 0 AND var_pop({b}) > 0 "
             f"THEN greatest(-1.0, least(1.0, corr({a}, {b}))) END")
    return f"SELECT {r} AS r, count(*) AS n_pairs FROM {source} WHERE {cond}"


PAIRWISE_CORRELATION_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, * FROM ({_pearson(a, b, _DOCS)})" for a in NUMERIC for b in NUMERIC
)

LABEL_CORRELATION_SQL = (
    "SELECT column_name, r, CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, column_name) AS INTEGER) AS rank "
    "FROM (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, r FROM ({_pearson(c, 'heart_flag', _LABELLED)})"
        for c in NUMERIC + ("heart_flag",)
    ) + ")"
)

LEVEL_LABEL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS level, heart_flag, count(*) AS count FROM {_LABELLED} "
    f"WHERE {c} IS NOT NULL GROUP BY {c}, heart_flag" for c in CATEGORICAL
)

FIRST_FIVE_SQL = f"SELECT * FROM {_DOCS} ORDER BY _id LIMIT 5"

COLUMN_COUNT_SQL = (
    "SELECT 'stored' AS table_name, CAST(count(*) AS INTEGER) AS column_count, 17 AS expected, count(*) = 17 AS passed "
    "FROM information_schema.columns WHERE table_name = 'heart_records' UNION ALL "
    "SELECT 'scanned', CAST(count(*) AS INTEGER), 17, count(*) = 17 FROM information_schema.columns "
    "WHERE table_name = 'heart_records' AND column_name <> 'id'"
)

REQUIRED_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{role}' AS role, EXISTS (SELECT 1 FROM information_schema.columns "
    f"WHERE table_name = 'heart_records' AND column_name = '{c}') AS present"
    for role, cols in (("numeric", NUMERIC), ("categorical", CATEGORICAL)) for c in cols
)


def _histogram() -> str:
    parts = []
    for c in NUMERIC:
        k = 30 if c == "anchor_age" else 40
        parts.append(
            f"SELECT '{c}' AS column_name, {k} AS k, CAST({c} AS DOUBLE) AS x FROM {_DOCS}"
        )
    values = " UNION ALL ".join(parts)
    return (
        f"WITH v AS ({values}), r0 AS (SELECT column_name, k, min(x) AS mn, max(x) AS mx FROM v "
        f"WHERE x IS NOT NULL GROUP BY column_name, k), "
        f"r AS (SELECT column_name, k, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo, "
        f"CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM r0), "
        f"g AS (SELECT column_name, k, lo, hi, CAST(i AS INTEGER) AS bin, lo + i * ((hi - lo) / k) AS lower, "
        f"CASE WHEN i = k - 1 THEN hi ELSE lo + (i + 1) * ((hi - lo) / k) END AS upper "
        f"FROM r, range(0, 40) t(i) WHERE i < k), "
        f"i0 AS (SELECT v.column_name, v.x, r.k, r.lo, r.hi, "
        f"least(CAST(floor((v.x - r.lo) / (r.hi - r.lo) * r.k) AS INTEGER), r.k - 1) AS b "
        f"FROM v JOIN r USING (column_name) WHERE v.x IS NOT NULL), "
        f"i1 AS (SELECT column_name, x, k, lo, hi, CASE WHEN x < lo + b * ((hi - lo) / k) THEN b - 1 ELSE b END AS b "
        f"FROM i0), "
        f"i2 AS (SELECT column_name, CASE WHEN b <> k - 1 AND x >= lo + (b + 1) * ((hi - lo) / k) THEN b + 1 "
        f"ELSE b END AS bin FROM i1) "
        f"SELECT g.column_name, g.bin, g.lower, g.upper, count(i2.bin) AS count FROM g "
        f"LEFT JOIN i2 ON g.column_name = i2.column_name AND g.bin = i2.bin "
        f"GROUP BY g.column_name, g.bin, g.lower, g.upper"
    )


HISTOGRAM_SQL = _histogram()


def _density() -> str:
    parts = []
    for c in NUMERIC:
        k = 30 if c == "anchor_age" else 40
        parts.append(f"SELECT '{c}' AS column_name, {k} AS k, CAST({c} AS DOUBLE) AS x FROM {_DOCS}")
    values = " UNION ALL ".join(parts)
    return (
        f"WITH v AS ({values}), s AS (SELECT column_name, k, count(x) AS n, stddev_samp(x) AS sd, min(x) AS lo, "
        f"max(x) AS hi FROM v WHERE x IS NOT NULL GROUP BY column_name, k HAVING count(x) >= 2 AND stddev_samp(x) > 0), "
        f"p AS (SELECT *, sd * power(n, -0.2) AS h, (hi - lo) / k AS w FROM s), "
        f"g AS (SELECT column_name, CAST(j AS INTEGER) AS point, lo + j * (hi - lo) / 199 AS gx, n, h, w "
        f"FROM p, range(0, 200) t(j)) "
        f"SELECT g.column_name, g.point, g.gx AS x, "
        f"sum(exp(-0.5 * power((g.gx - v.x) / g.h, 2))) / sqrt(2 * pi()) / (g.n * g.h) AS density, "
        f"sum(exp(-0.5 * power((g.gx - v.x) / g.h, 2))) / sqrt(2 * pi()) / (g.n * g.h) * g.n * g.w AS scaled "
        f"FROM g JOIN v ON g.column_name = v.column_name AND v.x IS NOT NULL "
        f"GROUP BY g.column_name, g.point, g.gx, g.n, g.h, g.w"
    )


DENSITY_CURVE_SQL = _density()


def _csv_docs() -> str:
    cols = []
    for c in ("_id", "id", "heart_flag") + MEASUREMENTS + ("gender", "anchor_age", "anchor_year_group", "race",
                                                            "marital_status", "admission_type", "insurance"):
        if c in _TEXT:
            cols.append(f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}")
        elif c in MEASUREMENTS:
            cols.append(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}")
        else:
            cols.append(c)
    return f"(SELECT {', '.join(cols)} FROM heart_records)"


PROFILING_EXPORT_SQL = _fenced(NUMERIC, True, _csv_docs())
