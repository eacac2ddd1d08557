"""The raw clinical extract: declared schemas and a checked, overwriting load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

from clinrisk.session import read_table

_TYPES = {
    "bigint": LongType(), "int": IntegerType(), "string": StringType(),
    "double": DoubleType(), "timestamp_ntz": TimestampNTZType(),
}


def _schema(columns: str) -> StructType:
    """A StructType from ``"name type, name type, ..."`` (no session needed)."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


# Declared schema of each extract table (column names and Spark types).
DECLARED_SCHEMAS = {
    "patients": _schema(
        "subject_id bigint, gender string, anchor_age int, anchor_year int, anchor_year_group string, "
        "dod timestamp_ntz"
    ),
    "admissions": _schema(
        "hadm_id bigint, subject_id bigint, admittime timestamp_ntz, dischtime timestamp_ntz, "
        "admission_type string, admission_location string, insurance string, language string, "
        "marital_status string, race string, hospital_expire_flag int"
    ),
    "diagnoses_icd": _schema(
        "subject_id bigint, hadm_id bigint, seq_num int, icd_code string, icd_version int"
    ),
    "labevents": _schema(
        "labevent_id bigint, subject_id bigint, hadm_id bigint, specimen_id bigint, itemid bigint, "
        "charttime timestamp_ntz, storetime timestamp_ntz, value string, valuenum double, valueuom string, "
        "ref_range_lower double, ref_range_upper double, flag string, priority string"
    ),
    "chartevents": _schema(
        "subject_id bigint, hadm_id bigint, stay_id bigint, caregiver_id int, charttime timestamp_ntz, "
        "storetime timestamp_ntz, itemid bigint, value string, valuenum double, valueuom string, warning int"
    ),
    "d_items": _schema(
        "itemid bigint, label string, abbreviation string, source string, category string, unitname string, "
        "param_type string, lownormalvalue double, highnormalvalue double"
    ),
}

EXTRACT_TABLES = tuple(DECLARED_SCHEMAS)


class SchemaMismatchError(ValueError):
    """A declared column is absent or of another type."""


def check_declared(df: DataFrame, declared: StructType, table: str) -> DataFrame:
    """Select the declared columns by name, failing on a missing or mistyped one.
    Extra columns are ignored."""
    have = {f.name: f.dataType for f in df.schema.fields}
    for f in declared.fields:
        if f.name not in have:
            raise SchemaMismatchError(f"{table}: column {f.name!r} is missing")
        if have[f.name] != f.dataType:
            raise SchemaMismatchError(
                f"{table}: column {f.name!r} is {have[f.name].simpleString()}, declared {f.dataType.simpleString()}"
            )
    return df.select(*[F.col(f.name) for f in declared.fields])


def read_declared(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Read one extract table and check it against its declared schema."""
    return check_declared(read_table(spark, tables_dir, table), DECLARED_SCHEMAS[table], table)


def load_extract(spark: SparkSession, tables_dir: str, target_dir: str, tables=EXTRACT_TABLES) -> DataFrame:
    """Check every table first, then write each to ``target_dir/<table>``,
    overwriting.  Returns rows read and rows written per table."""
    checked = {t: read_declared(spark, tables_dir, t) for t in tables}
    rows = []
    for table, df in checked.items():
        path = f"{target_dir}/{table}"
        df.write.mode("overwrite").parquet(path)
        rows.append((table, df.count(), spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_written bigint")
