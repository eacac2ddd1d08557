"""The declared table schema: columns, their roles, and the clinical preset.

A :class:`TableSpec` names every role a column can play in training.  Column
names are parameters throughout the library; :data:`HEART` is the preset for
the curated ICU table with one row per patient and a binary infarction label.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Kinds used by the declared column list.
TEXT = "text"
INTEGER = "integer"
DOUBLE = "double"


@dataclass(frozen=True)
class TableSpec:
    key: str
    label: str
    columns: tuple[tuple[str, str], ...]
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    fenced: tuple[str, ...]
    one_hot: tuple[str, ...]
    scaled: tuple[str, ...]
    drop: tuple[str, ...]
    stray: tuple[str, ...] = ()
    code_column: str | None = None
    code_map: dict = field(default_factory=dict)
    code_default: int = -1
    year_group_column: str | None = None
    year_column: str = "year"
    unknown_level: str = "Unknown"

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def column_count(self) -> int:
        return len(self.columns)

    def kind(self, name: str) -> str:
        return dict(self.columns)[name]


# Roles of the curated ICU table, in declared column order.
MEASUREMENTS = (
    "creatinine_max", "glucose_max", "ast_max", "alt_max",
    "HR_max", "NBPs_max", "NBPd_max", "NBPm_max",
)
NUMERIC = MEASUREMENTS + ("anchor_age",)
CATEGORICAL = (
    "gender", "anchor_year_group", "race", "marital_status", "admission_type", "insurance",
)
ONE_HOT = ("race", "marital_status", "admission_type", "insurance")
# Gender codes; any other value (missing included) is -1.
GENDER_CODES = {"F": 0, "M": 1}

HEART = TableSpec(
    key="_id",
    label="heart_flag",
    columns=(
        ("_id", TEXT), ("heart_flag", INTEGER),
        ("creatinine_max", DOUBLE), ("glucose_max", DOUBLE), ("ast_max", DOUBLE),
        ("alt_max", DOUBLE), ("HR_max", DOUBLE), ("NBPs_max", DOUBLE),
        ("NBPd_max", DOUBLE), ("NBPm_max", DOUBLE),
        ("gender", TEXT), ("anchor_age", INTEGER), ("anchor_year_group", TEXT),
        ("race", TEXT), ("marital_status", TEXT), ("admission_type", TEXT),
        ("insurance", TEXT),
    ),
    numeric=NUMERIC,
    categorical=CATEGORICAL,
    fenced=MEASUREMENTS,
    one_hot=ONE_HOT,
    scaled=NUMERIC,
    drop=("_id",),
    stray=("id",),
    code_column="gender",
    code_map=GENDER_CODES,
    code_default=-1,
    year_group_column="anchor_year_group",
    year_column="anchor_year",
)

# The curated table's name in a tables folder, and the scoring request table.
HEART_TABLE = "heart_records"
SCORING_TABLE = "scoring_requests"

# Seed and test share of the reproducible split; seed of the forest.
SPLIT_SEED = 42
TEST_RATIO = 0.25
MODEL_SEED = 101
# Minimum training accuracy for a model to be saved.
MIN_TRAIN_ACCURACY = 0.6
# Holdout F1 gain a challenger needs over the champion to be accepted.
PROMOTION_THRESHOLD = 0.02

# Measurement items of the raw extract behind each curated maximum:
# (feature, source table, item ids).
MEASUREMENT_ITEMS = (
    ("creatinine_max", "labevents", (7101, 7104)),
    ("glucose_max", "labevents", (7107, 7110)),
    ("ast_max", "labevents", (7113,)),
    ("alt_max", "labevents", (7116,)),
    ("HR_max", "chartevents", (8301,)),
    ("NBPs_max", "chartevents", (8305,)),
    ("NBPd_max", "chartevents", (8309,)),
    ("NBPm_max", "chartevents", (8313,)),
)

# Diagnosis code prefixes of myocardial infarction, per ICD version.
INFARCTION_PREFIXES = ((9, "410"), (10, "I21"))

# Admission attributes copied from a patient's latest admission.
ADMISSION_ATTRIBUTES = ("race", "marital_status", "admission_type", "insurance")
PATIENT_ATTRIBUTES = ("gender", "anchor_age", "anchor_year_group")
