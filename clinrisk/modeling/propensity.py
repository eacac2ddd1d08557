"""Propensity scores: how likely a patient with given traits is a case."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinrisk.functions import strip
from clinrisk.operators.cleaning import median_values
from clinrisk.operators.encoding import indicators, observed_levels

#: Stands for a missing value; no stripped text equals it.
_MISSING = " "


def propensity_scores(rows: DataFrame, numeric: str, categorical: Sequence[str], label: str) -> DataFrame:
    """Add ``score``: the probability of label 1 by an unpenalised logistic regression
    on one number and the levels of text columns.

    Text is compared without surrounding white space and in upper case; a missing
    value is a level of its own, and a missing number gets the median.
    """
    median = median_values(rows, [numeric])[numeric] or 0.0
    levels = {f"_{c}": F.coalesce(F.upper(strip(c)), F.lit(_MISSING)) for c in categorical}
    prepared = rows.withColumns({**levels, "_number": F.coalesce(F.col(numeric).cast("double"), F.lit(median))})
    observed = observed_levels(prepared, list(levels))
    arrays = [indicators(c, own[1:]) for c, own in observed.items() if own[1:]]
    vector = array_to_vector(F.concat(F.array(F.col("_number") / 100), *arrays))
    ready = prepared.withColumns({"_vector": vector, "_label": (F.col(label) == 1).cast("double")})
    model = LogisticRegression(featuresCol="_vector", labelCol="_label", probabilityCol="_probability", predictionCol="_prediction",
                               rawPredictionCol="_raw", maxIter=300, tol=1e-9).fit(ready)
    return model.transform(ready).select(*rows.columns, vector_to_array("_probability")[1].alias("score"))
