"""Preparation, training, the gate and the saved bundle on the sf0.01 tables."""

import pytest
from pyspark.sql import functions as F

from clinrisk.modeling.bundle import Bundle, Registry
from clinrisk.modeling.models import ForestSettings, fit_forest, score
from clinrisk.modeling.preprocessing import Preprocessing
from clinrisk.operators.metrics import GateError, accuracy, roc_auc
from clinrisk.plans import training as stages
from clinrisk.session import read_table
from clinrisk.sources.feature_tables import feature_names
from clinrisk.spec import HEART

SMALL = ForestSettings(num_trees=20, max_depth=5)


@pytest.fixture(scope="module")
def prepared(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("training"))
    layout = stages.TrainingLayout(root)
    stages.ingest_split(read_table(spark, sf001, "heart_records"), layout)
    stages.validation_stage(spark, layout)
    return layout, stages.transform_stage(spark, layout)


def test_feature_tables_share_one_schema(prepared):
    _, out = prepared
    assert feature_names(out.train) == feature_names(out.test) == out.preprocessing.feature_names
    n = len(out.preprocessing.feature_names)
    assert out.train.where(F.size("features") != n).count() == 0
    assert out.train.where(F.exists("features", lambda x: x.isNull())).count() == 0
    scaled = out.train.select(F.slice("features", 1, 9).alias("s")).select(F.explode("s").alias("v"))
    r = scaled.agg(F.min("v"), F.max("v")).first()
    assert r[0] == 0.0 and r[1] == 1.0


def test_preprocessing_reloads_and_reproduces_train(spark, prepared):
    layout, out = prepared
    again = Preprocessing.load(spark, HEART, layout.preprocessing)
    assert sorted(again.to_rows()) == sorted(out.preprocessing.to_rows())
    fenced = spark.read.parquet(f"{layout.work}/imputed_train")
    ids = out.train.select(HEART.key)
    rebuilt = again.features(fenced.join(ids, HEART.key), [HEART.key])
    diff = rebuilt.join(out.train.select(HEART.key, F.col("features").alias("f2")), HEART.key)
    assert diff.where(F.col("features") != F.col("f2")).count() == 0 and diff.count() == out.train.count()


def test_forest_accuracy_and_bundle_round_trip(spark, prepared):
    layout, out = prepared
    model = fit_forest(out.train, SMALL)
    scored = score(model, out.test, [HEART.key, "label"])
    assert accuracy(scored) >= 0.75
    assert scored.where((F.col("risk_score") > 0.5) != (F.col("prediction") == 1)).count() == 0
    assert roc_auc(scored, "label", "risk_score").first().auc >= 0.8
    Bundle(out.preprocessing, model).save(spark, f"{layout.root}/small_bundle")
    bundle = Bundle.load(spark.newSession(), HEART, f"{layout.root}/small_bundle")
    raw = stages.read_csv_text(spark, layout.test_csv)
    rescored = bundle.score_raw(raw, [HEART.key]).select(HEART.key, F.col("prediction").alias("p2"))
    joined = scored.join(rescored, HEART.key)
    assert joined.count() == scored.count() and joined.where(F.col("prediction") != F.col("p2")).count() == 0
    assert bundle.score_raw(raw, [HEART.key]).count() == raw.count()


def test_promotion_needs_a_clear_gain(spark, prepared):
    layout, out = prepared
    bundle = Bundle(out.preprocessing, fit_forest(out.train, SMALL))
    registry = Registry(spark, f"{layout.root}/registry")
    registry.publish(bundle, 1)
    bundle.save(spark, f"{layout.root}/same")
    raw = stages.read_csv_text(spark, layout.test_csv)
    same = stages.promote(spark, registry, f"{layout.root}/same", raw, out.test).first()
    assert same.gain == 0 and not same.accepted and same.test_rows == out.test.count()
    assert registry.current(HEART)[0] == 1
    assert stages.promote(spark, registry, f"{layout.root}/same", raw, out.test, threshold=-0.1).first().accepted
    assert registry.current(HEART)[0] == 2


def test_forest_does_not_depend_on_row_order(prepared):
    _, out = prepared
    risks = []
    for order in (F.col(HEART.key), F.md5(HEART.key)):
        shuffled = out.train.repartition(3, order).sortWithinPartitions(order)
        scored = score(fit_forest(shuffled, SMALL), out.test, [HEART.key])
        risks.append(sorted((r[HEART.key], r.risk_score) for r in scored.collect()))
    assert risks[0] == risks[1]


def test_training_run_without_fences_keeps_more_rows(spark, sf0001, tmp_path):
    docs = read_table(spark, sf0001, "heart_records")
    with_fences, without = (stages.training_run(spark, docs, stages.TrainingLayout(f"{tmp_path}/{fence}"), settings=SMALL, fence=fence).first()
                            for fence in (True, False))
    assert without.train_rows > with_fences.train_rows and without.test_rows == with_fences.test_rows
    assert with_fences.train_accuracy >= 0.6


def test_gate_saves_nothing_when_failing(spark, prepared, tmp_path):
    layout, out = prepared
    failing = stages.TrainingLayout(str(tmp_path))
    for src, dst in ((layout.features_train, failing.features_train), (layout.features_test, failing.features_test)):
        spark.read.parquet(src).write.parquet(dst)
    with pytest.raises(GateError):
        stages.train_stage(spark, failing, out.preprocessing, SMALL, threshold=1.01)
    assert not (tmp_path / "bundle").exists()


def test_validation_failure_stops_the_run(spark, sf0001, tmp_path):
    layout = stages.TrainingLayout(str(tmp_path))
    docs = read_table(spark, sf0001, "heart_records").withColumnRenamed("race", "ethnicity")
    with pytest.raises(stages.ValidationError, match="ethnicity|race"):
        stages.training_run(spark, docs, layout, settings=SMALL)
    report = spark.read.json(layout.report).first()
    assert report.validation_status is False and "race" in report.message
    assert not (tmp_path / "transform").exists()
