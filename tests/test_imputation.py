"""Graduation-year imputation: held-out accuracy and the allowed range."""

from pyspark.sql import functions as F

from recordweave.plans import imputation
from recordweave.sources.tables import SourceTables


def test_holdout_error_within_one_year(spark, sf001):
    feats = imputation.graduation_features(SourceTables(spark, sf001)).filter(F.col("label_year").isNotNull())
    train, test = feats.randomSplit([0.8, 0.2], seed=11)
    model = imputation.fit_graduation_model(train)
    pred = imputation.predict_graduation_year(model, test)
    mae = pred.select(F.avg(F.abs(F.col("predicted_year") - F.col("label_year")))).first()[0]
    assert mae <= 1.0


def test_predictions_cover_missing_members_in_range(spark, sf001):
    out = imputation.graduation_year_imputation(spark, sf001)
    t = SourceTables(spark, sf001)
    feats = imputation.graduation_features(t)
    missing = feats.filter(F.col("label_year").isNull())
    j = out.join(missing.withColumnRenamed("pidm", "StudentID"), "StudentID")
    assert out.count() == missing.count() == j.count()
    bad = j.filter((F.col("predicted_year") < F.col("birth_year") + 14) | (F.col("predicted_year") > F.col("birth_year") + 30))
    assert bad.count() == 0
