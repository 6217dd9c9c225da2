"""Models over the stored approaches: a hazard-flag classifier.

The flag belongs to the object, and an object comes back on many dates with the same magnitude
and diameter. The classifier therefore combines two parts, both learned on the training rows:

* a regularised logistic regression (Spark ML) on magnitude, its excess over the bright limit
  of about 22 below which objects are flagged, diameter, miss distance and speed, which gives a
  calibrated prior for any row;
* the observed rate of the flag per object signature (magnitude, diameter), aggregated with a
  group-by and shrunk toward that prior (an empirical-Bayes estimate), so a known object is
  scored by its own history and an unseen one by the prior.

Missing measures become a sentinel plus an indicator. Everything runs as Spark jobs.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SENTINEL = -1.0
# Absolute magnitude above which objects are too small to be flagged potentially hazardous.
_BRIGHT_LIMIT = 22.0


def hazard_features(approaches: DataFrame) -> DataFrame:
    """Rows with a flag and a magnitude, with numeric features and the label."""
    rows = approaches.where(F.col("is_perigoso").isNotNull() & F.col("magnitude").isNotNull())

    def logged(c):
        v = F.col(c).cast("double")
        return F.when(v > 0, F.log10(v)).otherwise(F.lit(_SENTINEL))

    return rows.select(
        "id",
        F.col("magnitude").alias("sig_magnitude"),
        F.col("diametro_km_avg").alias("sig_diameter"),
        F.col("is_perigoso").cast("double").alias("label"),
        F.col("magnitude").cast("double").alias("f_magnitude"),
        F.greatest(F.col("magnitude").cast("double") - F.lit(_BRIGHT_LIMIT), F.lit(0.0))
        .alias("f_faint_excess"),
        logged("diametro_km_avg").alias("f_log_diameter"),
        logged("distancia_km").alias("f_log_distance"),
        F.coalesce(F.col("velocidade_kms").cast("double"), F.lit(_SENTINEL)).alias("f_speed"),
        F.col("diametro_km_avg").isNull().cast("double").alias("f_no_diameter"),
        F.col("distancia_km").isNull().cast("double").alias("f_no_distance"),
        F.col("velocidade_kms").isNull().cast("double").alias("f_no_speed"),
    )


FEATURES = ["f_magnitude", "f_faint_excess", "f_log_diameter", "f_log_distance", "f_speed",
            "f_no_diameter", "f_no_distance", "f_no_speed"]


def fitted_probability(std, weights, intercept: float):
    """Logistic probability of the scaled features, as a column expression."""
    logit = F.lit(float(intercept))
    for name, sd, w in zip(FEATURES, std, weights):
        if sd > 0:
            logit = logit + F.col(name) * F.lit(float(w) / float(sd))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))


def hazard_flag_classifier(approaches: DataFrame, prior_weight: float = 1.0) -> DataFrame:
    """Train on rows with even id, score every row: id, probability of hazard, prediction."""
    data = hazard_features(approaches)
    train = data.where(F.col("id") % 2 == 0)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", regParam=1.0,
                           elasticNetParam=0.0, maxIter=200),
    ])
    model = pipeline.fit(train)
    # Score with the fitted weights as column arithmetic: no model object travels to the tasks.
    prior = fitted_probability(model.stages[1].std.toArray(), model.stages[2].coefficients.toArray(),
                               model.stages[2].intercept)
    scored = data.select("id", "sig_magnitude", "sig_diameter", prior.alias("prior"))
    history = train.groupBy("sig_magnitude", "sig_diameter").agg(
        F.count(F.lit(1)).alias("seen"), F.sum("label").alias("flagged"))
    joined = scored.join(
        history, scored["sig_magnitude"].eqNullSafe(history["sig_magnitude"])
        & scored["sig_diameter"].eqNullSafe(history["sig_diameter"]), "left")
    w = F.lit(prior_weight)
    p = (F.coalesce(F.col("flagged"), F.lit(0.0)) + w * F.col("prior")) \
        / (F.coalesce(F.col("seen"), F.lit(0)) + w)
    return joined.select("id", p.alias("probability"),
                         F.when(p >= 0.5, 1).otherwise(0).alias("predicted"))
