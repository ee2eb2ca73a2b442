"""Learning the processor's fraud-suspicion marker and scoring every current card record.

Training and scoring run on Spark MLlib (JVM-side). The holdout is about a fifth
of labelled ids chosen by a hash of the id, so it is independent of label and
features and identical in every run. The fitted pipeline is saved for reuse and
its holdout ROC area is stored beside it.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

c = F.col

CATEGORICAL = ["card_transaction_type", "card_transaction_status", "merchant_category_code", "merchant_country_code",
               "authorization_currency_code", "account_type"]
NUMERIC = ["log_amount", "is_foreign_merchant", "is_foreign_currency", "local_hour", "is_cleared", "has_merchant"]
HOLDOUT_BUCKETS = 5


def in_holdout(card_id: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(card_id), F.lit(HOLDOUT_BUCKETS)) == 0


def fraud_features(current_cards: DataFrame, accounts: DataFrame) -> DataFrame:
    """Model inputs per current card record (cleaned), with label (1, 0 or null) and holdout flag."""
    acc = accounts.select("account_id", "account_type")
    amount = F.coalesce(c("settlement_amount"), c("authorization_amount")).cast("double")
    return current_cards.join(acc, "account_id", "left").select(
        "card_transaction_id",
        *[F.when(c(n).isNull() | (F.trim(c(n)) == F.lit("")), F.lit("NONE")).otherwise(c(n)).alias(n) for n in CATEGORICAL],
        F.log1p(F.abs(amount)).alias("log_amount"),
        (F.coalesce(c("merchant_country_code"), F.lit("AU")) != F.lit("AU")).cast("double").alias("is_foreign_merchant"),
        (F.coalesce(c("authorization_currency_code"), F.lit("AUD")) != F.lit("AUD")).cast("double").alias("is_foreign_currency"),
        F.hour("authorization_at").cast("double").alias("local_hour"),
        c("cleared_at").isNotNull().cast("double").alias("is_cleared"),
        c("merchant_name_clean").isNotNull().cast("double").alias("has_merchant"),
        F.when(c("fraud_indicator") == "Y", F.lit(1.0)).when(c("fraud_indicator") == "N", F.lit(0.0)).alias("label"),
        in_holdout(c("card_transaction_id")).alias("in_holdout"),
    )


def fraud_pipeline() -> Pipeline:
    idx = [StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{n}_idx" for n in CATEGORICAL], handleInvalid="keep")]
    ohe = OneHotEncoder(inputCols=[f"{n}_idx" for n in CATEGORICAL], outputCols=[f"{n}_vec" for n in CATEGORICAL], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{n}_vec" for n in CATEGORICAL] + NUMERIC, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0, maxIter=100,
                            weightCol="weight")
    return Pipeline(stages=[*idx, ohe, vec, lr])


def train_fraud_model(features: DataFrame) -> PipelineModel:
    """Fit on labelled, non-holdout rows; positives are up-weighted to balance the classes."""
    train = features.where(c("label").isNotNull() & ~c("in_holdout"))
    counts = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    pos, neg = counts.get(1.0, 0), counts.get(0.0, 0)
    w = float(neg) / pos if pos else 1.0
    weighted = train.withColumn("weight", F.when(c("label") == 1.0, F.lit(w)).otherwise(F.lit(1.0)))
    return fraud_pipeline().fit(weighted)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features.withColumn("weight", F.lit(1.0)))
    return scored.select("card_transaction_id", vector_to_array("probability")[1].alias("fraud_score"), "in_holdout", "label")


def holdout_auc(scored: DataFrame) -> float | None:
    hold = scored.where(c("in_holdout") & c("label").isNotNull())
    if hold.where(c("label") == 1.0).limit(1).count() == 0:
        return None
    ev = BinaryClassificationEvaluator(rawPredictionCol="fraud_score", labelCol="label", metricName="areaUnderROC")
    return ev.evaluate(hold)


def fraud_suspicion_model(spark: SparkSession, current_cards: DataFrame, accounts: DataFrame, root: str) -> DataFrame:
    """Train, save the model and its holdout ROC area under ``root``, and score every current record.

    The feature table is written once and read back, so fitting, scoring and
    evaluation do not each recompute the current-record reduction of the feed.
    """
    fraud_features(current_cards, accounts).write.mode("overwrite").parquet(os.path.join(root, "features"))
    features = spark.read.parquet(os.path.join(root, "features"))
    model = train_fraud_model(features)
    model.write().overwrite().save(os.path.join(root, "model"))
    scored = score(PipelineModel.load(os.path.join(root, "model")), features)
    auc = holdout_auc(scored)
    spark.createDataFrame([(auc,)], "holdout_roc_auc double").write.mode("overwrite").parquet(os.path.join(root, "metrics"))
    return scored.select("card_transaction_id", "fraud_score", "in_holdout")
