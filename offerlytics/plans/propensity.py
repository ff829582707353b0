"""Completion propensity: how likely is a customer to complete an offer they received?

Pairs are (account, offer) with a receipt of a catalog offer; the label says
whether the pair has a completion.  Features come only from the account's
current profile and the offer's catalog row, never from the account's events.

Scores are cross-fitted: pairs are split into ``folds`` by a hash of the
account id, and each fold is scored by a model fitted on the other folds, so
no pair's score ever depends on its own label (nor on other offers of the
same customer).  Models are Spark ML pipelines, trained and applied on the
cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlytics.plans.event_view import Campaign
from offerlytics.session import materialize

GENDER_LEVELS = ["M", "F", "O", "NI"]


def received_pairs(campaign: Campaign) -> DataFrame:
    """(account_id, offer_id, label) for every received catalog offer; label 1 when completed."""
    offer_rows = campaign.events.where(
        F.col("offer_type").isNotNull() & F.col("event").isin("offer_received", "offer_completed"))
    pairs = offer_rows.groupBy("account_id", "offer_id").agg(
        F.max(F.col("event") == "offer_received").alias("_received"),
        F.max(F.col("event") == "offer_completed").alias("_completed"))
    return pairs.where("_received").select(
        "account_id", "offer_id", F.col("_completed").cast("int").alias("label"))


def pair_features(pairs: DataFrame, campaign: Campaign) -> DataFrame:
    """Profile and catalog attributes of each pair as numeric columns, missing values flagged."""
    prof = campaign.profiles.select("account_id", "gender", "age", "credit_card_limit",
                                    "tenure_years", "tenure_days")
    offers = campaign.catalog.select("offer_id", "offer_label")
    df = pairs.join(prof, "account_id", "left").join(offers, "offer_id")
    limit = F.when(F.col("credit_card_limit") > 0, F.col("credit_card_limit"))
    age = F.col("age").cast("double")
    days = F.col("tenure_days").cast("double")
    cols = [
        *[F.coalesce((F.col("gender") == g).cast("double"), F.lit(0.0)).alias(f"g_{g}")
          for g in GENDER_LEVELS],
        F.col("gender").isNull().cast("double").alias("g_missing"),
        F.coalesce(F.log(limit), F.lit(0.0)).alias("log_limit"),
        limit.isNull().cast("double").alias("no_limit"),
        F.coalesce(age, F.lit(0.0)).alias("age"),
        F.coalesce(age * age / F.lit(100.0), F.lit(0.0)).alias("age_sq"),
        age.isNull().cast("double").alias("no_age"),
        F.coalesce(days, F.lit(0.0)).alias("tenure_days"),
        F.coalesce(F.log1p(F.greatest(days, F.lit(0.0))), F.lit(0.0)).alias("log_tenure_days"),
        F.coalesce(F.col("tenure_years").cast("double"), F.lit(0.0)).alias("tenure_years"),
        days.isNull().cast("double").alias("no_tenure"),
    ]
    return df.select("account_id", "offer_id", "offer_label", "label", *cols)


FEATURES = [*[f"g_{g}" for g in GENDER_LEVELS], "g_missing", "log_limit", "no_limit", "age", "age_sq",
            "no_age", "tenure_days", "log_tenure_days", "tenure_years", "no_tenure"]


def completion_propensity(campaign: Campaign, folds: int = 3, max_iter: int = 100,
                          reg_param: float = 0.0, seed: int = 7, tol: float = 1e-4) -> DataFrame:
    """Cross-fitted completion probability for each received (account, offer) pair.

    The model is a logistic regression on the catalog offer (one-hot of its label) and the
    customer's profile attributes (gender, log limit, age and its square,
    tenure), fitted with Spark ML; logistic regression keeps the scores
    calibrated to observed completion rates.
    """
    data = pair_features(received_pairs(campaign), campaign).withColumn(
        "_fold", F.pmod(F.xxhash64("account_id", F.lit(seed)), F.lit(folds)).cast("int"))
    # Offers are numbered by the catalog, so the vectors are built once for all folds.
    # Every fit and every scoring pass reads them again: keep them in the shared folder.
    offers = Pipeline(stages=[
        StringIndexer(inputCol="offer_label", outputCol="_offer_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_offer_ix"], outputCols=["_offer_vec"], handleInvalid="keep"),
    ]).fit(campaign.catalog.select("offer_label"))
    assembler = VectorAssembler(inputCols=["_offer_vec", *FEATURES], outputCol="features")
    data = materialize(assembler.transform(offers.transform(data)).select(
        "account_id", "offer_id", "label", "_fold", "features"))
    model = LogisticRegression(labelCol="label", featuresCol="features", maxIter=max_iter, regParam=reg_param, tol=tol)
    scored = None
    for k in range(folds):
        fitted = model.fit(data.where(F.col("_fold") != k))
        part = fitted.transform(data.where(F.col("_fold") == k)).select(
            "account_id", "offer_id", "label", vector_to_array("probability")[1].alias("score"))
        scored = part if scored is None else scored.unionByName(part)
    return scored.select("account_id", "offer_id", F.col("label").cast("int").alias("label"),
                         F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("score"))).alias("score"))
