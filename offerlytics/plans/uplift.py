"""How much extra profit does one more offer cause per customer?

The exposure report shows descriptive means per number of offers received;
customers who receive more offers may differ in ways that also drive profit.
This estimate compares customers only within strata of similar profiles
(gender, tenure cohort, credit-limit band and age band): the fixed-effects
least-squares slope of account profit on offers received,

    beta = sum_s (n_s - 1) cov_s(k, profit) / sum_s (n_s - 1) var_s(k),

with a heteroskedasticity-robust (HC0) standard error from a second pass over
the within-stratum residuals.  Both passes are grouped aggregates, so the
work is distributed by stratum and no stratum is ever collected.  The
unadjusted slope is reported beside it for comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlytics.plans.accounts import account_scorecard
from offerlytics.plans.event_view import Campaign
from offerlytics.session import materialize

LIMIT_BAND = 20_000.0  # width of a credit-limit band
AGE_BAND = 10  # width of an age band, in years


def exposure_strata(campaign: Campaign) -> DataFrame:
    """Per account: offers received (k), total profit and a profile stratum key."""
    card = account_scorecard(campaign, include_profit=True).select(
        "account_id", F.col("offer_received").cast("double").alias("k"), "profit")
    prof = campaign.with_profile(card, ["gender", "tenure_years", "credit_card_limit", "age"])
    limit_band = F.when(F.col("credit_card_limit") > 0,
                        F.floor(F.col("credit_card_limit") / F.lit(LIMIT_BAND)).cast("string"))
    stratum = F.concat_ws("|", F.coalesce(F.col("gender"), F.lit("?")),
                          F.coalesce(F.col("tenure_years").cast("string"), F.lit("?")),
                          F.coalesce(limit_band, F.lit("?")),
                          F.coalesce(F.floor(F.col("age") / F.lit(AGE_BAND)).cast("string"), F.lit("?")))
    return prof.select("account_id", "k", "profit", F.coalesce(F.col("gender"), F.lit("?")).alias("gender"),
                       stratum.alias("stratum"))


def _fe_estimate(acc: DataFrame, by: list[str]) -> DataFrame:
    moments = acc.groupBy(*by, "stratum").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("k").alias("_mk"), F.avg("profit").alias("_my"),
        F.coalesce(F.covar_samp("k", "profit"), F.lit(0.0)).alias("_c"),
        F.coalesce(F.var_samp("k"), F.lit(0.0)).alias("_v"))
    w = F.col("_n") - F.lit(1)
    est = moments.groupBy(*by).agg(
        F.sum("_n").alias("accounts"),
        F.count(F.when(F.col("_v") > 0, 1)).alias("strata"),
        F.try_divide(F.sum(w * F.col("_c")), F.sum(w * F.col("_v"))).alias("uplift_per_offer"),
        F.sum(w * F.col("_v")).alias("_sxx"))
    # residual pass for the robust standard error (without groups, est is a single row)
    resid = acc.join(moments.select(*by, "stratum", "_mk", "_my"), [*by, "stratum"]).join(
        est.select(*by, "uplift_per_offer"), by) if by else acc.join(
        moments.select("stratum", "_mk", "_my"), "stratum").crossJoin(est.select("uplift_per_offer"))
    dk = F.col("k") - F.col("_mk")
    e = (F.col("profit") - F.col("_my")) - F.col("uplift_per_offer") * dk
    meat = resid.groupBy(*by).agg(F.sum(dk * dk * e * e).alias("_meat"))
    naive = acc.groupBy(*by).agg(F.try_divide(F.covar_samp("k", "profit"), F.var_samp("k")).alias("naive_slope"),
                                 F.avg("k").alias("mean_offers"))
    out = est.join(meat, by).join(naive, by) if by else est.crossJoin(meat).crossJoin(naive)
    se = F.when(F.col("_sxx") > 0, F.sqrt(F.col("_meat")) / F.col("_sxx"))
    return out.select(*by, "accounts", "strata", "mean_offers", "uplift_per_offer", se.alias("std_error"),
                      "naive_slope")


def uplift_by_exposure(campaign: Campaign) -> DataFrame:
    """Estimated extra profit per additional offer received, overall and per gender."""
    acc = materialize(exposure_strata(campaign))
    overall = _fe_estimate(acc, []).select(F.lit("overall").alias("segment"), "*")
    per_gender = _fe_estimate(acc.where(F.col("gender") != "?"), ["gender"]).select(
        F.concat(F.lit("gender="), F.col("gender")).alias("segment"), "*").drop("gender")
    return overall.unionByName(per_gender)
