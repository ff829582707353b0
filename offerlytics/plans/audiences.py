"""Are the differences that the reports show between genders and tenure cohorts larger than chance?"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlytics.functions.columns import round6
from offerlytics.operators.differences import RESULT, anova, chi_square, kruskal_wallis
from offerlytics.plans.event_view import Campaign
from offerlytics.session import materialize
from offerlytics.sources import schemas


def audience_difference_tests(campaign: Campaign) -> DataFrame:
    """Seven tests: gender against offer at each stage, spend and limit against tenure cohort (by F and by ranks).

    Accounts with a known positive credit limit count for the cohorts; rows of unknown gender,
    offer or cohort drop.  P-values are rounded to nine decimals.
    """
    attributes = ["gender", "credit_card_limit", "tenure_years"]
    rows = campaign.with_event_profile(campaign.events.select("account_id", "event", "offer_label", "amount"), attributes)
    # one pass over the events gives the counts per stage, offer and gender and the spend per account
    totals = materialize(rows.groupingSets(
        [["event", "offer_label", "gender"], ["account_id", "credit_card_limit", "tenure_years"]],
        "event", "offer_label", "account_id", *attributes).agg(
        F.count("*").alias("rows"), F.sum("amount").alias("amount"), (F.grouping("account_id") == 0).alias("per_account")))
    counts = totals.where(~F.col("per_account") & F.col("event").isin(*schemas.OFFER_STAGES) & F.col("offer_label").isNotNull())
    accounts = totals.where(F.col("per_account") & (F.col("credit_card_limit") > 0)).select(
        round6("amount").alias("spend"), F.col("credit_card_limit").alias("limit"), "tenure_years")
    found = [(f"gender_by_{stage}", "chi_square", chi_square(counts.where(F.col("event") == stage), "gender", "offer_label"))
             for stage in schemas.OFFER_STAGES]
    found += [(f"{value}_by_cohort", name, test(accounts, value, "tenure_years")) for value in ("spend", "limit")
              for name, test in (("anova", anova), ("kruskal_wallis", kruskal_wallis))]
    rows = [row.select(F.lit(question).alias("question"), F.lit(test).alias("test"), *RESULT) for question, test, row in found]
    return reduce(DataFrame.unionByName, rows).withColumn("p_value", F.round("p_value", 9))
