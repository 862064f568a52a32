"""Which SIP investors are about to stop paying, learned from how earlier ones behaved.

Time is cut into periods of ninety days that end with the latest SIP.  Whoever paid in one
period and not in the next has lapsed.  How often that happens depends on how long ago the
last payment was and how many payments the period holds; the share of lapses among alike
investors of the four periods before is the forecast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERIOD_DAYS = 90
PERIODS_LEARNED = 4
RECENCY_DAYS = 10
MOST_PAYMENTS = 4
# Weight of the overall share of lapses, in investors, when a group is small.
PRIOR_WEIGHT = 10


def sip_lapse_forecast(txn: DataFrame) -> DataFrame:
    """Chance that each active SIP investor makes no payment in the next ninety days.

    There is a forecast as of the latest SIP date, and one as of ninety days before whose
    outcome is known (``lapsed``).  Each learns only from outcomes known at its date; before
    there are any, the chance is one half.
    """
    sips = txn.filter(F.col("transaction_type") == "SIP").select("investor_id", "transaction_date")
    end = sips.agg(F.max("transaction_date")).scalar()
    age = F.datediff(end, "transaction_date")
    # Period 0 is the latest; the periods needed are those scored, those learned from and their outcomes.
    active = (sips.select("investor_id", age.alias("age"), F.floor(age / PERIOD_DAYS).cast("int").alias("period"))
              .filter(F.col("period") <= PERIODS_LEARNED + 1)
              .groupBy("investor_id", "period")
              .agg(F.min("age").alias("age"), F.count_distinct("age").alias("payments")))
    next_period = F.lag("period").over(Window.partitionBy("investor_id").orderBy("period"))
    known = active.select(
        "investor_id", "period",
        F.floor((F.col("age") - F.col("period") * PERIOD_DAYS) / RECENCY_DAYS).alias("recency"),
        F.least("payments", F.lit(MOST_PAYMENTS)).alias("payments"),
        F.when(F.col("period") > 0, ~next_period.eqNullSafe(F.col("period") - 1)).alias("lapsed"))
    groups = (known.withColumnRenamed("period", "learned")
              .withColumn("period", F.explode(F.array(F.lit(0), F.lit(1))))
              .filter((F.col("learned") > F.col("period")) & (F.col("learned") <= F.col("period") + PERIODS_LEARNED))
              .groupBy("period", "recency", "payments")
              .agg(F.count_if("lapsed").alias("lapses"), F.count(F.lit(1)).alias("investors")))
    overall = groups.groupBy("period").agg((F.sum("lapses") / F.sum("investors")).alias("share"))
    # Both tables are bounded by the number of recency and payment classes.
    scored = (known.filter(F.col("period") <= 1)
              .join(F.broadcast(groups), ["period", "recency", "payments"], "left")
              .join(F.broadcast(overall), "period", "left"))
    chance = ((F.coalesce("lapses", F.lit(0)) + PRIOR_WEIGHT * F.coalesce("share", F.lit(0.5)))
              / (F.coalesce("investors", F.lit(0)) + PRIOR_WEIGHT))
    return scored.select("investor_id", F.date_sub(end, F.col("period") * PERIOD_DAYS).alias("as_of"),
                         chance.alias("lapse_probability"), "lapsed")
