"""Gains that redemptions realised, with the oldest purchases sold first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navlytics.operators.positions import priced_trades

# Pieces of fewer units come from rounding.
LEAST_PIECE = 1e-4


def realised_gains(txn: DataFrame, nav: DataFrame) -> DataFrame:
    """One row per redemption and purchase it takes units from, first in, first out.

    An investor's purchases of a fund lie one after another on a line of units.  The units
    that redemptions could take so far mark a second division of the same line, so every
    stretch between two marks belongs to one purchase and one redemption.  Running totals
    and one sort find all stretches; purchases and redemptions are never paired up.
    Redeemed units that no earlier purchase covers give a row without a purchase.
    """
    holder = Window.partitionBy("investor_id", "amfi_code")
    in_time = holder.orderBy("date", "transaction_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    units = F.col("amount_inr") / F.col("nav")
    trades = (priced_trades(txn, nav, "inner", "transaction_id").withColumn("units", units)
              .withColumns({"bought": F.sum(F.when(~F.col("sold"), units).otherwise(0.0)).over(in_time),
                            "asked": F.sum(F.when(F.col("sold"), units).otherwise(0.0)).over(in_time)})
              # Redemptions take no more than was bought before them; what they miss is lost for good.
              .withColumn("taken", F.col("asked") + F.least(F.lit(0.0), F.min(F.col("bought") - F.col("asked")).over(in_time)))
              .withColumn("covered", F.col("taken") - F.lag("taken", 1, 0.0).over(holder.orderBy("date", "transaction_id"))))

    trade = F.struct("transaction_id", "date", "nav")
    marks = (trades.withColumn("mark", F.when(F.col("sold"), F.col("taken")).otherwise(F.col("bought")))
             .withColumns({"purchase": F.when(~F.col("sold"), trade),
                           "redemption": F.when(F.col("sold") & (F.col("covered") > 0), trade)}))
    # Going down the line, the last mark of either kind is the end of the trade one is in.
    downwards = holder.orderBy(F.desc("mark"), F.desc("date"), F.desc("transaction_id"))
    so_far = downwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = marks.withColumns({
        "purchase": F.last("purchase", ignorenulls=True).over(so_far),
        "seller": F.last("redemption", ignorenulls=True).over(so_far),
        "length": F.col("mark") - F.lead("mark", 1, 0.0).over(downwards)})

    def piece(redemption: Column, purchase: Column, size: Column) -> Column:
        return F.struct(redemption.alias("redemption"), purchase.alias("purchase"), size.alias("units"))

    nothing = F.lit(None).cast(marks.schema["purchase"].dataType)
    missing = F.when(F.col("sold"), F.col("units") - F.col("covered")).otherwise(0.0)
    pieces = F.filter(F.array(piece(F.col("seller"), F.col("purchase"), F.col("length")), piece(trade, nothing, missing)),
                      lambda p: (p["units"] >= LEAST_PIECE) & p["redemption"].isNotNull())
    proceeds, cost = F.col("units") * F.col("redemption.nav"), F.col("units") * F.col("purchase.nav")
    return stretches.select("investor_id", "amfi_code", F.inline(pieces)).select(
        "investor_id", "amfi_code",
        F.col("redemption.transaction_id").alias("redemption_id"), F.col("redemption.date").alias("redemption_date"),
        F.col("purchase.transaction_id").alias("purchase_id"), F.col("purchase.date").alias("purchase_date"),
        "units", proceeds.alias("proceeds"), cost.alias("cost"), (proceeds - cost).alias("gain"),
        F.datediff("redemption.date", "purchase.date").alias("held_days"))
