"""Refund matching. Silver drops negative fares but keeps their charges, overstating revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.numeric import amount_total, nan_to_null
from tripflow.operators.cleaning import clean_trips
from tripflow.operators.joins import lookup_join
from tripflow.operators.ordering import with_row_number
from tripflow.operators.rollups import group_by_day
from tripflow.schemas import DROPOFF, PICKUP
from tripflow.scratch import leaves_only_its_result, materialize

# A refund matches its original charge on these columns and the absolute fare.
REFUND_KEY = (PICKUP, DROPOFF, "vendorid", "pulocationid", "dolocationid")


@leaves_only_its_result
def match_refunds(trips: DataFrame) -> DataFrame:
    """Pair each refund with the charge it cancels. Unmatched refunds get null charge columns.

    Within a match key, the n-th refund is paired with the n-th charge. Matching on row number
    keeps the pairing one-to-one even when a trip is duplicated.
    """
    fare = F.col("fare_amount")
    match_key = (*REFUND_KEY, "fare")
    transactions = trips.filter((fare != 0) & ~F.isnan(fare)).select(
        *REFUND_KEY,
        F.abs(fare).alias("fare"),
        (fare < 0).alias("is_refund"),
        "row_seq",
        nan_to_null("total_amount").alias("amount"),
    )
    # The hash only prefilters charges that have no refund; pairing uses the actual key values.
    hashed = transactions.withColumn("ride_hash", F.xxhash64(*match_key))
    refund_hashes = hashed.filter("is_refund").select("ride_hash").distinct()
    candidates = materialize(
        lookup_join(hashed, refund_hashes, ["ride_hash"], "left_semi")
    )
    numbered = with_row_number(candidates, [*match_key, "is_refund"], "row_seq")
    conditions = {"refund": F.col("is_refund"), "charge": ~F.col("is_refund")}
    pairs = numbered.groupBy(*match_key, "position").agg(
        *(
            F.max(F.when(condition, F.col(column))).alias(f"{prefix}_{suffix}")
            for prefix, condition in conditions.items()
            for column, suffix in (("row_seq", "seq"), ("amount", "amount"))
        )
    )
    return pairs.filter(F.col("refund_seq").isNotNull()).drop(*match_key, "position")


def compute_net_daily_revenue(trips: DataFrame) -> DataFrame:
    """Return silver revenue per pickup date, before and after excluding refunded charges."""
    refunded_charges = (
        match_refunds(trips).selectExpr("charge_seq AS row_seq", "refund_seq").dropna()
    )
    silver = clean_trips(trips).select("row_seq", PICKUP, "total_amount")
    is_refunded = F.col("refund_seq").isNotNull()
    amount = F.col("total_amount")
    return group_by_day(
        lookup_join(silver, refunded_charges, ["row_seq"], "left", stored=True)
    ).agg(
        amount_total(amount).alias("silver_revenue"),
        F.count_if(is_refunded).alias("refunded_trips"),
        amount_total(F.when(is_refunded, amount)).alias("refunded_revenue"),
        amount_total(F.when(~is_refunded, amount)).alias("net_revenue"),
    )
