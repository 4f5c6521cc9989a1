"""Predicting from a hotel's early bookings whether validation will flag it.

For every published hotel with bookings, the features describe only its first
bookings in booking-time order (``date_time``, then id): how many there are,
how their check-ins spread, lead time, stay length, party size, channel mix,
and whether the early check-ins already show a gap in the band.  The label is
the hotel's outcome from validation over all of its bookings.

A logistic regression is trained with Spark ML on the hotels whose id hashes
into the training share and evaluated on the rest; every hotel is scored.

Early bookings are chosen with a rank limit per hotel, which Spark applies
inside each partition before the shuffle, so a very busy hotel contributes at
most ``early`` rows to any later step.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeguard.functions.dates import calendar_date
from lodgeguard.operators import gaps as gap_ops
from lodgeguard.operators import validation
from lodgeguard.session import checkpoint_root

FEATURES = [
    "early_bookings",
    "early_check_in_days",
    "early_span_days",
    "early_min_gap",
    "early_band_gap",
    "lead_days",
    "stay_days",
    "adults",
    "children",
    "mobile_share",
    "package_share",
    "distance_known_share",
]


def early_booking_features(bookings: DataFrame, hotels: DataFrame, early: int = 5,
                           min_gap: int = validation.MIN_GAP, max_gap: int = validation.MAX_GAP) -> DataFrame:
    """One row per published hotel with bookings: features of its first ``early`` bookings and its label."""
    order = Window.partitionBy(gap_ops.HOTEL_KEY).orderBy(F.col("date_time"), F.col(gap_ops.BOOKING_ID))
    # The rank limit comes before the join, so that it applies before any shuffle.
    first = (bookings.where(F.col(gap_ops.HOTEL_KEY).isNotNull())
             .withColumn("__rank", F.row_number().over(order)).where(F.col("__rank") <= early)
             .join(validation.published_ids(hotels), gap_ops.HOTEL_KEY, "left_semi"))
    ci = calendar_date(gap_ops.CHECK_IN)
    co = calendar_date("srch_co")
    booked = F.try_to_timestamp(F.col("date_time"), F.lit("yyyy-MM-dd HH:mm:ss")).cast("date")
    per_hotel = first.groupBy(gap_ops.HOTEL_KEY).agg(
        F.count(F.lit(1)).alias("early_bookings"),
        F.array_sort(F.collect_set(ci)).alias("__days"),
        F.avg(F.datediff(ci, booked)).alias("lead_days"),
        F.avg(F.datediff(co, ci)).alias("stay_days"),
        F.avg("srch_adults_cnt").alias("adults"),
        F.avg("srch_children_cnt").alias("children"),
        F.avg("is_mobile").alias("mobile_share"),
        F.avg("is_package").alias("package_share"),
        F.avg(F.col("orig_destination_distance").isNotNull().cast("int")).alias("distance_known_share"))
    days = F.col("__days")
    steps = F.transform(F.sequence(F.lit(1), F.greatest(F.size(days) - 1, F.lit(1))),
                        lambda i: F.datediff(F.element_at(days, i + 1), F.element_at(days, i)))
    gaps_between = F.when(F.size(days) > 1, steps).otherwise(F.array().cast("array<int>"))
    features = (per_hotel
                .withColumn("early_check_in_days", F.size(days))
                .withColumn("early_span_days",
                            F.when(F.size(days) > 0, F.datediff(F.element_at(days, -1), F.element_at(days, 1))))
                .withColumn("early_min_gap", F.array_min(gaps_between))
                .withColumn("early_band_gap", F.exists(gaps_between, lambda g: (g >= min_gap) & (g < max_gap))
                            .cast("int"))
                .drop("__days"))
    steps_all = gap_ops.check_in_steps(bookings)
    flagged = validation.flagged_hotel_ids(steps_all, hotels, min_gap, max_gap)
    labelled = (features.join(flagged.withColumn("label", F.lit(1.0)), gap_ops.HOTEL_KEY, "left")
                .withColumn("label", F.coalesce(F.col("label"), F.lit(0.0))))
    return labelled.fillna(0.0, subset=FEATURES)


def is_holdout(hotel_key: str = gap_ops.HOTEL_KEY, share: int = 5) -> F.Column:
    """True for the hotels (about one in ``share``) kept out of training, chosen by hashing the id."""
    return F.pmod(F.xxhash64(F.col(hotel_key)), F.lit(share)) == 0


def hotel_flag_prediction(bookings: DataFrame, hotels: DataFrame, early: int = 5) -> DataFrame:
    """Score every hotel: label, predicted flag, probability of a flag, and whether it was held out."""
    checkpoint_root(bookings.sparkSession)
    # One row per hotel, written once to the checkpoint folder: fitting and scoring read it three times.
    data = early_booking_features(bookings, hotels, early).withColumn("holdout", is_holdout()).checkpoint()
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    fitted = Pipeline(stages=[assembler, scaler, model]).fit(data.where(~F.col("holdout")))
    scored = fitted.transform(data)
    return scored.select(
        gap_ops.HOTEL_KEY,
        F.col("early_bookings").cast("bigint"),
        (F.col("label") > 0.5).alias("flagged"),
        (F.col("prediction") > 0.5).alias("predicted_flagged"),
        vector_to_array("probability").getItem(1).alias("flag_probability"),
        "holdout")
