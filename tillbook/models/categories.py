"""Predict a product's category from its name and price using naive Bayes.

The model consists only of counts, so subtracting a product's own contribution gives a leave-one-out
model. Every labelled product therefore gets a held-out prediction from a single fit.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    concat,
    count,
    explode,
    floor,
    lit,
    log,
    log1p,
    log2,
    min_by,
    regexp_extract_all,
    struct,
    when,
)

from tillbook.functions.text import fold
from tillbook.plans.joins import skew_safe_join
from tillbook.plans.staging import stage

# Every product has this feature, so every category is a candidate even for an unseen name.
_BIAS_FEATURE = "*"
# Weight of a feature's frequency within a category relative to its frequency across all products.
_SMOOTHING_STRENGTH = 20.0


def predict_categories(products: DataFrame, min_labelled: int = 10) -> DataFrame:
    """Return each product's `category` and `predicted_category`, which is null if too few products are labelled."""
    labelled = products.filter(col("category").isNotNull())
    labelled_count = labelled.count()
    if labelled_count < max(min_labelled, 2):
        return products.select(
            "product_id",
            "category",
            lit(None).cast("string").alias("predicted_category"),
        )

    is_labelled = col("category").isNotNull().cast("int")
    matches_label = col("category").eqNullSafe(col("label")).cast("int")
    class_size = col("with_label") - matches_label
    rate_in_class = (col("with_both") - matches_label) / class_size
    overall_rate = (col("with_clue") - is_labelled) / (labelled_count - is_labelled)
    log_score = when(col("clue") == _BIAS_FEATURE, log(class_size)).otherwise(
        log1p(_SMOOTHING_STRENGTH * rate_in_class / overall_rate)
    )
    features = products.select("product_id", "category", _extract_features())
    return (
        skew_safe_join(
            features,
            stage(_count_features_by_label(labelled)),
            "clue",
            spread="product_id",
        )
        .filter(col("with_both") > matches_label)
        .groupBy("product_id", "category", "label")
        # Use fixed-point integers so sums and ties do not depend on summation order.
        .agg(F.sum((log_score * 1e6).cast("long")).alias("evidence"))
        .groupBy("product_id", "category")
        .agg(
            min_by("label", struct(-col("evidence"), "label")).alias(
                "predicted_category"
            )
        )
    )


def _extract_features() -> Column:
    """Explode a product into one row per feature: each distinct word of its name, its price bucket, and the bias."""
    words = regexp_extract_all(fold("product_name"), lit(r"\p{L}+"), 0)
    price_bucket = concat(lit("price "), floor(log2(F.abs("price") + 1)))
    return explode(array_union(words, array(price_bucket, lit(_BIAS_FEATURE)))).alias(
        "clue"
    )


def _count_features_by_label(labelled: DataFrame) -> DataFrame:
    """Return the joint and marginal product counts for each (feature, label) pair."""
    label = col("category").alias("label")
    joint_counts = (
        labelled.select(label, _extract_features())
        .groupBy("clue", "label")
        .agg(count("*").alias("with_both"))
    )
    label_counts = labelled.groupBy(label).agg(count("*").alias("with_label"))
    return skew_safe_join(
        joint_counts, label_counts, "label", spread="clue"
    ).withColumn("with_clue", F.sum("with_both").over(Window.partitionBy("clue")))
