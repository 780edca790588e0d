"""Rank deliveries by their similarity to those that operators rejected.

A *delivery* is the rows of one partition in one daily load. The table is aggregated to a few
features per delivery, all normalised against the partition's baseline, so that one model
works for both large and small partitions.
"""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff, lit

from tablevet.config import CheckSpec
from tablevet.functions import numbers
from tablevet.functions.fields import Field, get_fields_except, resolve_fields
from tablevet.functions.sql import to_aliased_columns, over, quote_identifiers
from tablevet.operators.loads import select_with_non_null_load
from tablevet.operators.lookup import join_null_safe
from tablevet.operators.profile import measure_columns
from tablevet.operators.uniqueness import key_violations
from tablevet.sources.workspace import materialise_checkpoint

FEATURES = (
    "duplicate_share",
    "key_null_share",
    "volume_drop",
    "null_rise",
    "mean_shift",
)

# Keeps the weights finite when a few labels happen to be perfectly separable.
_RIDGE_PENALTY = 0.001


def rank_deliveries(
    df: DataFrame,
    spec: CheckSpec,
    by: Sequence[str],
    stable_columns: Sequence[str],
    labels_df: DataFrame,
    scored_days: int = 28,
) -> DataFrame:
    """Assign each delivery in the last ``scored_days`` a ``score`` from 0 to 1; higher is worse.

    A logistic regression is trained on the older labelled deliveries. If the training set does
    not contain both classes, every score is 0.5.

    Args:
        stable_columns: numeric columns whose mean should be stable across loads.
        labels_df: the ``by`` columns, the load column and a boolean ``rejected``. A delivery with
            multiple labels counts as rejected if any of them is true.
    """
    delivery_keys = [*by, "load_value"]
    reviews_df, (rejected_field,) = select_with_non_null_load(
        labels_df, spec.load_column, resolve_fields(labels_df, ["rejected"]), by
    )
    delivery_labels_df = reviews_df.groupBy(*quote_identifiers(delivery_keys)).agg(
        *to_aliased_columns(rejected=f"bool_or({rejected_field.sql})")
    )
    features_df = delivery_features(df, spec, by, stable_columns)
    deliveries_df = materialise_checkpoint(
        join_null_safe(features_df, delivery_labels_df, delivery_keys, "left")
    )

    latest_load = deliveries_df.selectExpr("max(load_value)").first()[0]
    in_scoring_window = datediff(lit(latest_load), "load_value") < scored_days
    training_df = deliveries_df.where(~in_scoring_window).where("rejected IS NOT NULL")
    scored_df = _train_and_score(deliveries_df.where(in_scoring_window), training_df)
    return scored_df.select(
        *quote_identifiers(delivery_keys), "row_count", "rejected", "score"
    )


def delivery_features(
    df: DataFrame, spec: CheckSpec, by: Sequence[str], stable_columns: Sequence[str]
) -> DataFrame:
    """Compute ``row_count`` and ``FEATURES`` per delivery. Features are near 0 for normal data."""
    delivery_keys = [*by, "load_value"]
    keys_df, key_fields = select_with_non_null_load(
        df, spec.load_column, resolve_fields(df, spec.keys), by
    )
    values_df, non_key_fields = select_with_non_null_load(
        df, spec.load_column, get_fields_except(df, spec.keys), by
    )
    median_row_count = f"median(row_count) {over([*by, 'weekday'])}"
    key_features_df = (
        key_violations(keys_df, [field.sql for field in key_fields], delivery_keys)
        .selectExpr("*", "weekday(load_value) AS weekday")
        .selectExpr(
            *quote_identifiers(delivery_keys),
            "row_count",
            "duplicate_groups / row_count AS duplicate_share",
            "key_nulls / row_count AS key_null_share",
            f"greatest(ln({median_row_count} / row_count), 0D) AS volume_drop",
        )
    )
    stable_names = {field.name for field in resolve_fields(df, stable_columns)}

    def build_agg_exprs(field: Field) -> dict[str, str]:
        magnitude = (
            f"abs({numbers.finite_or_null(field.sql)})"
            if field.name in stable_names
            else "double(NULL)"
        )
        return {
            "null_share": f"avg(int({field.sql} IS NULL))",
            "size": f"ln({numbers.mean(magnitude)})",
        }

    column_window = over([*by, "column_no"])
    column_features_df = (
        measure_columns(values_df, non_key_fields, build_agg_exprs, delivery_keys)
        .selectExpr(
            *quote_identifiers(delivery_keys),
            f"null_share - median(null_share) {column_window} AS rise",
            f"abs(size - median(size) {column_window}) AS shift",
        )
        .groupBy(*quote_identifiers(delivery_keys))
        .agg(
            *to_aliased_columns(
                null_rise="max(rise)", mean_shift="coalesce(max(shift), 0D)"
            )
        )
    )
    return join_null_safe(key_features_df, column_features_df, delivery_keys)


def _train_and_score(deliveries_df: DataFrame, training_df: DataFrame) -> DataFrame:
    if not training_df.selectExpr("min(rejected) != max(rejected)").first()[0]:
        return deliveries_df.withColumn("score", lit(0.5))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=_RIDGE_PENALTY, tol=0.01, predictionCol="score"
    )
    model = regression.fit(
        assembler.transform(training_df.selectExpr("*", "int(rejected) AS label"))
    )
    return model.transform(assembler.transform(deliveries_df))
