"""Predict a job's failure probability from features available at planning time."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log2, substring_index

from stocktake.cluster.shared import materialize
from stocktake.functions.sizes import size_or_zero

NUM_HASHED_FEATURES = 2**12
REG_PARAM = 1e-3

# Weight of one synthetic failure and one synthetic success, added so the model can be fit on very little history.
_PRIOR_WEIGHT = 0.5


def label_jobs(results: DataFrame) -> DataFrame:
    """Drop cancelled results and add the ``failed`` label."""
    return results.filter("not cancelled").withColumn("failed", ~col("ok"))


def train(jobs: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on the output of :func:`label_jobs` and save it to a new path.

    Jobs with identical features are pre-aggregated into weighted rows, so the optimizer iterates over
    a table that barely grows with the job history.
    """
    features = _feature_columns()
    counts = (
        jobs.withColumns(features)
        .groupBy(*features, "failed")
        .agg(count("*").cast("double").alias("weight"))
    )
    prior = jobs.sparkSession.range(2, numPartitions=1).selectExpr(
        "id = 1 as failed", f"{_PRIOR_WEIGHT}d as weight"
    )
    train_df = counts.unionByName(prior, allowMissingColumns=True).withColumn(
        "label", col("failed").cast("double")
    )
    stages = [
        FeatureHasher(
            inputCols=list(features),
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
        ),
        LogisticRegression(weightCol="weight", regParam=REG_PARAM, tol=1e-3),
    ]
    Pipeline(stages=stages).fit(materialize(train_df)).save(model_path)


def score(jobs: DataFrame, model_path: str) -> DataFrame:
    """Add each job's ``risk`` using the saved model. Null and unseen feature values do not contribute to it."""
    scored = PipelineModel.load(model_path).transform(
        jobs.withColumns(_feature_columns())
    )
    # Round off floating-point noise, which depends on task completion order.
    return scored.select(
        *jobs.columns, F.round(vector_to_array(col("probability"))[1], 6).alias("risk")
    )


def _feature_columns() -> dict[str, Column]:
    return {
        "kind": col("operation"),
        "src_remote": substring_index("source", ":", 1),
        "dst_remote": substring_index("destination", ":", 1),
        "moves_bytes": col("stats.total_bytes") > 0,
        "byte_scale": _log_scale_bucket("stats.total_bytes"),
        "file_scale": _log_scale_bucket("stats.total_transfers"),
    }


def _log_scale_bucket(col_name: str) -> Column:
    return F.round(log2(size_or_zero(col_name) + 1.0) * 2)
