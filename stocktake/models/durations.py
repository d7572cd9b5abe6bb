"""Predict job duration from byte and file counts with linear regression."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    expr,
    greatest,
    lit,
    var_pop,
)

from stocktake.cluster.skew import join_lookup
from stocktake.operators.results import has_usable_duration

# Treat files as collinear with bytes if less than this fraction of their variance is unexplained (rounding error).
_COLLINEARITY_TOLERANCE = 1e-12


def filter_timed_runs(results: DataFrame) -> DataFrame:
    """Return the successful results with a valid duration and non-negative ``bytes`` and ``files`` counts."""
    valid = results.filter("ok and stats.bytes >= 0 and stats.transfers >= 0").filter(
        has_usable_duration()
    )
    return valid.selectExpr(
        "result_id",
        "operation",
        "duration",
        "double(stats.bytes) as bytes",
        "double(stats.transfers) as files",
    )


def fit(runs: DataFrame) -> DataFrame:
    """Fit ``duration = base + per_byte * bytes + per_file * files`` per operation by least squares.

    A single aggregation computes the moments for all operations. Bytes are fitted first and files are
    fitted to the residual, so a constant or collinear feature gets a coefficient of 0.
    ``spread`` is the root mean squared error (RMSE) of the fit.
    """
    moments = runs.groupBy("operation").agg(
        count("*").alias("n_runs"),
        *[avg(name).alias(f"mean_{name}") for name in ("bytes", "files", "duration")],
        *[
            expr(f"if(min({name}) = max({name}), 0, var_pop({name})) as var_{name}")
            for name in ("bytes", "files")
        ],
        var_pop("duration").alias("var_duration"),
        covar_pop("bytes", "files").alias("bytes_files"),
        covar_pop("bytes", "duration").alias("bytes_duration"),
        covar_pop("files", "duration").alias("files_duration"),
    )
    derived_columns = {
        "files_per_byte": "if(var_bytes > 0, bytes_files / var_bytes, 0)",
        "var_rest": "var_files - files_per_byte * bytes_files",
        "per_file": f"""if(var_files > 0 and var_rest > {_COLLINEARITY_TOLERANCE} * var_files,
            (files_duration - files_per_byte * bytes_duration) / var_rest, 0)""",
        "per_byte": "if(var_bytes > 0, bytes_duration / var_bytes - files_per_byte * per_file, 0)",
        "base": "mean_duration - per_byte * mean_bytes - per_file * mean_files",
        "spread": "sqrt(greatest(var_duration - per_byte * bytes_duration - per_file * files_duration, 0))",
    }
    for name, formula in derived_columns.items():
        moments = moments.withColumn(name, expr(formula))
    return moments.select(
        "operation", "n_runs", "base", "per_byte", "per_file", "spread"
    )


def predict(runs: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Add each run's ``expected_seconds`` and its operation's ``spread``."""
    return join_lookup(runs, coefficients, ["operation"]).selectExpr(
        *runs.columns,
        "base + per_byte * bytes + per_file * files as expected_seconds",
        "spread",
    )


def find_slow_runs(
    predictions: DataFrame,
    rmse_multiplier: float = 3.0,
    min_excess_seconds: float = 1.0,
) -> DataFrame:
    """Return the runs from :func:`predict` that exceed their expected duration by more than both thresholds."""
    excess = expr("duration - expected_seconds")
    return predictions.filter(
        excess > greatest(col("spread") * rmse_multiplier, lit(min_excess_seconds))
    ).select(
        "result_id",
        "operation",
        "duration",
        "expected_seconds",
        excess.alias("excess_seconds"),
    )
