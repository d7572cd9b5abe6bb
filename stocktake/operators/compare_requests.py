"""Process batches of diff and check requests, each with its own source folder, destination folder and options."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    sort_array,
    when,
    zeroifnull,
)

from stocktake.cluster.shared import materialize
from stocktake.cluster.skew import join_lookup
from stocktake.functions.basics import (
    is_true,
    null_if_empty,
    empty_array_if_null,
    map_label,
)
from stocktake.functions.paths import extract_remote, strip_trailing_slashes
from stocktake.functions.sizes import parse_size
from stocktake.operators import compare
from stocktake.operators.inventory import (
    with_parent_and_leaf,
    join_descendant_entries,
    filter_files,
    prune_to_folder_roots,
    count_by_parent,
)

# Maps each diff option to the marker it selects; any other option selects all markers.
DIFF_OPTIONS = {
    "missing-on-dst": compare.MISSING_ON_DST,
    "missing-on-src": compare.MISSING_ON_SRC,
    "differ": compare.DIFFERENT,
    "match": compare.EQUAL,
    "error": compare.UNREADABLE,
}

# Maps each array column of a check report to the marker of the paths it contains.
CHECK_LISTS = {
    "missing_on_src": compare.MISSING_ON_SRC,
    "missing_on_dst": compare.MISSING_ON_DST,
    "differ": compare.DIFFERENT,
    "errors": compare.UNREADABLE,
}

SIZE_OPTIONS = ("min_size", "max_size")

_CHECK_KEYS = ["src", "dst", "size_only", "one_way"]


def parse_size_limits(requests: DataFrame) -> DataFrame:
    """Return one row per size limit set on a request, with its value in bytes if it can be parsed."""
    limits = requests.unpivot(
        "request_id", list(SIZE_OPTIONS), "option_name", "size_text"
    ).dropna(subset="size_text")
    n_bytes = parse_size("size_text")
    return limits.select(
        "*", isnotnull(n_bytes).alias("valid"), n_bytes.alias("n_bytes")
    )


def invalid_diff_requests(requests: DataFrame) -> DataFrame:
    """Return the diff requests that cannot run because a size limit is malformed."""
    return (
        requests.filter("verb = 'diff'")
        .filter(~_limits_are_valid())
        .select("request_id", *SIZE_OPTIONS)
    )


def run_diff_requests(requests: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return one row per diff request and relative path that matches the request's diff option."""
    diff_requests = (
        requests.filter("verb = 'diff'")
        .filter(_limits_are_valid())
        .withColumns(
            {option: parse_size(option, saturate=True) for option in SIZE_OPTIONS}
        )
        .withColumn("wanted", map_label("diff_option", DIFF_OPTIONS))
    )
    pairs = pair_folder_files(
        diff_requests, inventory, ["request_id", "size_only", "wanted", *SIZE_OPTIONS]
    )
    return (
        compare.apply_size_limits(pairs, col("min_size"), col("max_size"))
        .withColumn("marker", compare.marker(col("size_only")))
        .filter("wanted is null or marker = wanted")
        .select("request_id", "rel_path", "marker")
    )


def run_distinct_checks(requests: DataFrame, inventory: DataFrame) -> DataFrame:
    """Run each distinct check once, returning a row per mismatched path and a null-path row with the match count."""
    mismatched_path = when(col("marker") != compare.EQUAL, col("rel_path"))
    return (
        pair_folder_files(
            _deduplicate_checks(requests),
            inventory,
            ["check_id", "size_only", "one_way"],
        )
        .filter("src is not null or not one_way")
        .withColumn("marker", compare.marker(col("size_only")))
        .groupBy("check_id", "marker", mismatched_path.alias("rel_path"))
        .agg(count("*").alias("n_paths"))
    )


def check_findings(requests: DataFrame, check_results: DataFrame) -> DataFrame:
    """Return one row per check request and mismatched path. Unlike the report arrays, this scales to any size."""
    findings = check_results.filter(col("marker") != compare.EQUAL)
    return (
        _map_requests_to_checks(requests)
        .join(findings, "check_id")
        .select("request_id", "rel_path", "marker")
    )


def check_verdicts(
    requests: DataFrame, check_results: DataFrame, remotes: DataFrame
) -> DataFrame:
    """Return each check request's verdict and match count, computed from counts without collecting paths."""
    is_match = col("marker") == compare.EQUAL
    counts = check_results.groupBy("check_id").agg(
        F.sum(when(is_match, col("n_paths"))).alias("matched"),
        count_if(~is_match).alias("faults"),
    )
    checks = _map_requests_to_checks(requests)
    for side in ("src", "dst"):
        hash_types = remotes.selectExpr(
            f"remote as {side}_remote", f"hash_type as {side}_hash_type"
        )
        checks = checks.join(
            hash_types, extract_remote(side) == col(f"{side}_remote"), "left"
        )
    return join_lookup(checks, counts, ["check_id"], "left").select(
        "check_id",
        "request_id",
        (zeroifnull("faults") == 0).alias("success"),
        compare.verdict(zeroifnull("faults")).alias("status"),
        expr("if(src_hash_type = dst_hash_type, src_hash_type, null) as hash_type"),
        zeroifnull("matched").alias("matched"),
    )


def check_reports(verdicts: DataFrame, check_results: DataFrame) -> DataFrame:
    """Add arrays of mismatched paths to the verdicts. Each array must fit in a single row."""
    path_arrays = {
        name: sort_array(collect_list(when(col("marker") == marker, col("rel_path"))))
        for name, marker in CHECK_LISTS.items()
    }
    paths_by_check = check_results.groupBy("check_id").agg(
        *[paths.alias(name) for name, paths in path_arrays.items()]
    )
    reports = join_lookup(verdicts, paths_by_check, ["check_id"], "left").drop(
        "check_id"
    )
    return reports.withColumns(
        {name: empty_array_if_null(name) for name in path_arrays}
    )


def pair_folder_files(
    requests: DataFrame, inventory: DataFrame, keys: list[str]
) -> DataFrame:
    """Pair the files under each row's ``src`` and ``dst`` folders by ``keys`` and ``rel_path``."""
    return compare.pair_by_key(
        _list_side_files(requests, inventory, keys),
        [*keys, "rel_path"],
        compare.COMPARED_COLUMNS,
    )


def _list_side_files(
    requests: DataFrame, inventory: DataFrame, passthrough_cols: list[str]
) -> DataFrame:
    folders = requests.selectExpr(
        *passthrough_cols, "stack(2, true, src, false, dst) as (is_src, folder)"
    )
    folders = folders.withColumn("folder", strip_trailing_slashes("folder"))
    files = filter_files(prune_to_folder_roots(folders, inventory))
    return join_descendant_entries(
        folders, with_parent_and_leaf(files), materialize(count_by_parent(files))
    )


def _limits_are_valid() -> Column:
    min_is_valid, max_is_valid = (
        isnull(null_if_empty(option)) | isnotnull(parse_size(option, saturate=True))
        for option in SIZE_OPTIONS
    )
    return min_is_valid & max_is_valid


def _select_check_requests(requests: DataFrame) -> DataFrame:
    return requests.filter("verb = 'check'").select(
        "request_id",
        "src",
        "dst",
        is_true("size_only").alias("size_only"),
        is_true("one_way").alias("one_way"),
    )


def _deduplicate_checks(requests: DataFrame) -> DataFrame:
    """Deduplicate identical check requests, using the lowest ``request_id`` as the ``check_id``."""
    return (
        _select_check_requests(requests)
        .groupBy(_CHECK_KEYS)
        .agg(F.min("request_id").alias("check_id"))
    )


def _map_requests_to_checks(requests: DataFrame) -> DataFrame:
    return join_lookup(
        _select_check_requests(requests), _deduplicate_checks(requests), _CHECK_KEYS
    )
