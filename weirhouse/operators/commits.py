"""Reports built from the commit history of topic tables, without scanning table data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.functions.text import parse_unsigned_long
from weirhouse.functions.times import date_label
from weirhouse.operators.dedupe import last_per_key

# Maps each output column to its key in a commit's operation metrics.
_METRICS = {
    "rows_written": "numOutputRows",
    "rows_deleted": "numDeletedRows",
    "bytes_written": "numOutputBytes",
    "files_written": "numFiles",
}


def commit_metric(key: str) -> Column:
    """Return an operation metric as a long, or null if it is missing or not an unsigned integer."""
    return parse_unsigned_long(F.try_element_at("operation_metrics", F.lit(key)))


def committed_rows() -> Column:
    """Return the number of rows written by a commit."""
    return commit_metric(_METRICS["rows_written"])


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return each table's latest version, with the row count and commit time for its audit row."""
    commit_summaries = commits.select(
        "data_tag",
        "commit_version",
        committed_rows().alias("num_records"),
        F.col("commit_time").alias("delta_time"),
    )
    return last_per_key(commit_summaries, ["data_tag"], ["commit_version"])


def compute_daily_growth(commits: DataFrame) -> DataFrame:
    """Compute rows, bytes and files written per table and day, plus cumulative net rows."""
    totals = [
        F.coalesce(F.sum(commit_metric(key)), F.lit(0)).alias(name)
        for name, key in _METRICS.items()
    ]
    daily_totals = commits.groupBy(
        "data_tag", date_label("commit_time").alias("dt")
    ).agg(F.count("*").alias("n_commits"), *totals)
    window = Window.partitionBy("data_tag").orderBy("dt")
    return daily_totals.withColumns(
        {
            "mean_file_bytes": F.try_divide("bytes_written", "files_written"),
            "net_rows_to_date": F.sum(
                F.col("rows_written") - F.col("rows_deleted")
            ).over(window),
        }
    )


def find_audit_mismatches(commits: DataFrame, audit: DataFrame) -> DataFrame:
    """Find commit times at which a table's writes do not match its audit rows.

    Unions and aggregates the two inputs, which needs a single shuffle and no join.
    """
    writes = commits.filter(F.col("operation_name") == "WRITE").select(
        "data_tag",
        "commit_time",
        F.lit(True).alias("is_write"),
        committed_rows().alias("rows"),
    )
    audits = audit.select("data_tag", "delta_time", F.lit(False), "num_records")
    is_write = F.col("is_write")
    aggregates = {
        "n_writes": F.count_if(is_write),
        "n_audits": F.count_if(~is_write),
        "committed_rows": F.max(F.when(is_write, F.col("rows"))),
        "audited_rows": F.max(F.when(~is_write, F.col("rows"))),
    }
    finding = (
        F.when(F.col("n_audits") == 0, "no_audit")
        .when(F.col("n_writes") == 0, "no_write")
        .when(F.col("n_audits") > F.col("n_writes"), "repeated_audit")
        .when(
            ~F.col("committed_rows").eqNullSafe(F.col("audited_rows")), "count_differs"
        )
    )
    return (
        writes.union(audits)
        .groupBy("data_tag", "commit_time")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .select("data_tag", "commit_time", finding.alias("finding"), *aggregates)
        .filter("finding IS NOT NULL")
    )
