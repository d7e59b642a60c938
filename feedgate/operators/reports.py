"""Reports on stored validation results, and the dashboard that combines them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    desc,
    explode,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from feedgate.functions.draws import RandomDraw
from feedgate.functions.evaluation import evaluate_once
from feedgate.functions.json_text import (
    is_valid_json,
    parse_json_strict,
    get_parsed_object,
)
from feedgate.functions.text import fingerprint
from feedgate.operators.skew import join_on, top_n_per_group

# Error categories in match order, each mapped to the field name that identifies it in a failure
# summary. In error details, a category is identified by its own name without the 错误 suffix.
SUMMARY_KEYWORDS = {
    "性别错误": "sex",
    "年龄错误": "age",
    "电话错误": "telephone",
    "血型错误": "bloodtype",
    "信用分错误": "creditscore",
    "住房面积错误": "housingareas",
}
DETAIL_KEYWORDS = {name: name.removesuffix("错误") for name in SUMMARY_KEYWORDS}
# The configurable validator's messages omit the category name, so match on the bracketed field name instead.
FIELD_KEYWORDS = {name: f"[{field}]" for name, field in SUMMARY_KEYWORDS.items()}
OTHER_CATEGORY = "其他错误"


def _listed(
    report: DataFrame, *order_by: Column, limit: int | None = None
) -> DataFrame:
    """Add a 1-based ``line_no``. The window is unpartitioned, so pass aggregated rows or a ``limit``."""
    if limit is not None:
        report = report.orderBy(*order_by).limit(limit)
    return report.withColumn("line_no", row_number().over(Window.orderBy(*order_by)))


def invalid_total(rejects: DataFrame, *group_cols: str) -> DataFrame:
    """Count rejected records, overall or grouped by ``group_cols``."""
    return rejects.groupBy(*group_cols).agg(count("*").alias("invalid_count"))


def invalid_by(rejects: DataFrame, column: str, limit: int | None = None) -> DataFrame:
    """Count rejected records per value of ``column``, highest count first. Nulls form their own group."""
    counts = rejects.groupBy(column).agg(count("*").alias("invalid_count"))
    return _listed(counts, desc("invalid_count"), asc(column), limit=limit)


def invalid_by_day(rejects: DataFrame) -> DataFrame:
    """Count rejected records by the date they were stored, newest first."""
    day = col("log_timestamp").cast("date").alias("stat_date")
    return _listed(
        rejects.groupBy(day).agg(count("*").alias("invalid_count")), desc("stat_date")
    )


def invalid_by_error_type(
    rejects: DataFrame, keywords: Mapping[str, str] = DETAIL_KEYWORDS
) -> DataFrame:
    """Count the rejected records whose error details contain each category's keyword, in a single scan."""
    details = col("error_details")
    counts = (
        expr
        for name, keyword in keywords.items()
        for expr in (lit(name), count_if(details.contains(keyword)))
    )
    category_counts = rejects.agg(create_map(*counts).alias("counts"))
    return category_counts.select(explode("counts").alias("error_type", "error_count"))


def invalid_by_first_error(
    rejects: DataFrame, keywords: Mapping[str, str] = SUMMARY_KEYWORDS
) -> DataFrame:
    """Count rejected records by the first category whose keyword appears in their failure summary."""
    category_matches = (
        when(col("failure_summary").contains(keyword), name)
        for name, keyword in keywords.items()
    )
    error_type = coalesce(*category_matches, lit(OTHER_CATEGORY))
    return rejects.groupBy(error_type.alias("error_type")).agg(
        count("*").alias("error_count")
    )


def invalid_by_summary(log: DataFrame) -> DataFrame:
    """Count reject log entries per failure summary. Entries that are not a single valid JSON object share one row."""
    parsed = col("parsed")
    is_parseable = is_valid_json(parsed) & get_parsed_object(parsed).isNotNull()
    summary = when(is_parseable, get_parsed_object(parsed)["failureSummary"])
    return (
        log.select(
            "log_file",
            evaluate_once(
                parse_json_strict(col("entry_text"), "failureSummary string")
            ).alias("parsed"),
        )
        .groupBy(is_parseable.alias("readable"), summary.alias("failure_summary"))
        .agg(
            count("*").alias("entry_count"),
            count_distinct("log_file").alias("file_count"),
        )
    )


def recent_invalid(rejects: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest ``limit`` rejected records."""
    display_columns = [
        "record_key",
        "table_name",
        "opcode",
        "personid",
        "name",
        "failure_summary",
        "log_timestamp",
    ]
    latest = _listed(
        rejects.select("id", *display_columns),
        desc("log_timestamp"),
        desc("id"),
        limit=limit,
    )
    return latest.select("id", "line_no", *display_columns)


def recent_quality_stats(stats: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest ``limit`` rows of the hourly statistics."""
    latest = _listed(
        stats, desc("stat_date"), desc("stat_hour"), asc("table_name"), limit=limit
    )
    return latest.select(
        "stat_date",
        "stat_hour",
        "table_name",
        "line_no",
        "total_count",
        "invalid_count",
        "valid_count",
        "invalid_rate",
    )


def dashboard_sections(
    rejects: DataFrame, stats: DataFrame, keywords: Mapping[str, str] = DETAIL_KEYWORDS
) -> dict[str, DataFrame]:
    """Return the dashboard sections by name, each with columns ``section``, ``line_no``, ``label`` and ``amount``."""
    total = invalid_total(rejects).withColumns(
        {"line_no": lit(1), "label": lit(None).cast("string")}
    )
    error_types = _listed(
        invalid_by_error_type(rejects, keywords), desc("error_count"), asc("error_type")
    )
    sections = {
        "total": (total, "label", "invalid_count"),
        "opcode": (invalid_by(rejects, "opcode"), "opcode", "invalid_count"),
        "table": (
            invalid_by(rejects, "table_name", limit=5),
            "table_name",
            "invalid_count",
        ),
        "error_type": (error_types, "error_type", "error_count"),
        "stats": (recent_quality_stats(stats), "table_name", "invalid_count"),
        "recent": (recent_invalid(rejects, 5), "failure_summary", "id"),
    }
    return {
        name: report.select(
            lit(name).alias("section"),
            "line_no",
            col(label_col).alias("label"),
            col(amount_col).cast("bigint").alias("amount"),
        )
        for name, (report, label_col, amount_col) in sections.items()
    }


def dashboard(rejects: DataFrame, stats: DataFrame) -> DataFrame:
    """Union all :func:`dashboard_sections` into one DataFrame."""
    return reduce(DataFrame.union, dashboard_sections(rejects, stats).values())


def sample_by_failure(
    rejects: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` rejected records per ``error_fields`` value, adding ``group_size``."""
    candidates = rejects.select(
        "id",
        "error_fields",
        "failure_summary",
        RandomDraw(seed, col("id")).bits().alias("lot"),
    )
    sampled = top_n_per_group(
        candidates, ["error_fields"], [asc("lot"), asc("id")], sample_size
    ).drop("lot", "line_no")
    group_sizes = rejects.groupBy("error_fields").agg(count("*").alias("group_size"))
    return join_on(sampled, group_sizes, ["error_fields"], "inner")


def deduplicate_rejects(rejects: DataFrame) -> DataFrame:
    """Keep the first stored record per key and raw payload, adding ``copy_count`` and ``last_logged_at``.

    Previously compacted records already have both columns, and their counts are summed.
    """
    if "copy_count" not in rejects.columns:
        rejects = rejects.withColumns(
            {"copy_count": lit(1), "last_logged_at": col("log_timestamp")}
        )
    deduplicated = rejects.groupBy(fingerprint(col("record_key"), col("raw_data"))).agg(
        min_by(struct("*").dropFields("copy_count", "last_logged_at"), "id").alias(
            "kept"
        ),
        F.sum("copy_count").alias("copy_count"),
        F.max("last_logged_at").alias("last_logged_at"),
    )
    return deduplicated.select("kept.*", "copy_count", "last_logged_at")
