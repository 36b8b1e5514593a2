"""Chart-ready reshaping of the group report.

The chart page draws the CF, Fixed and KB groups.  Report rows are keyed by
the method exactly as stored, so 'cf' and 'CF' are separate rows; both map to
the label 'CF', and the greatest method in code-point order supplies it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.labels import DISPLAY_ORDER, display_label
from cohortlens.operators.cohort import METHOD

# Metrics drawn per label and how many points each chart shows.  The
# trajectory chart repeats the mastery rate.
SERIES_POINTS = [
    ("group_size", "group_size", 1),
    ("retention", "retention", 5),
    ("engagement", "engagement", 5),
    ("mastery_rate", "mastery_rate", 1),
    ("mastery_trajectory", "mastery_rate", 5),
]


def labelled_report(report: DataFrame) -> DataFrame:
    """Report rows with their display label and whether they supply it.

    The window runs over the aggregated report, one row per method.
    """
    label = display_label(F.col(METHOD))
    supplier = F.max(METHOD).over(Window.partitionBy("label"))
    return report.withColumn("label", label).withColumn("supplies", F.col(METHOD) == supplier)


def group_labels(report: DataFrame) -> DataFrame:
    """Each report method with its display label and whether it supplies that label."""
    return labelled_report(report).select(METHOD, "label", "supplies")


def metric_series(report: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """Long table (group_label, metric, point, value) for the charted labels.

    ``labels`` selects the groups to draw (all of CF, Fixed, KB by default).
    Rows come in display order of the label.
    """
    active = labels if labels is not None else DISPLAY_ORDER
    supplying = labelled_report(report).where(F.col("supplies") & F.col("label").isin(*active))
    series = F.array(
        *[
            F.struct(
                F.lit(name).alias("metric"),
                F.col(source).cast("double").alias("value"),
                F.lit(points).alias("points"),
            )
            for name, source, points in SERIES_POINTS
        ]
    )
    metrics = supplying.select(F.col("label").alias("group_label"), F.explode(series).alias("m"))
    order = F.array_position(F.array(*[F.lit(x) for x in DISPLAY_ORDER]), F.col("group_label"))
    return (
        metrics.select(
            "group_label",
            F.col("m.metric").alias("metric"),
            F.posexplode(F.array_repeat(F.col("m.value"), F.col("m.points"))).alias("point", "value"),
        )
        .select("group_label", "metric", F.col("point").cast("int"), "value")
        .orderBy(order, "metric", "point")
    )


# DuckDB SQL over a ``group_report`` table, used by the tests as an independent check.
_LABEL_SQL = (
    "CASE lower(recommendation_method) WHEN 'cf' THEN 'CF' WHEN 'fixed' THEN 'Fixed' "
    "WHEN 'kb' THEN 'KB' ELSE recommendation_method END"
)


def group_labels_sql(report_sql: str) -> str:
    return f"""
WITH report AS ({report_sql}),
labelled AS (SELECT recommendation_method, {_LABEL_SQL} AS label FROM report)
SELECT recommendation_method, label,
       recommendation_method = max(recommendation_method) OVER (PARTITION BY label) AS supplies
FROM labelled
"""


def metric_series_sql(report_sql: str) -> str:
    return f"""
WITH report AS ({report_sql}),
labelled AS (SELECT *, {_LABEL_SQL} AS label,
                    recommendation_method = max(recommendation_method)
                      OVER (PARTITION BY {_LABEL_SQL}) AS supplies FROM report),
shown AS (SELECT * FROM labelled WHERE supplies AND label IN ('CF', 'Fixed', 'KB')),
metrics(metric, points) AS (VALUES ('group_size', 1), ('retention', 5), ('engagement', 5),
                                   ('mastery_rate', 1), ('mastery_trajectory', 5))
SELECT label AS group_label, metric, CAST(p.point AS INTEGER) AS point,
       CAST(CASE metric WHEN 'group_size' THEN group_size WHEN 'retention' THEN retention
            WHEN 'engagement' THEN engagement ELSE mastery_rate END AS DOUBLE) AS value
FROM shown, metrics, (SELECT unnest(range(0, 5)) AS point) p
WHERE p.point < metrics.points
"""
