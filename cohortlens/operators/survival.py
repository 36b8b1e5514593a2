"""How long learners keep using the app, with learners who are still active counted correctly.

A learner who was seen lately has not dropped out; their time so far is only a
lower limit.  Survival curves and the log-rank test take that into account.  Both
need no more than a histogram: per method and day, how many learners' time ends
there and how many of them dropped out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.text import micros_between
from cohortlens.operators.cohort import METHOD
from cohortlens.operators.metrics import MEMBER_ROWS_CTE, attach_method

DAY_MICROS = 86_400_000_000
#: A learner unseen for more than this many days before the end of the logs has dropped out.
QUIET_DAYS = 28


def endings(cohort: DataFrame, logs: DataFrame, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """Per method and day: learners whose time ends on that day, as dropouts or still active.

    A learner's time runs from their first to their last log row, by arrival,
    and counts in whole days of 24 hours.  Learners without log rows have none.
    """
    spans = logs.where(F.col("learner_id").isNotNull()).groupBy("learner_id").agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last")
    )
    latest = logs.agg(F.max("received_at")).scalar()
    day = F.floor(micros_between(F.col("first"), F.col("last")) / DAY_MICROS).cast("int")
    dropped = micros_between(F.col("last"), latest) > quiet_days * DAY_MICROS
    return (
        attach_method(spans, cohort)
        .groupBy(METHOD, day.alias("day"))
        .agg(F.count_if(dropped).alias("n_dropped"), F.count_if(~dropped).alias("n_active"))
    )


def dropout_curve(cohort: DataFrame, logs: DataFrame, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """Kaplan-Meier curve per method: the share of learners who stay beyond each day.

    ``n_at_risk`` counts learners whose time ends on the day or later.
    """
    days = endings(cohort, logs, quiet_days)
    by_day = Window.partitionBy(METHOD).orderBy("day")
    later = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = days.withColumn("n_at_risk", F.sum(F.col("n_dropped") + F.col("n_active")).over(later))
    stay = 1 - F.col("n_dropped") / F.col("n_at_risk")
    survival = F.product(stay).over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return at_risk.select(METHOD, "day", "n_at_risk", "n_dropped", "n_active", survival.alias("survival"))


def dropout_logrank_test(cohort: DataFrame, logs: DataFrame, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """Log-rank test for each pair of methods a < b: do learners of one drop out sooner?

    Compares the dropouts of method a with those expected if both methods lost
    the same share of their learners each day.  ``chi_square`` is NULL when the
    variance is 0.
    """
    days = endings(cohort, logs, quiet_days)
    methods = days.select(METHOD).distinct()
    pairs = methods.select(F.col(METHOD).alias("method_a")).join(
        methods.select(F.col(METHOD).alias("method_b")), F.col("method_a") < F.col("method_b")  # a row per method
    )
    sides = pairs.withColumn(METHOD, F.explode(F.array("method_a", "method_b")))
    is_a = F.col(METHOD) == F.col("method_a")
    ended = F.col("n_dropped") + F.col("n_active")
    both = days.join(sides, METHOD).groupBy("method_a", "method_b", "day").agg(
        F.sum("n_dropped").alias("d"),
        F.sum(F.when(is_a, F.col("n_dropped")).otherwise(0)).alias("d_a"),
        F.sum(ended).alias("ended"),
        F.sum(F.when(is_a, ended).otherwise(0)).alias("ended_a"),
    )
    later = Window.partitionBy("method_a", "method_b").orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = both.withColumns({"r": F.sum("ended").over(later), "r_a": F.sum("ended_a").over(later)})
    share = F.col("r_a") / F.col("r")
    spread = F.col("d") * share * (1 - share) * (F.col("r") - F.col("d")) / (F.col("r") - 1)
    sums = at_risk.groupBy("method_a", "method_b").agg(
        F.sum("d_a").alias("observed_a"),
        F.sum(F.col("d") * share).alias("expected_a"),
        F.sum(F.when(F.col("r") > 1, spread).otherwise(0.0)).alias("variance"),
    )
    square = F.pow(F.col("observed_a") - F.col("expected_a"), 2)
    return sums.withColumn("chi_square", F.when(F.col("variance") > 0, square / F.col("variance")))


# DuckDB SQL over the stored tables, used by the tests as an independent check.
_ENDINGS_CTE = f"""
{MEMBER_ROWS_CTE},
spans AS (SELECT recommendation_method, learner_id,
                 CAST((epoch_us(max(received_at)) - epoch_us(min(received_at))) // {DAY_MICROS} AS INTEGER) AS day,
                 max(received_at) AS last FROM member_rows GROUP BY 1, 2),
ends AS (SELECT *, (SELECT epoch_us(max(received_at)) FROM activity_logs) - epoch_us(last) > {QUIET_DAYS * DAY_MICROS} AS dropped
         FROM spans)
"""

DROPOUT_CURVE_SQL = f"""
WITH {_ENDINGS_CTE},
days AS (SELECT recommendation_method, day, count(*) FILTER (WHERE dropped) AS n_dropped,
                count(*) FILTER (WHERE NOT dropped) AS n_active FROM ends GROUP BY 1, 2),
risk AS (SELECT d.recommendation_method, d.day,
                (SELECT count(*) FROM ends e WHERE e.recommendation_method = d.recommendation_method AND e.day >= d.day) AS n_at_risk,
                n_dropped, n_active FROM days d)
SELECT recommendation_method, day, n_at_risk, n_dropped, n_active,
       (SELECT product(1 - p.n_dropped / p.n_at_risk) FROM risk p
        WHERE p.recommendation_method = r.recommendation_method AND p.day <= r.day) AS survival
FROM risk r
"""

DROPOUT_LOGRANK_TEST_SQL = f"""
WITH {_ENDINGS_CTE},
methods AS (SELECT DISTINCT recommendation_method AS m FROM ends),
pairs AS (SELECT a.m AS method_a, b.m AS method_b FROM methods a JOIN methods b ON a.m < b.m),
days AS (SELECT DISTINCT day FROM ends),
risk AS (SELECT method_a, method_b, days.day,
                count(*) FILTER (WHERE e.day >= days.day) AS r,
                count(*) FILTER (WHERE e.day >= days.day AND recommendation_method = method_a) AS r_a,
                count(*) FILTER (WHERE e.day = days.day AND dropped) AS d,
                count(*) FILTER (WHERE e.day = days.day AND dropped AND recommendation_method = method_a) AS d_a
         FROM pairs, days, ends e WHERE recommendation_method IN (method_a, method_b) GROUP BY 1, 2, 3),
sums AS (SELECT method_a, method_b, CAST(sum(d_a) AS BIGINT) AS observed_a,
                coalesce(sum(d * r_a / r) FILTER (WHERE r > 0), 0) AS expected_a,
                coalesce(sum(d * (r_a / r) * ((r - r_a) / r) * (r - d) / (r - 1)) FILTER (WHERE r > 1), 0) AS variance
         FROM risk GROUP BY 1, 2)
SELECT *, CASE WHEN variance > 0 THEN (observed_a - expected_a) ** 2 / variance END AS chi_square FROM sums
"""
