"""The history of people's salaries and departments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.functions import parse_java_double
from eddy.operators import parse
from eddy.sources import read_table


def staff_history(spark: SparkSession, base: str) -> DataFrame:
    """Salary and department of each person, by period of validity.

    A line counts from its send time, however late it arrives; of lines sent at
    the same moment the last one to arrive counts.  A period ends when either
    value changes; lines that repeat what is known start none.  Both feeds are
    first reduced to one row per person and moment.
    """
    def news(table: str, value: Column, out: str) -> DataFrame:
        rows = parse.parse_name_detail(read_table(spark, base, table)).where("valid and ts is not null")
        rows = rows.select("name", "ts", "line_id", value.alias(out)).where(F.col(out).isNotNull())
        return rows.groupBy("name", "ts").agg(F.max_by(out, "line_id").alias(out))

    salaries = news("salary_lines", parse_java_double("detail"), "salary")
    depts = news("dept_lines", F.nullif("detail", F.lit("")), "dept")
    in_time = Window.partitionBy("name").orderBy("ts")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    known = salaries.join(depts, ["name", "ts"], "full").select(
        "name", "ts", *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in ("salary", "dept")])
    same = F.lag("salary").over(in_time).eqNullSafe(F.col("salary")) & F.lag("dept").over(in_time).eqNullSafe(F.col("dept"))
    # a first row is never the same: one of its values is known
    changes = known.withColumn("same", same).where(~F.col("same"))
    return changes.select("name", F.col("ts").alias("valid_from"), F.lead("ts").over(in_time).alias("valid_to"), "salary", "dept")
