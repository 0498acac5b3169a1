"""Jobs over employee and department records.

Raw employee rows keep markers as text: ``mgr`` is the manager's ``empno``
as decimal text or ``NULL`` at the top of a chain; ``comm`` is decimal text
or ``NULL``; ``hiredate`` is day-first. :func:`typed_employees` turns them
into typed columns; the jobs below work from the raw table directly where
they only need one or two fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.fields import decimal_long
from tallyflow.operators.hierarchy import chain_tops, subtree_counts
from tallyflow.operators.joins import broadcast_if_small
from tallyflow.operators.ranking import row_number_by_group
from tallyflow.session import table_path
from tallyflow.sources.delimited import type_employees
from tallyflow.sources.tables import read_table

# Most distinct job titles that are shipped to every task for the grid;
# beyond it the grid is built with a shuffled join instead.
GRID_BROADCAST_LIMIT = 100_000


EMPLOYEE_SCHEMA = (
    "empno BIGINT, ename STRING, job STRING, mgr STRING, hiredate STRING, sal INT, comm STRING, deptno INT"
)


def read_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(EMPLOYEE_SCHEMA).parquet(table_path(data_dir, "employees"))


def read_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "departments")


def employee_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with NULL markers as nulls, numbers typed and dates parsed."""
    return type_employees(read_employees(spark, data_dir))


def department_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees per department, departments without employees included.

    Employees are counted per deptno before the join, so the join sees one
    row per department on each side."""
    counts = read_employees(spark, data_dir).groupBy("deptno").agg(
        F.count(F.lit(1)).alias("headcount")
    )
    return (
        read_departments(spark, data_dir)
        .join(counts, "deptno", "left")
        .select("deptno", "dname", "loc", F.coalesce("headcount", F.lit(0)).alias("headcount"))
    )


def employees_unknown_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whose deptno is null or names no department."""
    departments = read_departments(spark, data_dir).select("deptno")
    return read_employees(spark, data_dir).join(departments, "deptno", "left_anti").select(
        "empno", "ename", "deptno"
    )


def employee_salary_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per deptno (null is a group): headcount, salary and commission totals,
    average salary and the department name where one matches."""
    employees = read_employees(spark, data_dir)
    comm = F.when(F.col("comm") != "NULL", decimal_long("comm"))
    totals = employees.groupBy("deptno").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.sum("sal").cast("bigint").alias("total_sal"),
        F.sum(comm).cast("bigint").alias("total_comm"),
    )
    names = read_departments(spark, data_dir).select("deptno", "dname")
    return totals.join(names, "deptno", "left").select(
        "deptno",
        "dname",
        "headcount",
        "total_sal",
        "total_comm",
        (F.col("total_sal") / F.col("headcount")).alias("avg_sal"),
    )


def employee_rank_in_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees numbered within their department by salary, highest first,
    ties by empno. Range-partitioned so a large department spans many tasks."""
    employees = read_employees(spark, data_dir).select("empno", "deptno", "sal")
    return row_number_by_group(
        employees, "deptno", [F.desc("sal"), F.asc("empno")], name="rank", strategy="range"
    )


def manager_links(employees: DataFrame) -> DataFrame:
    """``node`` (empno), ``parent`` (manager number or null) and ``is_root``."""
    return employees.select(
        F.col("empno").alias("node"),
        F.when(F.col("mgr") != "NULL", decimal_long("mgr")).alias("parent"),
        (F.col("mgr") == "NULL").alias("is_root"),
    )


def employee_reporting_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links followed to the top of each employee's chain, and that top.

    Chains that reach an unknown number or loop give nulls."""
    tops = chain_tops(manager_links(read_employees(spark, data_dir)))
    return tops.select(
        F.col("node").alias("empno"), "depth", F.col("top").alias("top_empno")
    )


def manager_span_of_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct and total reports of every employee with at least one report."""
    employees = read_employees(spark, data_dir)
    links = manager_links(employees)
    known = employees.select(F.col("empno").alias("parent"))
    valid = links.join(known, "parent", "left_semi").select("node", "parent")
    unlinked = links.join(valid.select("node"), "node", "left_anti").select(
        "node", F.lit(None).cast("bigint").alias("parent")
    )
    counts = subtree_counts(valid.unionByName(unlinked))
    return counts.select(
        F.col("node").alias("empno"),
        F.col("direct").alias("direct_reports"),
        F.col("total").alias("total_reports"),
    )


def employee_hire_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees and salaries per hire year and department.

    The year comes from the day-first hire date (two-digit years are 19yy);
    an unreadable date and a missing department each form their own group."""
    typed = type_employees(read_employees(spark, data_dir))
    return typed.groupBy(F.year("hiredate").alias("hire_year"), "deptno").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.sum("sal").cast("bigint").alias("total_sal"),
        F.avg("sal").alias("avg_sal"),
    )


def department_job_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount for every (department, job title) pair, zeros included.

    Employees are counted per (deptno, job) first. The grid itself pairs the
    department table with the distinct titles; the titles are shipped to
    every task when their number is within a checked bound."""
    employees = read_employees(spark, data_dir)
    counts = employees.groupBy("deptno", "job").agg(F.count(F.lit(1)).alias("headcount"))
    jobs = employees.select("job").where(F.col("job").isNotNull()).distinct()
    departments = read_departments(spark, data_dir).select("deptno", "dname")
    grid = departments.crossJoin(broadcast_if_small(jobs, GRID_BROADCAST_LIMIT))
    return grid.join(counts, ["deptno", "job"], "left").select(
        "deptno", "dname", "job", F.coalesce("headcount", F.lit(0)).alias("headcount")
    )
