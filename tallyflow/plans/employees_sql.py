"""SQL (DuckDB dialect) stating what the employee jobs return."""

# Day-first d-M-yyyy or d-M-yy (19yy); impossible dates give null.
DAY_FIRST_DATE = """CASE WHEN regexp_full_match(hiredate, '[0-9]{1,2}-[0-9]{1,2}-([0-9]{2}|[0-9]{4})')
  THEN try_cast(
    (CASE WHEN length(split_part(hiredate, '-', 3)) = 2 THEN '19' ELSE '' END)
    || split_part(hiredate, '-', 3) || '-' || lpad(split_part(hiredate, '-', 2), 2, '0')
    || '-' || lpad(split_part(hiredate, '-', 1), 2, '0') AS DATE) END"""

EMPLOYEE_TYPED_SCAN_SQL = f"""
SELECT empno, ename, job,
       CASE WHEN mgr <> 'NULL' THEN try_cast(mgr AS BIGINT) END AS mgr,
       {DAY_FIRST_DATE} AS hiredate,
       sal,
       CASE WHEN comm <> 'NULL' THEN try_cast(comm AS INTEGER) END AS comm,
       deptno
FROM employees
"""

DEPARTMENT_HEADCOUNT_SQL = """
SELECT d.deptno, d.dname, d.loc, count(e.empno) AS headcount
FROM departments d LEFT JOIN employees e ON e.deptno = d.deptno
GROUP BY d.deptno, d.dname, d.loc
"""

EMPLOYEES_UNKNOWN_DEPARTMENT_SQL = """
SELECT empno, ename, deptno FROM employees
WHERE deptno IS NULL OR deptno NOT IN (SELECT deptno FROM departments)
"""

EMPLOYEE_SALARY_BY_DEPARTMENT_SQL = """
SELECT e.deptno, d.dname, count(*) AS headcount, CAST(sum(sal) AS BIGINT) AS total_sal,
       CAST(sum(CASE WHEN comm <> 'NULL' THEN try_cast(comm AS BIGINT) END) AS BIGINT) AS total_comm,
       sum(sal) / count(*) AS avg_sal
FROM employees e LEFT JOIN departments d ON d.deptno = e.deptno
GROUP BY e.deptno, d.dname
"""

EMPLOYEE_RANK_IN_DEPARTMENT_SQL = """
SELECT empno, deptno, sal,
       CAST(row_number() OVER (PARTITION BY deptno ORDER BY sal DESC, empno) AS INTEGER) AS rank
FROM employees
"""

EMPLOYEE_REPORTING_DEPTH_SQL = """
WITH RECURSIVE walk(empno, cur, depth, path) AS (
  SELECT empno, empno, 0, [empno] FROM employees
  UNION ALL
  SELECT w.empno, try_cast(e.mgr AS BIGINT), w.depth + 1, list_append(w.path, try_cast(e.mgr AS BIGINT))
  FROM walk w JOIN employees e ON e.empno = w.cur
  WHERE e.mgr <> 'NULL' AND NOT list_contains(w.path, try_cast(e.mgr AS BIGINT))
),
ends AS (
  SELECT w.empno, w.cur, w.depth FROM walk w JOIN employees e ON e.empno = w.cur WHERE e.mgr = 'NULL'
)
SELECT e.empno, CAST(n.depth AS INTEGER) AS depth, n.cur AS top_empno
FROM employees e LEFT JOIN ends n ON n.empno = e.empno
"""

MANAGER_SPAN_OF_CONTROL_SQL = """
WITH RECURSIVE links AS (
  SELECT e.empno AS node, m.empno AS parent
  FROM employees e JOIN employees m ON m.empno = try_cast(e.mgr AS BIGINT)
  WHERE e.mgr <> 'NULL'
),
up(node, anc, path) AS (
  SELECT node, parent, [node] FROM links
  UNION ALL
  SELECT u.node, l.parent, list_append(u.path, u.anc)
  FROM up u JOIN links l ON l.node = u.anc
  WHERE NOT list_contains(u.path, u.anc)
),
direct AS (SELECT parent AS empno, count(*) AS direct_reports FROM links GROUP BY parent),
total AS (SELECT anc AS empno, count(DISTINCT node) FILTER (WHERE node <> anc) AS total_reports
          FROM up GROUP BY anc)
SELECT d.empno, d.direct_reports, t.total_reports FROM direct d JOIN total t ON t.empno = d.empno
"""

DEPARTMENT_JOB_GRID_SQL = """
WITH jobs AS (SELECT DISTINCT job FROM employees WHERE job IS NOT NULL)
SELECT d.deptno, d.dname, j.job,
       (SELECT count(*) FROM employees e WHERE e.deptno = d.deptno AND e.job = j.job) AS headcount
FROM departments d CROSS JOIN jobs j
"""

EMPLOYEE_HIRE_COHORTS_SQL = f"""
WITH typed AS (SELECT year({DAY_FIRST_DATE}) AS hire_year, deptno, sal FROM employees)
SELECT CAST(hire_year AS INTEGER) AS hire_year, deptno, count(*) AS headcount,
       CAST(sum(sal) AS BIGINT) AS total_sal, avg(sal) AS avg_sal
FROM typed GROUP BY hire_year, deptno
"""
