"""Expected-result SQL (DuckDB dialect) for the matrix queries, over the raw tables as views."""

_STRIP = "CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END"
_ITEMS = "list_filter(string_split(split_part(t, chr(9), 2), ','), lambda x: x <> '')"
# A matrix cell: a label without '_', one '_', an optionally signed integer with blanks around.
_CELL_OK = ("(regexp_full_match(x, '[^_]*_ *[+-]?[0-9]+ *') "
            "AND TRY_CAST(trim(split_part(x, '_', 2)) AS BIGINT) IS NOT NULL)")


def _cells(table: str, name: str) -> str:
    """CTEs that parse the valid lines of ``table`` into cells named ``name``."""
    return f"""{name}_lines AS (
  SELECT line_id, split_part(t, chr(9), 1) AS i, {_ITEMS} AS items
  FROM (SELECT line_id, {_STRIP} AS t FROM {table})
  WHERE t <> '' AND contains(t, chr(9))),
{name}_ok AS (SELECT * FROM {name}_lines
              WHERE coalesce(list_bool_and(list_transform(items, lambda x: {_CELL_OK})), true)),
{name} AS (
  SELECT line_id, CAST(pos AS INTEGER) AS pos, i, split_part(cell, '_', 1) AS j,
         CAST(trim(split_part(cell, '_', 2)) AS BIGINT) AS v
  FROM (SELECT line_id, i, unnest(items) AS cell, unnest(range(1, len(items) + 1)) AS pos
        FROM {name}_ok))"""


_A = _cells("matrix_rows", "a")
_B = _cells("factor_rows", "b")

_DENSE = """dense AS (
  SELECT r.i, s.j, CAST(coalesce(d.v, 0) AS BIGINT) AS v
  FROM (SELECT DISTINCT i FROM a) r CROSS JOIN (SELECT DISTINCT j FROM b) s
  LEFT JOIN (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM a JOIN b ON a.j = b.i GROUP BY 1, 2) d
         ON d.i = r.i AND d.j = s.j)"""

PARSE_MATRIX_ROWS_SQL = f"WITH {_A} SELECT line_id, pos, i, j, v FROM a"

TRANSPOSE_SQL = f"WITH {_A} SELECT line_id, pos, j AS i, i AS j, v FROM a"

PACK_ROWS_SQL = f"""WITH {_A}
SELECT i, list_sort(list({{'j': j, 'v': v}})) AS cells FROM a GROUP BY i"""

MATRIX_ROW_SUMS_SQL = f"""WITH {_A}
SELECT i, CAST(sum(v) AS BIGINT) AS s, CAST(count(*) AS BIGINT) AS n_cells FROM a GROUP BY i"""

MATRIX_COLUMN_SUMS_SQL = f"""WITH {_A}
SELECT j, CAST(sum(v) AS BIGINT) AS s, CAST(count(*) AS BIGINT) AS n_cells FROM a GROUP BY j"""


def _summary(name: str, label: str) -> str:
    return f"""SELECT '{label}' AS matrix, CAST(count(DISTINCT i) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT j) AS BIGINT) AS n_cols, CAST(coalesce(sum(c), 0) AS BIGINT) AS n_cells,
       CAST(coalesce(sum(z), 0) AS BIGINT) AS n_zero, CAST(min(lo) AS BIGINT) AS min_v,
       CAST(max(hi) AS BIGINT) AS max_v,
       CAST(coalesce(sum(CASE WHEN c > 1 THEN c ELSE 0 END), 0) AS BIGINT) AS n_repeated
FROM (SELECT i, j, count(*) AS c, sum(CASE WHEN v = 0 THEN 1 ELSE 0 END) AS z,
             min(v) AS lo, max(v) AS hi FROM {name} GROUP BY i, j)"""


MATRIX_SUMMARY_SQL = f"""WITH {_A}, {_B}
{_summary("a", "left")}
UNION ALL
{_summary("b", "right")}"""

MULTIPLY_SQL = f"WITH {_A}, {_B}, {_DENSE} SELECT i, j, v FROM dense"

MULTIPLY_SPARSE_SQL = f"""WITH {_A}, {_B}
SELECT a.i, b.j, CAST(sum(a.v * b.v) AS BIGINT) AS v FROM a JOIN b ON a.j = b.i GROUP BY 1, 2"""

ROW_DOT_PRODUCTS_SQL = f"""WITH {_B}
SELECT r.i, s.i AS j, CAST(coalesce(d.v, 0) AS BIGINT) AS v
FROM (SELECT DISTINCT i FROM b) r CROSS JOIN (SELECT DISTINCT i FROM b) s
LEFT JOIN (SELECT x.i, y.i AS j, sum(x.v * y.v) AS v FROM b x JOIN b y ON x.j = y.j GROUP BY 1, 2) d
       ON d.i = r.i AND d.j = s.i"""

CROSS_PRODUCT_SQL = f"""WITH {_A}
SELECT x.j, y.j AS l, CAST(sum(x.v * y.v) AS BIGINT) AS v FROM a x JOIN a y ON x.i = y.i
GROUP BY 1, 2"""

SUPPLIER_SIZE_PRODUCT_SQL = """
WITH a AS (SELECT l_suppkey AS i, l_partkey AS j, CAST(sum(CAST(l_quantity AS BIGINT) - 25) AS BIGINT) AS v
           FROM lineitem
           WHERE l_returnflag = 'R' AND l_suppkey IS NOT NULL AND l_partkey IS NOT NULL
           GROUP BY 1, 2 HAVING v IS NOT NULL),
b AS (SELECT p_partkey AS i, CAST(p_size AS BIGINT) AS j, CAST(p_partkey % 7 - 3 AS BIGINT) AS v
      FROM part WHERE p_size IS NOT NULL)
SELECT r.i, s.j, CAST(coalesce(d.v, 0) AS BIGINT) AS v
FROM (SELECT DISTINCT i FROM a) r CROSS JOIN (SELECT DISTINCT j FROM b) s
LEFT JOIN (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM a JOIN b ON a.j = b.i GROUP BY 1, 2) d
       ON d.i = r.i AND d.j = s.j"""

EXPORT_MATRIX_ROWS_SQL = f"""WITH {_A}
SELECT i || chr(9) || string_agg(j || '_' || CAST(v AS VARCHAR), ',' ORDER BY j, v) AS line
FROM a GROUP BY i"""

TRANSPOSE_MATRIX_JOB_SQL = f"""WITH {_B}
SELECT j || chr(9) || string_agg(i || '_' || CAST(v AS VARCHAR), ',' ORDER BY i, v) AS line
FROM b GROUP BY j"""

MATRIX_PRODUCT_JOB_SQL = f"""WITH {_A}, {_B}, {_DENSE}
SELECT i || chr(9) || string_agg(j || '_' || CAST(v AS VARCHAR), ',' ORDER BY j) AS line
FROM dense GROUP BY i"""

ROW_RECOMMENDATIONS_SQL = f"""WITH {_A},
together AS (SELECT x.j AS k, y.j, sum(x.v * y.v) AS v FROM a x JOIN a y ON x.i = y.i GROUP BY 1, 2),
scores AS (SELECT a.i, g.j, sum(a.v * g.v) AS score FROM a JOIN together g ON a.j = g.k GROUP BY 1, 2)
SELECT i, CAST(row_number() OVER (PARTITION BY i ORDER BY score DESC, j) AS INTEGER) AS rank, j, CAST(score AS BIGINT) AS score
FROM scores s WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.i = s.i AND a.j = s.j)
QUALIFY rank <= 10"""
