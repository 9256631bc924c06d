"""Expected-result SQL (DuckDB dialect) for the graph queries, over the raw tables as views."""

_STRIP = "CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END"

# Valid friend lists: person before the first ':', non-empty items between the first and second ':'.
_LISTS = f"""lists AS (
  SELECT line_id, arrived_at, split_part(t, ':', 1) AS person,
         list_filter(string_split(split_part(t, ':', 2), ','), lambda x: x <> '') AS friends
  FROM (SELECT line_id, arrived_at, {_STRIP} AS t FROM friend_lists)
  WHERE t <> '' AND contains(t, ':'))"""

_EDGES = """edges AS (
  SELECT line_id, CAST(pos AS INTEGER) AS pos, friend, person
  FROM (SELECT line_id, person, unnest(friends) AS friend, unnest(range(1, len(friends) + 1)) AS pos
        FROM lists))"""

_FOLLOWERS = f"""followers AS (
  SELECT line_id, split_part(t, chr(9), 1) AS friend,
         list_filter(string_split(split_part(t, chr(9), 2), ','), lambda x: x <> '') AS persons
  FROM (SELECT line_id, {_STRIP} AS t FROM follower_lists)
  WHERE t <> '' AND contains(t, chr(9)))"""

# Positional pairs of each friend's edges sorted by person (multiset common friends).
_EDGE_PAIRS = """ranked AS (
  SELECT friend, person, row_number() OVER (PARTITION BY friend ORDER BY person, line_id, pos) AS k
  FROM edges),
pairs AS (SELECT x.person AS person_a, y.person AS person_b, x.friend
          FROM ranked x JOIN ranked y ON x.friend = y.friend AND x.k < y.k)"""

_COMMON = """common AS (SELECT person_a, person_b, list_sort(list(friend)) AS friends
                       FROM pairs GROUP BY 1, 2)"""

_DISTINCT_PAIRS = """dedges AS (SELECT DISTINCT friend, person FROM edges),
dpairs AS (SELECT x.person AS person_a, y.person AS person_b, x.friend
           FROM dedges x JOIN dedges y ON x.friend = y.friend AND x.person < y.person)"""

_FOLLOWER_PAIRS = """sorted_items AS (
  SELECT line_id, friend, unnest(p) AS person, unnest(range(1, len(p) + 1)) AS k
  FROM (SELECT line_id, friend, list_sort(persons) AS p FROM followers)),
fpairs AS (SELECT x.line_id, x.person AS person_a, y.person AS person_b, x.friend
           FROM sorted_items x JOIN sorted_items y ON x.line_id = y.line_id AND x.k < y.k)"""

PARSE_FRIEND_LISTS_SQL = f"WITH {_LISTS} SELECT line_id, person, friends FROM lists"

PARSE_FOLLOWER_LISTS_SQL = f"WITH {_FOLLOWERS} SELECT line_id, friend, persons FROM followers"

FRIEND_EDGES_SQL = f"WITH {_LISTS}, {_EDGES} SELECT line_id, pos, friend, person FROM edges"

COLLECT_FOLLOWERS_SQL = f"""WITH {_LISTS}, {_EDGES}
SELECT friend, list_sort(list(person)) AS persons FROM edges GROUP BY friend"""

FOLLOWER_COUNTS_SQL = f"""WITH {_LISTS}, {_EDGES}
SELECT friend, CAST(count(DISTINCT person) AS BIGINT) AS n_followers,
       CAST(count(*) AS BIGINT) AS n_edges
FROM edges GROUP BY friend"""

TOP_FOLLOWED_SQL = f"""WITH {_LISTS}, {_EDGES},
c AS (SELECT friend, CAST(count(*) AS BIGINT) AS n_edges,
             CAST(count(DISTINCT person) AS BIGINT) AS n_followers FROM edges GROUP BY friend)
SELECT CAST(row_number() OVER (ORDER BY n_edges DESC, friend) AS INTEGER) AS rank, friend,
       n_edges, n_followers, CAST(n_edges * (n_edges - 1) / 2 AS BIGINT) AS n_pairs
FROM c QUALIFY rank <= 100"""

FOLLOWER_PAIRS_SQL = f"""WITH {_FOLLOWERS}, {_FOLLOWER_PAIRS}
SELECT line_id, person_a, person_b, friend FROM fpairs"""

COLLECT_PAIR_FRIENDS_SQL = f"""WITH {_FOLLOWERS}, {_FOLLOWER_PAIRS}
SELECT person_a, person_b, list_sort(list(friend)) AS friends FROM fpairs GROUP BY 1, 2"""

COMMON_FRIENDS_SQL = f"""WITH {_LISTS}, {_EDGES}, {_EDGE_PAIRS}, {_COMMON}
SELECT person_a, person_b, friends FROM common"""

COMMON_FRIENDS_DISTINCT_SQL = f"""WITH {_LISTS}, {_EDGES}, {_DISTINCT_PAIRS}
SELECT person_a, person_b, list_sort(list(friend)) AS friends FROM dpairs GROUP BY 1, 2"""

COMMON_FRIEND_COUNTS_SQL = f"""WITH {_LISTS}, {_EDGES}, {_DISTINCT_PAIRS}
SELECT person_a, person_b, CAST(count(*) AS BIGINT) AS n FROM dpairs GROUP BY 1, 2"""

TOP_COMMON_FRIEND_PAIRS_SQL = f"""WITH {_LISTS}, {_EDGES}, {_DISTINCT_PAIRS},
c AS (SELECT person_a, person_b, CAST(count(*) AS BIGINT) AS n FROM dpairs GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY n DESC, person_a, person_b) AS INTEGER) AS rank,
       person_a, person_b, n
FROM c QUALIFY rank <= 1000"""

FRIEND_RECOMMENDATIONS_SQL = f"""WITH {_LISTS}, {_EDGES}, {_DISTINCT_PAIRS},
c AS (SELECT person_a, person_b, CAST(count(*) AS BIGINT) AS n FROM dpairs GROUP BY 1, 2),
both_ways AS (SELECT person_a AS person, person_b AS candidate, n FROM c
              UNION ALL SELECT person_b, person_a, n FROM c),
fresh AS (SELECT * FROM both_ways b
          WHERE NOT EXISTS (SELECT 1 FROM dedges e WHERE e.person = b.person AND e.friend = b.candidate))
SELECT person, candidate, n AS n_common,
       CAST(row_number() OVER (PARTITION BY person ORDER BY n DESC, candidate) AS INTEGER) AS rank
FROM fresh QUALIFY rank <= 10"""

MUTUAL_FRIENDSHIPS_SQL = f"""WITH {_LISTS}, {_EDGES}
SELECT DISTINCT e1.person AS person_a, e1.friend AS person_b
FROM edges e1 JOIN edges e2 ON e1.person = e2.friend AND e1.friend = e2.person
WHERE e1.person < e1.friend"""

LIST_SIZE_HISTOGRAM_SQL = f"""WITH {_LISTS}, {_FOLLOWERS},
s AS (SELECT 'friend_lists' AS table_name, CAST(len(friends) AS BIGINT) AS size FROM lists
      UNION ALL SELECT 'follower_lists', CAST(len(persons) AS BIGINT) FROM followers)
SELECT table_name, size, CAST(count(*) AS BIGINT) AS n_lines FROM s GROUP BY 1, 2"""

PAIR_ROW_TOTALS_SQL = f"""WITH {_LISTS}, {_EDGES}, {_FOLLOWERS},
d AS (SELECT count(*) AS d FROM edges GROUP BY friend)
SELECT 'friend_lists' AS table_name, CAST(coalesce(sum(d * (d - 1) / 2), 0) AS BIGINT) AS n_pairs,
       CAST(coalesce(max(d), 0) AS BIGINT) AS max_d FROM d
UNION ALL
SELECT 'follower_lists', CAST(coalesce(sum(len(persons) * (len(persons) - 1) / 2), 0) AS BIGINT),
       CAST(coalesce(max(len(persons)), 0) AS BIGINT) FROM followers"""

CURRENT_FRIEND_LISTS_SQL = f"""WITH {_LISTS}
SELECT person, friends, line_id, arrived_at FROM lists
QUALIFY row_number() OVER (PARTITION BY person ORDER BY arrived_at DESC, line_id DESC) = 1"""

CURRENT_COMMON_FRIENDS_SQL = f"""WITH {_LISTS.replace("lists AS", "all_lists AS", 1)},
lists AS (SELECT * FROM all_lists
          QUALIFY row_number() OVER (PARTITION BY person ORDER BY arrived_at DESC, line_id DESC) = 1),
{_EDGES}, {_EDGE_PAIRS}, {_COMMON}
SELECT person_a, person_b, friends FROM common"""

BULK_BUYER_COMMON_PARTS_SQL = """
WITH e AS (SELECT DISTINCT CAST(o_custkey AS VARCHAR) AS person, CAST(l_partkey AS VARCHAR) AS friend
           FROM lineitem JOIN orders ON l_orderkey = o_orderkey WHERE l_quantity >= 45)
SELECT x.person AS person_a, y.person AS person_b, string_agg(x.friend, ' ' ORDER BY x.friend) AS friends
FROM e x JOIN e y ON x.friend = y.friend AND x.person < y.person
GROUP BY 1, 2"""

EXPORT_FOLLOWER_LISTS_SQL = f"""WITH {_LISTS}, {_EDGES}
SELECT friend || chr(9) || array_to_string(list_sort(list(person)), ',') || ',' AS line
FROM edges GROUP BY friend"""

EXPORT_COMMON_FRIENDS_SQL = f"""WITH {_LISTS}, {_EDGES}, {_EDGE_PAIRS}, {_COMMON}
SELECT person_a || '-' || person_b || chr(9) || array_to_string(friends, ' ') || ' ' AS line
FROM common"""

PAIR_FRIENDS_JOB_SQL = f"""WITH {_FOLLOWERS}, {_FOLLOWER_PAIRS}
SELECT person_a || '-' || person_b || chr(9) || array_to_string(list_sort(list(friend)), ' ') || ' '
       AS line
FROM fpairs GROUP BY person_a, person_b"""

FRIEND_TRIANGLES_SQL = f"""WITH {_LISTS}, {_EDGES},
links AS (SELECT DISTINCT person AS a, friend AS b FROM edges WHERE person <> friend
          UNION SELECT DISTINCT friend, person FROM edges WHERE person <> friend),
counts AS (SELECT a AS id, count(*) AS n_links FROM links GROUP BY a),
triangles AS (SELECT x.a AS id, count(*) AS n FROM links x
              JOIN links y ON x.a = y.a AND x.b < y.b JOIN links z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT id, n_links, coalesce(n, 0) AS n_triangles,
       CASE WHEN n_links > 1 THEN coalesce(n, 0) / (n_links * (n_links - 1) / 2) END AS cohesion
FROM counts LEFT JOIN triangles USING (id)"""

FRIEND_LIST_CHANGES_SQL = f"""WITH {_LISTS},
steps AS (SELECT *, row_number() OVER w AS step, lead(line_id) OVER w AS next_line, lead(arrived_at) OVER w AS next_at
          FROM lists WINDOW w AS (PARTITION BY person ORDER BY arrived_at, line_id)),
items AS (SELECT DISTINCT person, unnest(friends) AS friend, step, line_id, arrived_at, next_line, next_at FROM steps)
SELECT line_id, friend, person, arrived_at, 'added' AS change FROM items i
WHERE NOT EXISTS (SELECT 1 FROM items e WHERE e.person = i.person AND e.friend = i.friend AND e.step = i.step - 1)
UNION ALL
SELECT next_line, friend, person, next_at, 'removed' FROM items i
WHERE next_line IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM items e WHERE e.person = i.person AND e.friend = i.friend AND e.step = i.step + 1)"""

FOLLOWER_EXPORT_DIFFERENCES_SQL = f"""WITH {_LISTS}, {_EDGES}, {_FOLLOWERS},
one AS (SELECT friend, person FROM edges), other AS (SELECT friend, unnest(persons) AS person FROM followers)
SELECT *, 'follower_lists' AS missing_from FROM (SELECT * FROM one EXCEPT SELECT * FROM other)
UNION ALL
SELECT *, 'friend_lists' FROM (SELECT * FROM other EXCEPT SELECT * FROM one)"""
