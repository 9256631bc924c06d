"""Expected-result SQL (DuckDB dialect) for the text queries, over the raw tables as views."""

# Tokens: maximal runs of characters other than space, TAB, LF, CR and form feed.
_TOKENS = r"regexp_extract_all(line, '[^ \t\n\r\f]+')"

WORD_COUNT_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest({_TOKENS}) AS word FROM corpus_lines)
GROUP BY word
"""

TOKENIZE_SQL = f"""
SELECT line_id, CAST(pos AS INTEGER) AS pos, word
FROM (SELECT line_id, unnest(t) AS word, unnest(range(1, len(t) + 1)) AS pos
      FROM (SELECT line_id, {_TOKENS} AS t FROM corpus_lines WHERE line IS NOT NULL))
"""

READ_LINES_SQL = """
SELECT line_id,
       CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
FROM corpus_lines WHERE line IS NOT NULL
"""

DOCUMENT_WORD_COUNT_SQL = r"""
SELECT word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents)
GROUP BY word
"""

SUM_BY_KEY_SQL = f"""
SELECT path, CAST(sum(coalesce(len({_TOKENS}), 0)) AS BIGINT) AS n
FROM corpus_lines GROUP BY path
"""

WORD_COUNT_BY_FILE_SQL = f"""
SELECT path, word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT path, unnest({_TOKENS}) AS word FROM corpus_lines)
GROUP BY path, word
"""

WORD_FILE_INDEX_SQL = f"""
SELECT word, list_sort(list(DISTINCT path)) AS paths
FROM (SELECT path, unnest({_TOKENS}) AS word FROM corpus_lines)
GROUP BY word
"""

DOCUMENT_FREQUENCY_SQL = f"""
SELECT word, CAST(count(DISTINCT path) AS BIGINT) AS n_files
FROM (SELECT path, unnest({_TOKENS}) AS word FROM corpus_lines)
GROUP BY word
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM ({WORD_COUNT_SQL})
QUALIFY rank <= 100
"""

DAILY_WORD_COUNT_SQL = f"""
SELECT CAST(timezone('UTC', written_at) AS DATE) AS day, word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT written_at, unnest({_TOKENS}) AS word FROM corpus_lines)
GROUP BY 1, 2
"""

WORD_COUNT_LATEST_DELIVERY_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest({_TOKENS}) AS word
      FROM (SELECT line FROM corpus_lines
            QUALIFY row_number() OVER (PARTITION BY path, line_no
                                       ORDER BY arrived_at DESC, line_id DESC) = 1))
GROUP BY word
"""

WORD_COOCCURRENCE_SQL = f"""
WITH e AS (SELECT line_id, unnest(list_distinct({_TOKENS})) AS w FROM corpus_lines)
SELECT a.w AS word_a, b.w AS word_b, CAST(count(*) AS BIGINT) AS n_lines
FROM e a JOIN e b ON a.line_id = b.line_id AND a.w < b.w
GROUP BY 1, 2
"""

FILE_DELIVERY_REPORT_SQL = """
SELECT path, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT line_no) AS BIGINT) AS n_lines,
       CAST(max(c) AS BIGINT) AS n_deliveries,
       min(written_at) AS first_written, max(written_at) AS last_written,
       min(arrived_at) AS first_arrived, max(arrived_at) AS last_arrived,
       CAST(max(epoch_us(arrived_at) - epoch_us(written_at)) AS BIGINT) AS max_delay_us
FROM (SELECT *, count(*) OVER (PARTITION BY path, line_no) AS c FROM corpus_lines)
GROUP BY path
"""

_STRIP = "CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END"
# A matrix cell: a label without '_', one '_', an optionally signed integer with blanks around.
_CELL_OK = ("(regexp_full_match(x, '[^_]*_ *[+-]?[0-9]+ *') "
            "AND TRY_CAST(trim(split_part(x, '_', 2)) AS BIGINT) IS NOT NULL)")
_ITEMS = "list_filter(string_split(split_part(t, chr(9), 2), ','), lambda x: x <> '')"
_MATRIX_REASON = f"""CASE WHEN t IS NULL OR t = '' THEN 'empty'
     WHEN NOT contains(t, chr(9)) THEN 'no_tab'
     WHEN NOT coalesce(list_bool_and(list_transform({_ITEMS}, lambda x: {_CELL_OK})), true) THEN 'bad_cell'
     ELSE 'valid' END"""

LINE_QUALITY_REPORT_SQL = f"""
WITH r AS (
  SELECT 'corpus_lines' AS table_name,
         CASE WHEN line IS NULL THEN 'null' WHEN len({_TOKENS}) = 0 THEN 'blank'
              ELSE 'valid' END AS reason
  FROM corpus_lines
  UNION ALL
  SELECT 'friend_lists', CASE WHEN t = '' THEN 'empty' WHEN NOT contains(t, ':') THEN 'no_colon'
                              ELSE 'valid' END
  FROM (SELECT {_STRIP} AS t FROM friend_lists)
  UNION ALL
  SELECT 'follower_lists', CASE WHEN t = '' THEN 'empty' WHEN NOT contains(t, chr(9)) THEN 'no_tab'
                                ELSE 'valid' END
  FROM (SELECT {_STRIP} AS t FROM follower_lists)
  UNION ALL
  SELECT 'matrix_rows', {_MATRIX_REASON} FROM (SELECT {_STRIP} AS t FROM matrix_rows)
  UNION ALL
  SELECT 'factor_rows', {_MATRIX_REASON} FROM (SELECT {_STRIP} AS t FROM factor_rows)
)
SELECT table_name, reason, CAST(count(*) AS BIGINT) AS n FROM r GROUP BY 1, 2
"""

EXPORT_WORD_COUNTS_SQL = f"""
SELECT word || chr(9) || CAST(n AS VARCHAR) AS line FROM ({WORD_COUNT_SQL})
"""

HOURLY_WORD_COUNT_SQL = f"""
SELECT date_trunc('hour', timezone('UTC', written_at)) AS window_start, word,
       CAST(count(*) AS BIGINT) AS n
FROM (SELECT written_at, unnest({_TOKENS}) AS word FROM corpus_lines)
GROUP BY 1, 2
"""

WORD_BIGRAMS_SQL = f"""
SELECT t[k] AS first, t[k + 1] AS second, CAST(count(*) AS BIGINT) AS n
FROM (SELECT t, unnest(range(1, len(t))) AS k
      FROM (SELECT {_TOKENS} AS t FROM corpus_lines WHERE line IS NOT NULL))
GROUP BY 1, 2
"""

WORD_COUNT_HISTORY_SQL = f"""
WITH months AS (SELECT CAST(date_trunc('month', timezone('UTC', arrived_at)) AS DATE) AS month, unnest({_TOKENS}) AS word
                FROM corpus_lines)
SELECT month, word, CAST(count(*) AS BIGINT) AS n_added,
       CAST(sum(count(*)) OVER (PARTITION BY word ORDER BY month) AS BIGINT) AS n_total
FROM months GROUP BY month, word
"""
