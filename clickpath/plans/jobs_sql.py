"""Reference SQL (DuckDB dialect) for the jobs of ``jobs.py``: what each stores and returns."""

from clickpath.plans.reports_sql import (
    NEST_TOP_SESSIONS_SQL,
    PAGE_CONVERSION_SQL,
    TOP_CATEGORIES_SQL,
    _split,
)

_TAB = "chr(9)"


def _num_ok(i: int) -> str:
    return f"(regexp_full_match(f[{i}], '[+-]?[0-9]+') AND TRY_CAST(f[{i}] AS BIGINT) IS NOT NULL)"


# checked: every landed line split on tabs (one trailing CR removed) with its failure reason.
_CHECKED = f"""split AS (
  SELECT file_name, line_no, line, landed_at,
    string_split(regexp_replace(line, '\\r$', ''), {_TAB}) AS f
  FROM visit_log_lines
), checked AS (
  SELECT *, CASE WHEN len(f) < 13 THEN 'fields'
    WHEN NOT ({' AND '.join(_num_ok(i) for i in (2, 4, 7, 8, 13))}) THEN 'number' END AS reason
  FROM split
), loaded AS (
  SELECT file_name, line_no, f[1] AS date, CAST(f[2] AS BIGINT) AS user_id, f[3] AS session_id,
    CAST(f[4] AS BIGINT) AS page_id, f[5] AS action_time, f[6] AS search_keyword,
    CAST(f[7] AS BIGINT) AS click_category_id, CAST(f[8] AS BIGINT) AS click_product_id,
    f[9] AS order_category_ids, f[10] AS order_product_ids, f[11] AS pay_category_ids,
    f[12] AS pay_product_ids, CAST(f[13] AS BIGINT) AS city_id, landed_at
  FROM checked
  WHERE file_name NOT IN (SELECT file_name FROM checked WHERE reason IS NOT NULL)
)"""

INGEST_ACTION_LOG_SQL = f"WITH {_CHECKED} SELECT * FROM loaded"

QUARANTINE_ACTION_LINES_SQL = f"""WITH {_CHECKED}
SELECT file_name, line_no, line, reason FROM checked WHERE reason IS NOT NULL"""

REJECTED_LANDED_FILES_SQL = f"""WITH {_CHECKED}
SELECT file_name, count(*) FILTER (WHERE reason IS NOT NULL) AS malformed_lines
FROM checked GROUP BY file_name HAVING count(*) FILTER (WHERE reason IS NOT NULL) > 0"""

_FILE_TYPE = """CASE WHEN click_category_id <> -1 THEN 'click'
         WHEN order_category_ids <> 'null' THEN 'order'
         WHEN pay_category_ids <> 'null' THEN 'pay' END"""

_FILE_COUNTS = f"""typed AS (SELECT *, {_FILE_TYPE} AS action_type FROM loaded),
items AS (
  SELECT file_name, action_type, CASE action_type
      WHEN 'click' THEN [CAST(click_category_id AS VARCHAR)]
      WHEN 'order' THEN {_split('order_category_ids')}
      ELSE {_split('pay_category_ids')} END AS ids
  FROM typed WHERE action_type IS NOT NULL
), ev AS (SELECT file_name, unnest(ids) AS category_id, action_type FROM items),
c AS (
  SELECT file_name, category_id,
    count(*) FILTER (WHERE action_type = 'click') AS click_count,
    count(*) FILTER (WHERE action_type = 'order') AS order_count,
    count(*) FILTER (WHERE action_type = 'pay') AS pay_count
  FROM ev GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY file_name
    ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS rank
  FROM c
), top AS (SELECT * FROM r WHERE rank <= 10)"""

CATEGORY_TOP10_JOB_SQL = f"""WITH {_CHECKED}, {_FILE_COUNTS}
SELECT file_name, rank, category_id, click_count, order_count, pay_count FROM top"""

SESSION_TOP10_JOB_SQL = f"""WITH {_CHECKED}, {_FILE_COUNTS},
sc AS (
  SELECT file_name, CAST(click_category_id AS VARCHAR) AS category_id, session_id, count(*) AS click_count
  FROM loaded WHERE click_category_id <> -1 GROUP BY ALL
), ranked AS (
  SELECT sc.*, row_number() OVER (PARTITION BY sc.file_name, sc.category_id ORDER BY sc.click_count DESC, sc.session_id) AS rank
  FROM sc SEMI JOIN top ON sc.file_name = top.file_name AND sc.category_id = top.category_id
)
SELECT file_name, category_id, session_id, click_count, rank FROM ranked WHERE rank <= 10"""

PAGE_FLOW_JOB_SQL = f"""WITH {_CHECKED},
ordered AS (
  SELECT file_name, page_id AS from_page,
    lead(page_id) OVER (PARTITION BY file_name, session_id ORDER BY action_time, line_no) AS to_page
  FROM loaded
), tc AS (SELECT file_name, from_page, to_page, count(*) AS transitions FROM ordered WHERE to_page IS NOT NULL GROUP BY ALL),
v AS (SELECT file_name, page_id, count(*) AS visits FROM loaded GROUP BY ALL)
SELECT tc.file_name, tc.from_page, tc.to_page, transitions, visits, transitions / visits AS rate
FROM tc JOIN (VALUES (1, 2), (2, 3), (3, 4), (4, 5), (5, 6)) AS e(from_page, to_page)
  ON tc.from_page = e.from_page AND tc.to_page = e.to_page
JOIN v ON v.file_name = tc.file_name AND v.page_id = tc.from_page"""

REPEATED_LANDED_FILES_SQL = """
WITH files AS (
  SELECT file_name, min(landed_at) AS landed_at, count(*) AS lines,
    string_agg(CAST(line_no AS VARCHAR) || chr(9) || line, chr(10) ORDER BY line_no) AS content
  FROM visit_log_lines GROUP BY file_name
), ranked AS (
  SELECT *, first_value(file_name) OVER (PARTITION BY lines, content ORDER BY landed_at, file_name) AS original_file
  FROM files
)
SELECT file_name, original_file, lines FROM ranked WHERE file_name <> original_file"""

DEDUPE_ACTIONS_SQL = "SELECT DISTINCT * FROM user_visit_action"

UPSERT_DAILY_CATEGORY_COUNTS_SQL = f"""WITH typed AS (
  SELECT *, CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
         WHEN order_category_ids IS NOT NULL AND order_category_ids <> 'null' THEN 'order'
         WHEN pay_category_ids IS NOT NULL AND pay_category_ids <> 'null' THEN 'pay' END AS action_type
  FROM user_visit_action
), items AS (
  SELECT date, action_type, CASE action_type
      WHEN 'click' THEN [CAST(click_category_id AS VARCHAR)]
      WHEN 'order' THEN {_split('order_category_ids')}
      ELSE {_split('pay_category_ids')} END AS ids
  FROM typed WHERE action_type IS NOT NULL
), ev AS (SELECT date AS count_date, unnest(ids) AS category_id, action_type FROM items),
new AS (SELECT count_date, category_id, action_type, count(*) AS n FROM ev GROUP BY ALL),
old AS (
  SELECT count_date, category_id, action_type, CAST(sum(n) AS BIGINT) AS n
  FROM (SELECT DISTINCT * FROM daily_category_counts) GROUP BY ALL
)
SELECT * FROM old WHERE count_date NOT IN (SELECT count_date FROM new)
UNION ALL SELECT * FROM new"""

REPORT_ENTRY_SQL = TOP_CATEGORIES_SQL

CATEGORY_REPORT_LINES_SQL = f"""SELECT rank,
  'CategoryCountInfo(' || category_id || ',' || click_count || ',' || order_count || ',' || pay_count || ')' AS line
FROM ({TOP_CATEGORIES_SQL})"""

SESSION_REPORT_LINES_SQL = f"""SELECT category_id,
  '(' || category_id || ',List(' ||
  array_to_string(list_transform(sessions, lambda s: '(' || s.session_id || ',' || s.click_count || ')'), ', ') || '))' AS line
FROM ({NEST_TOP_SESSIONS_SQL})"""

PAGE_CONVERSION_REPORT_LINES_SQL = f"""SELECT from_page, to_page, from_page || '-' || to_page || '=' || rate AS line
FROM ({PAGE_CONVERSION_SQL})"""

LANDED_COUNTS_REFRESH_SQL = f"""WITH {_CHECKED}, copies AS ({REPEATED_LANDED_FILES_SQL}),
typed AS (SELECT *, {_FILE_TYPE} AS action_type FROM loaded WHERE file_name NOT IN (SELECT file_name FROM copies)),
ev AS (
  SELECT date AS count_date, action_type, unnest(CASE action_type
      WHEN 'click' THEN [CAST(click_category_id AS VARCHAR)]
      WHEN 'order' THEN {_split('order_category_ids')}
      ELSE {_split('pay_category_ids')} END) AS category_id
  FROM typed WHERE action_type IS NOT NULL
)
SELECT count_date, category_id, action_type, count(*) AS n FROM ev GROUP BY ALL
UNION ALL
SELECT count_date, category_id, action_type, CAST(sum(n) AS BIGINT) AS n
FROM (SELECT DISTINCT * FROM daily_category_counts) WHERE count_date NOT IN (SELECT count_date FROM ev) GROUP BY ALL"""

LANDED_FILE_LATENCY_SQL = f"""WITH {_CHECKED},
t AS (
  SELECT file_name, landed_at,
    CASE WHEN reason IS NULL AND regexp_full_match(f[5], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{1,2}}:[0-9]{{2}}:[0-5][0-9]')
         THEN epoch(try_strptime(replace(f[5], 'T', ' '), '%Y-%m-%d %H:%M:%S')) END AS secs
  FROM checked
), files AS (SELECT file_name, max(landed_at) AS landed_at, (epoch(max(landed_at)) - max(secs)) / 60 AS m FROM t GROUP BY file_name)
SELECT strftime(landed_at, '%Y-%m-%d') AS landing_date, count(*) AS files, count(m) AS timed_files, median(m) AS median_minutes,
  max(m) AS max_minutes, first(file_name ORDER BY m DESC NULLS LAST, file_name) FILTER (WHERE m IS NOT NULL) AS latest_file
FROM files GROUP BY landing_date"""


def _mended(i: int) -> str:
    """A number field without outer spaces, full-width digits and a final point with zeros."""
    return f"regexp_replace(translate(trim(f[{i}], ' '), '\uff10\uff11\uff12\uff13\uff14\uff15\uff16\uff17\uff18\uff19', '0123456789'), '[.]0+$', '')"


_HEADER = "['date', 'user_id', 'session_id', 'page_id', 'action_time', 'search_keyword', 'click_category_id', 'click_product_id', 'order_category_ids', 'order_product_ids', 'pay_category_ids', 'pay_product_ids', 'city_id']"

REPAIR_REJECTED_FILES_SQL = f"""WITH {_CHECKED}, m AS (
  SELECT file_name, line_no, landed_at, reason IS NOT NULL AS repaired, len(f) AS k,
    [{', '.join(_mended(i) if i in (2, 4, 7, 8, 13) else f'f[{i}]' for i in range(1, 14))}] AS f
  FROM checked
  WHERE file_name IN (SELECT file_name FROM checked WHERE reason IS NOT NULL)
    AND NOT regexp_full_match(regexp_replace(line, '\\r$', ''), ' *') AND f[1:13] <> {_HEADER}
), beyond AS (SELECT file_name FROM m WHERE k < 13 OR NOT ({' AND '.join(_num_ok(i) for i in (2, 4, 7, 8, 13))}))
SELECT file_name, line_no, f[1], CAST(f[2] AS BIGINT), f[3], CAST(f[4] AS BIGINT), f[5], f[6], CAST(f[7] AS BIGINT), CAST(f[8] AS BIGINT),
  f[9], f[10], f[11], f[12], CAST(f[13] AS BIGINT), landed_at, repaired
FROM m WHERE file_name NOT IN (FROM beyond)"""
