"""Reference SQL (DuckDB dialect) for the reports of ``reports.py``.

Each constant states, over views named like the stored tables, what the report
of the same name returns. They are written the plain way (one window per
session, exact distinct counts) and serve as independent checks of the Spark
plans in the tests.
"""


def _split(col: str) -> str:
    """A comma list split like the JVM's String.split(','): trailing empty items dropped."""
    trimmed = f"regexp_replace({col}, ',+$', '')"
    return (
        f"CASE WHEN {col} = '' THEN [''] "
        f"WHEN {trimmed} = '' THEN []::VARCHAR[] "
        f"ELSE string_split({trimmed}, ',') END"
    )


_TYPE = """CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
         WHEN order_category_ids IS NOT NULL AND order_category_ids <> 'null' THEN 'order'
         WHEN pay_category_ids IS NOT NULL AND pay_category_ids <> 'null' THEN 'pay' END"""

_SEARCH = "(search_keyword IS NOT NULL AND search_keyword <> 'null')"

# typed: the log with its action type; events: one row per category event.
_EVENTS = f"""typed AS (
  SELECT *, {_TYPE} AS action_type FROM user_visit_action
), items AS (
  SELECT *, CASE action_type
      WHEN 'click' THEN [CAST(click_category_id AS VARCHAR)]
      WHEN 'order' THEN {_split('order_category_ids')}
      ELSE {_split('pay_category_ids')} END AS ids
  FROM typed WHERE action_type IS NOT NULL
), events AS (
  SELECT seq, session_id, date, city_id, unnest(ids) AS category_id, action_type FROM items
)"""

_COUNTS = """counts AS (
  SELECT category_id,
    count(*) FILTER (WHERE action_type = 'click') AS click_count,
    count(*) FILTER (WHERE action_type = 'order') AS order_count,
    count(*) FILTER (WHERE action_type = 'pay') AS pay_count
  FROM events GROUP BY category_id
)"""

_RANK = "ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id"

# ordered: every row with its position in the session and the next row's page.
_ORDERED = """ordered AS (
  SELECT session_id, date, page_id,
    row_number() OVER w AS step,
    lead(page_id) OVER w AS to_page
  FROM user_visit_action
  WINDOW w AS (PARTITION BY session_id ORDER BY action_time, seq)
), trans AS (
  SELECT session_id, step, date, page_id AS from_page, to_page FROM ordered WHERE to_page IS NOT NULL
)"""

_PATH_EDGES = "(VALUES (1, 2), (2, 3), (3, 4), (4, 5), (5, 6)) AS e(from_page, to_page)"

CATEGORY_EVENTS_SQL = f"WITH {_EVENTS} SELECT seq, category_id, action_type FROM events"

CLASSIFY_ACTIONS_SQL = f"SELECT seq, {_TYPE} AS action_type FROM user_visit_action"

CONFLICTING_ACTION_ROWS_SQL = """
WITH f AS (
  SELECT seq,
    coalesce(click_category_id <> -1, false) AS has_click,
    coalesce(order_category_ids <> 'null', false) AS has_order,
    coalesce(pay_category_ids <> 'null', false) AS has_pay
  FROM user_visit_action
)
SELECT seq, has_click, has_order, has_pay,
  CASE WHEN has_click THEN 'click' WHEN has_order THEN 'order' WHEN has_pay THEN 'pay' END AS action_type
FROM f WHERE CAST(has_click AS INT) + CAST(has_order AS INT) + CAST(has_pay AS INT) >= 2
"""

CATEGORY_COUNTS_SQL = f"WITH {_EVENTS}, {_COUNTS} SELECT * FROM counts"

CATEGORY_ACTION_COUNTS_SQL = f"""WITH {_EVENTS}
SELECT category_id, action_type, count(*) AS n FROM events GROUP BY ALL"""

DAILY_CATEGORY_ACTION_COUNTS_SQL = f"""WITH {_EVENTS}
SELECT date AS count_date, category_id, action_type, count(*) AS n FROM events GROUP BY ALL"""

MERGE_ACTION_COUNTS_SQL = f"""WITH {_EVENTS},
stored AS (SELECT DISTINCT count_date, category_id, action_type, n FROM daily_category_counts),
both_sides AS (
  SELECT category_id, action_type, n FROM stored
  UNION ALL SELECT category_id, action_type, 1 AS n FROM events
)
SELECT category_id, action_type, CAST(sum(n) AS BIGINT) AS n FROM both_sides GROUP BY ALL"""

PIVOT_ACTION_COUNTS_SQL = """
WITH stored AS (SELECT DISTINCT count_date, category_id, action_type, n FROM daily_category_counts)
SELECT category_id,
  CAST(coalesce(sum(n) FILTER (WHERE action_type = 'click'), 0) AS BIGINT) AS click_count,
  CAST(coalesce(sum(n) FILTER (WHERE action_type = 'order'), 0) AS BIGINT) AS order_count,
  CAST(coalesce(sum(n) FILTER (WHERE action_type = 'pay'), 0) AS BIGINT) AS pay_count
FROM stored GROUP BY category_id"""

TOP_CATEGORIES_SQL = f"""WITH {_EVENTS}, {_COUNTS}
SELECT row_number() OVER ({_RANK}) AS rank, category_id, click_count, order_count, pay_count
FROM counts {_RANK} LIMIT 10"""

TOP_CATEGORIES_PER_DAY_SQL = f"""WITH {_EVENTS},
c AS (
  SELECT date, category_id,
    count(*) FILTER (WHERE action_type = 'click') AS click_count,
    count(*) FILTER (WHERE action_type = 'order') AS order_count,
    count(*) FILTER (WHERE action_type = 'pay') AS pay_count
  FROM events GROUP BY date, category_id
), r AS (SELECT *, row_number() OVER (PARTITION BY date {_RANK}) AS rank FROM c)
SELECT date, rank, category_id, click_count, order_count, pay_count FROM r WHERE rank <= 10"""

TOP_CATEGORIES_PER_CITY_SQL = f"""WITH {_EVENTS},
c AS (
  SELECT city_id, category_id,
    count(*) FILTER (WHERE action_type = 'click') AS click_count,
    count(*) FILTER (WHERE action_type = 'order') AS order_count,
    count(*) FILTER (WHERE action_type = 'pay') AS pay_count
  FROM events GROUP BY city_id, category_id
), r AS (SELECT *, row_number() OVER (PARTITION BY city_id {_RANK}) AS rank FROM c)
SELECT city_id, rank, category_id, click_count, order_count, pay_count FROM r WHERE rank <= 10"""

TOP_CATEGORIES_WITH_HISTORY_SQL = f"""WITH {_EVENTS},
stored AS (SELECT DISTINCT count_date, category_id, action_type, n FROM daily_category_counts),
both_sides AS (
  SELECT category_id, action_type, n FROM stored
  UNION ALL SELECT category_id, action_type, 1 AS n FROM events
), w AS (
  SELECT category_id,
    CAST(coalesce(sum(n) FILTER (WHERE action_type = 'click'), 0) AS BIGINT) AS click_count,
    CAST(coalesce(sum(n) FILTER (WHERE action_type = 'order'), 0) AS BIGINT) AS order_count,
    CAST(coalesce(sum(n) FILTER (WHERE action_type = 'pay'), 0) AS BIGINT) AS pay_count
  FROM both_sides GROUP BY category_id
)
SELECT row_number() OVER ({_RANK}) AS rank, category_id, click_count, order_count, pay_count
FROM w {_RANK} LIMIT 10"""

TOP_PRODUCTS_SQL = f"""WITH typed AS (SELECT *, {_TYPE} AS action_type FROM user_visit_action),
items AS (
  SELECT action_type, CASE action_type
      WHEN 'click' THEN CASE WHEN click_product_id IS NOT NULL AND click_product_id <> -1
                             THEN [CAST(click_product_id AS VARCHAR)] ELSE []::VARCHAR[] END
      WHEN 'order' THEN CASE WHEN order_product_ids IS NULL OR order_product_ids = 'null' THEN []::VARCHAR[]
                             ELSE {_split('order_product_ids')} END
      ELSE CASE WHEN pay_product_ids IS NULL OR pay_product_ids = 'null' THEN []::VARCHAR[]
                ELSE {_split('pay_product_ids')} END END AS ids
  FROM typed WHERE action_type IS NOT NULL
), ev AS (SELECT unnest(ids) AS product_id, action_type FROM items),
c AS (
  SELECT product_id,
    count(*) FILTER (WHERE action_type = 'click') AS click_count,
    count(*) FILTER (WHERE action_type = 'order') AS order_count,
    count(*) FILTER (WHERE action_type = 'pay') AS pay_count
  FROM ev GROUP BY product_id
)
SELECT row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, product_id) AS rank,
  product_id, click_count, order_count, pay_count
FROM c ORDER BY rank LIMIT 10"""

CATEGORY_CONVERSION_RATIOS_SQL = f"""WITH {_EVENTS}, {_COUNTS}
SELECT category_id, click_count, order_count, pay_count,
  CASE WHEN click_count <> 0 THEN order_count / click_count END AS order_per_click,
  CASE WHEN order_count <> 0 THEN pay_count / order_count END AS pay_per_order
FROM counts"""

ODD_CATEGORY_IDS_SQL = f"""WITH {_EVENTS}
SELECT category_id, action_type, count(*) AS n FROM events
WHERE NOT regexp_full_match(category_id, '0|-?[1-9][0-9]*')
GROUP BY ALL"""

SESSION_CLICK_COUNTS_SQL = """
SELECT CAST(click_category_id AS VARCHAR) AS category_id, session_id, count(*) AS click_count
FROM user_visit_action WHERE click_category_id IS NOT NULL AND click_category_id <> -1
GROUP BY ALL"""

_TOP_SESSIONS = f"""WITH {_EVENTS}, {_COUNTS},
top AS (SELECT category_id FROM counts {_RANK} LIMIT 10),
sc AS (
  SELECT CAST(click_category_id AS VARCHAR) AS category_id, session_id, count(*) AS click_count
  FROM user_visit_action WHERE click_category_id IS NOT NULL AND click_category_id <> -1
  GROUP BY ALL
), ranked AS (
  SELECT sc.*, row_number() OVER (PARTITION BY sc.category_id ORDER BY click_count DESC, session_id) AS rank
  FROM sc SEMI JOIN top ON sc.category_id = top.category_id
), kept AS (SELECT * FROM ranked WHERE rank <= 10)"""

TOP_SESSIONS_PER_CATEGORY_SQL = f"{_TOP_SESSIONS} SELECT category_id, session_id, click_count, rank FROM kept"

TOP_SESSIONS_EVERY_CATEGORY_SQL = """
WITH sc AS (
  SELECT CAST(click_category_id AS VARCHAR) AS category_id, session_id, count(*) AS click_count
  FROM user_visit_action WHERE click_category_id IS NOT NULL AND click_category_id <> -1
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) AS rank FROM sc
)
SELECT category_id, session_id, click_count, rank FROM ranked WHERE rank <= 10"""

PAGE_VISITS_SQL = "SELECT page_id, count(*) AS visits FROM user_visit_action GROUP BY page_id"

SESSION_PAGE_SEQUENCES_SQL = f"WITH {_ORDERED} SELECT session_id, step, page_id FROM ordered"

PAGE_TRANSITIONS_SQL = f"WITH {_ORDERED} SELECT session_id, step, from_page, to_page FROM trans"

TRANSITION_COUNTS_SQL = f"""WITH {_ORDERED}
SELECT from_page, to_page, count(*) AS transitions FROM trans GROUP BY ALL"""

PAGE_TRANSITION_RATES_SQL = f"""WITH {_ORDERED},
tc AS (SELECT from_page, to_page, count(*) AS transitions FROM trans GROUP BY ALL),
v AS (SELECT page_id, count(*) AS visits FROM user_visit_action GROUP BY page_id)
SELECT from_page, to_page, transitions, visits, transitions / visits AS rate
FROM tc JOIN v ON v.page_id = tc.from_page"""

PAGE_CONVERSION_SQL = f"""WITH {_ORDERED},
tc AS (SELECT from_page, to_page, count(*) AS transitions FROM trans GROUP BY ALL),
v AS (SELECT page_id, count(*) AS visits FROM user_visit_action GROUP BY page_id)
SELECT tc.from_page, tc.to_page, transitions, visits, transitions / visits AS rate
FROM tc JOIN {_PATH_EDGES} ON tc.from_page = e.from_page AND tc.to_page = e.to_page
JOIN v ON v.page_id = tc.from_page"""

PAGE_CONVERSION_ALL_PATHS_SQL = f"""WITH {_ORDERED},
tc AS (SELECT from_page, to_page, count(*) AS transitions FROM trans GROUP BY ALL),
v AS (SELECT page_id, count(*) AS visits FROM user_visit_action GROUP BY page_id),
steps AS (SELECT DISTINCT path_id, step, page_id FROM page_paths),
edges AS (
  SELECT DISTINCT path_id, from_page, to_page FROM (
    SELECT path_id, page_id AS from_page, lead(page_id) OVER (PARTITION BY path_id ORDER BY step) AS to_page
    FROM steps) WHERE to_page IS NOT NULL
)
SELECT path_id, tc.from_page, tc.to_page, transitions, visits, transitions / visits AS rate
FROM edges JOIN tc ON tc.from_page = edges.from_page AND tc.to_page = edges.to_page
JOIN v ON v.page_id = tc.from_page"""

PAGE_CONVERSION_PER_DAY_SQL = f"""WITH {_ORDERED},
tc AS (SELECT date, from_page, to_page, count(*) AS transitions FROM trans GROUP BY ALL),
v AS (SELECT date, page_id, count(*) AS visits FROM user_visit_action GROUP BY ALL)
SELECT tc.date, tc.from_page, tc.to_page, transitions, visits, transitions / visits AS rate
FROM tc JOIN {_PATH_EDGES} ON tc.from_page = e.from_page AND tc.to_page = e.to_page
JOIN v ON v.page_id = tc.from_page AND v.date = tc.date"""

PATH_CUMULATIVE_CONVERSION_SQL = f"""WITH {_ORDERED},
tc AS (SELECT from_page, to_page, count(*) AS transitions FROM trans GROUP BY ALL),
v AS (SELECT page_id, count(*) AS visits FROM user_visit_action GROUP BY page_id),
steps AS (SELECT * FROM (VALUES (1, 1, 2), (2, 2, 3), (3, 3, 4), (4, 4, 5), (5, 5, 6)) AS s(step, from_page, to_page)),
r AS (
  SELECT CAST(steps.step AS BIGINT) AS step, CAST(steps.from_page AS BIGINT) AS from_page,
    CAST(steps.to_page AS BIGINT) AS to_page, coalesce(tc.transitions / v.visits, 0.0) AS rate
  FROM steps LEFT JOIN tc ON tc.from_page = steps.from_page AND tc.to_page = steps.to_page
  LEFT JOIN v ON v.page_id = steps.from_page
)
SELECT step, from_page, to_page, rate,
  product(rate) OVER (ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_rate
FROM r"""

SESSION_ENTRY_PAGES_SQL = f"""WITH {_ORDERED}
SELECT page_id, count(*) AS entries FROM ordered WHERE step = 1 GROUP BY page_id"""

SESSION_EXIT_PAGES_SQL = f"""WITH {_ORDERED},
e AS (SELECT page_id, count(*) AS exits FROM ordered WHERE to_page IS NULL GROUP BY page_id),
v AS (SELECT page_id, count(*) AS visits FROM user_visit_action GROUP BY page_id)
SELECT e.page_id, exits, visits, exits / visits AS exit_rate FROM e JOIN v USING (page_id)"""

SESSION_LENGTH_HISTOGRAM_SQL = """
SELECT actions, count(*) AS sessions FROM (
  SELECT session_id, count(*) AS actions FROM user_visit_action GROUP BY session_id
) GROUP BY actions"""

SESSION_SUMMARY_SQL = f"""WITH {_ORDERED},
ends AS (
  SELECT session_id,
    max(page_id) FILTER (WHERE step = 1) AS entry_page,
    max(page_id) FILTER (WHERE to_page IS NULL) AS exit_page
  FROM ordered GROUP BY session_id
), typed AS (SELECT *, {_TYPE} AS action_type FROM user_visit_action),
agg AS (
  SELECT session_id, count(*) AS actions,
    count(*) FILTER (WHERE action_type = 'click') AS clicks,
    count(*) FILTER (WHERE action_type = 'order') AS orders,
    count(*) FILTER (WHERE action_type = 'pay') AS pays,
    count(DISTINCT page_id) AS distinct_pages,
    min(action_time) AS first_action_time, max(action_time) AS last_action_time
  FROM typed GROUP BY session_id
)
SELECT agg.*, entry_page, exit_page FROM agg JOIN ends USING (session_id)"""

_PROFILE_COLUMNS = (
    "date", "user_id", "session_id", "page_id", "action_time", "search_keyword", "click_category_id",
    "click_product_id", "order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids",
    "city_id", "seq",
)
_NUMBER_SENTINEL = ("click_category_id", "click_product_id")
_TEXT_SENTINEL = ("search_keyword", "order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids")


def _profile_of(c: str) -> str:
    if c in _NUMBER_SENTINEL:
        sentinel = f"count(*) FILTER (WHERE {c} = -1)"
    elif c in _TEXT_SENTINEL:
        sentinel = f"count(*) FILTER (WHERE {c} = 'null')"
    else:
        sentinel = "CAST(0 AS BIGINT)"
    return (
        f"SELECT '{c}' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
        f"{sentinel} AS sentinel_count, count(DISTINCT {c}) AS distinct_count FROM user_visit_action"
    )


ACTION_LOG_PROFILE_SQL = "\nUNION ALL\n".join(_profile_of(c) for c in _PROFILE_COLUMNS)

DAILY_ACTIVITY_SQL = f"""WITH typed AS (SELECT *, {_TYPE} AS action_type FROM user_visit_action)
SELECT date, count(*) AS actions, count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS users,
  count(*) FILTER (WHERE action_type = 'click') AS clicks,
  count(*) FILTER (WHERE action_type = 'order') AS orders,
  count(*) FILTER (WHERE action_type = 'pay') AS pays,
  count(*) FILTER (WHERE {_SEARCH}) AS searches
FROM typed GROUP BY date"""

USER_ACTIVITY_SQL = f"""WITH typed AS (SELECT *, {_TYPE} AS action_type FROM user_visit_action)
SELECT user_id, count(DISTINCT session_id) AS sessions, count(*) AS actions,
  count(*) FILTER (WHERE action_type = 'click') AS clicks,
  count(*) FILTER (WHERE action_type = 'order') AS orders,
  count(*) FILTER (WHERE action_type = 'pay') AS pays,
  min(date) AS first_date, max(date) AS last_date
FROM typed GROUP BY user_id"""

PAGE_ACTION_MIX_SQL = f"""WITH typed AS (SELECT *, {_TYPE} AS action_type FROM user_visit_action)
SELECT page_id,
  count(*) FILTER (WHERE action_type IS NULL AND NOT {_SEARCH}) AS views,
  count(*) FILTER (WHERE action_type IS NULL AND {_SEARCH}) AS searches,
  count(*) FILTER (WHERE action_type = 'click') AS clicks,
  count(*) FILTER (WHERE action_type = 'order') AS orders,
  count(*) FILTER (WHERE action_type = 'pay') AS pays
FROM typed GROUP BY page_id"""

LATE_ACTIONS_SQL = """
SELECT seq, date, action_time FROM user_visit_action WHERE date <> substr(action_time, 1, 10)"""

_TERMS = f"""terms AS (
  SELECT session_id, lower(regexp_replace(trim(search_keyword), ' +', ' ', 'g')) AS keyword
  FROM user_visit_action WHERE {_SEARCH}
), kept AS (SELECT * FROM terms WHERE keyword <> '')"""

TOP_SEARCH_KEYWORDS_SQL = f"""WITH {_TERMS},
c AS (SELECT keyword, count(*) AS searches, count(DISTINCT session_id) AS sessions FROM kept GROUP BY keyword)
SELECT row_number() OVER (ORDER BY searches DESC, keyword) AS rank, keyword, searches, sessions
FROM c ORDER BY rank LIMIT 20"""

CATEGORY_SESSION_FUNNEL_SQL = f"""WITH {_EVENTS},
s AS (
  SELECT category_id, session_id,
    bool_or(action_type = 'click') AS c, bool_or(action_type = 'order') AS o, bool_or(action_type = 'pay') AS p
  FROM events GROUP BY ALL
)
SELECT category_id,
  count(*) FILTER (WHERE c) AS clicked_sessions,
  count(*) FILTER (WHERE o) AS ordered_sessions,
  count(*) FILTER (WHERE p) AS paid_sessions,
  count(*) FILTER (WHERE c AND o AND p) AS all_three_sessions
FROM s GROUP BY category_id"""

_CO_CLICKS = """clicked AS (
  SELECT DISTINCT session_id, CAST(click_category_id AS VARCHAR) AS category_id
  FROM user_visit_action WHERE click_category_id IS NOT NULL AND click_category_id <> -1
), co AS (
  SELECT a.category_id AS category_a, b.category_id AS category_b, count(*) AS sessions
  FROM clicked a JOIN clicked b ON a.session_id = b.session_id AND a.category_id < b.category_id
  GROUP BY ALL
)"""

CATEGORY_CO_CLICKS_SQL = f"WITH {_CO_CLICKS} SELECT * FROM co"

CATEGORY_RECOMMENDATIONS_SQL = f"""WITH {_CO_CLICKS},
both_ways AS (
  SELECT category_a AS category_id, category_b AS recommended_id, sessions FROM co
  UNION ALL SELECT category_b, category_a, sessions FROM co
), r AS (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY sessions DESC, recommended_id) AS rank
  FROM both_ways
)
SELECT category_id, recommended_id, sessions, rank FROM r WHERE rank <= 5"""

NEXT_PAGE_MODEL_SQL = f"""WITH {_ORDERED},
tc AS (SELECT from_page, to_page, count(*) AS transitions FROM trans GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY from_page ORDER BY transitions DESC, to_page) AS rn,
    sum(transitions) OVER (PARTITION BY from_page) AS total
  FROM tc
)
SELECT from_page, to_page AS next_page, transitions / total AS probability FROM r WHERE rn = 1"""

NEST_TOP_SESSIONS_SQL = f"""{_TOP_SESSIONS}
SELECT category_id,
  list({{'session_id': session_id, 'click_count': click_count}} ORDER BY rank) AS sessions
FROM kept GROUP BY category_id"""

CATEGORY_DAILY_TREND_SQL = """
WITH d AS (
  SELECT CAST(click_category_id AS VARCHAR) AS category_id, date, count(*) AS clicks
  FROM user_visit_action WHERE click_category_id IS NOT NULL AND click_category_id <> -1 GROUP BY ALL
)
SELECT category_id, date, clicks,
  lag(date) OVER w AS previous_date, lag(clicks) OVER w AS previous_clicks, clicks - lag(clicks) OVER w AS change
FROM d WINDOW w AS (PARTITION BY category_id ORDER BY date)"""

HOURLY_ACTIVITY_SQL = """
WITH h AS (
  SELECT session_id, TRY_CAST(NULLIF(regexp_extract(action_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([0-9]{1,2}):', 1), '') AS INT) AS v
  FROM user_visit_action
)
SELECT CASE WHEN v BETWEEN 0 AND 23 THEN v END AS hour, count(*) AS actions, count(DISTINCT session_id) AS sessions
FROM h GROUP BY 1"""

PATH_FUNNEL_SQL = f"""WITH {_ORDERED},
r1 AS (SELECT session_id, min(step) AS at FROM ordered WHERE page_id = 1 GROUP BY session_id),
r2 AS (SELECT o.session_id, min(o.step) AS at FROM ordered o JOIN r1 USING (session_id) WHERE o.page_id = 2 AND o.step > r1.at GROUP BY o.session_id),
r3 AS (SELECT o.session_id, min(o.step) AS at FROM ordered o JOIN r2 USING (session_id) WHERE o.page_id = 3 AND o.step > r2.at GROUP BY o.session_id),
r4 AS (SELECT o.session_id, min(o.step) AS at FROM ordered o JOIN r3 USING (session_id) WHERE o.page_id = 4 AND o.step > r3.at GROUP BY o.session_id),
r5 AS (SELECT o.session_id, min(o.step) AS at FROM ordered o JOIN r4 USING (session_id) WHERE o.page_id = 5 AND o.step > r4.at GROUP BY o.session_id),
r6 AS (SELECT o.session_id, min(o.step) AS at FROM ordered o JOIN r5 USING (session_id) WHERE o.page_id = 6 AND o.step > r5.at GROUP BY o.session_id),
c AS (
  SELECT 1 AS step, 1 AS page_id, (SELECT count(*) FROM r1) AS sessions
  UNION ALL SELECT 2, 2, (SELECT count(*) FROM r2) UNION ALL SELECT 3, 3, (SELECT count(*) FROM r3)
  UNION ALL SELECT 4, 4, (SELECT count(*) FROM r4) UNION ALL SELECT 5, 5, (SELECT count(*) FROM r5)
  UNION ALL SELECT 6, 6, (SELECT count(*) FROM r6)
)
SELECT CAST(step AS BIGINT) AS step, CAST(page_id AS BIGINT) AS page_id, sessions,
  CASE WHEN (SELECT count(*) FROM r1) > 0 THEN sessions / (SELECT count(*) FROM r1) END AS share
FROM c"""

SESSION_VISITS_SQL = """
WITH t AS (
  SELECT session_id, action_time, seq,
    CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{1,2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(replace(action_time, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
  FROM user_visit_action
), o AS (
  SELECT session_id, action_time,
    row_number() OVER w AS step, lead(ts) OVER w AS next_ts, ts,
    lead(seq) OVER w IS NULL AS is_last
  FROM t WINDOW w AS (PARTITION BY session_id ORDER BY action_time, seq)
), ends AS (
  SELECT session_id, step AS end_step FROM o
  WHERE is_last OR epoch(next_ts) - epoch(ts) > 1800
), v AS (
  SELECT session_id, coalesce(lag(end_step) OVER (PARTITION BY session_id ORDER BY end_step), 0) + 1 AS start_step, end_step
  FROM ends
)
SELECT v.session_id, CAST(v.start_step AS BIGINT) AS start_step, CAST(v.end_step AS BIGINT) AS end_step,
  CAST(v.end_step - v.start_step + 1 AS BIGINT) AS actions, s.action_time AS start_time, e.action_time AS end_time
FROM v JOIN o s ON s.session_id = v.session_id AND s.step = v.start_step
JOIN o e ON e.session_id = v.session_id AND e.step = v.end_step"""

VISIT_PAGE_CONVERSION_SQL = f"""
WITH t AS (
  SELECT session_id, action_time, seq, page_id,
    CASE WHEN regexp_full_match(action_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN try_strptime(replace(action_time, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
  FROM user_visit_action
), o AS (
  SELECT page_id AS from_page, lead(page_id) OVER w AS to_page, ts, lead(ts) OVER w AS next_ts
  FROM t WINDOW w AS (PARTITION BY session_id ORDER BY action_time, seq)
), tc AS (
  SELECT from_page, to_page, count(*) AS transitions FROM o
  WHERE to_page IS NOT NULL AND NOT coalesce(epoch(next_ts) - epoch(ts) > 1800, false)
  GROUP BY ALL
), v AS (SELECT page_id, count(*) AS visits FROM user_visit_action GROUP BY page_id)
SELECT tc.from_page, tc.to_page, transitions, visits, transitions / visits AS rate
FROM tc JOIN {_PATH_EDGES} ON tc.from_page = e.from_page AND tc.to_page = e.to_page
JOIN v ON v.page_id = tc.from_page"""

KEYWORD_CLICK_THROUGH_SQL = """
WITH o AS (
  SELECT session_id,
    row_number() OVER (PARTITION BY session_id ORDER BY action_time, seq) AS step,
    CASE WHEN search_keyword IS NOT NULL AND search_keyword <> 'null'
         THEN lower(regexp_replace(trim(search_keyword), ' +', ' ', 'g')) END AS keyword,
    coalesce(click_category_id <> -1, false) AS is_click
  FROM user_visit_action
), lc AS (SELECT session_id, max(step) AS last_click FROM o WHERE is_click GROUP BY session_id),
s AS (
  SELECT keyword, coalesce(step < last_click, false) AS clicked
  FROM o LEFT JOIN lc USING (session_id) WHERE keyword IS NOT NULL AND keyword <> ''
)
SELECT keyword, count(*) AS searches, count(*) FILTER (WHERE clicked) AS followed_by_click,
  (count(*) FILTER (WHERE clicked)) / count(*) AS click_through
FROM s GROUP BY keyword"""

CATEGORY_PAIR_LIFT_SQL = f"""WITH {_CO_CLICKS},
n AS (SELECT category_id, count(*) AS n FROM clicked GROUP BY category_id),
s AS (SELECT count(DISTINCT session_id) AS total FROM clicked)
SELECT co.category_a, co.category_b, co.sessions, na.n AS sessions_a, nb.n AS sessions_b,
  co.sessions * s.total / (na.n * nb.n) AS lift
FROM co JOIN n na ON na.category_id = co.category_a JOIN n nb ON nb.category_id = co.category_b, s"""

USER_RETENTION_SQL = """
WITH f AS (SELECT user_id, min(date) AS first_date FROM user_visit_action GROUP BY user_id),
size AS (SELECT first_date, count(*) AS n FROM f GROUP BY first_date)
SELECT first_date, date, count(DISTINCT user_id) AS users, count(DISTINCT user_id) / any_value(n) AS share
FROM user_visit_action JOIN f USING (user_id) JOIN size USING (first_date) GROUP BY first_date, date"""

UNPAID_ORDERS_SQL = f"""
WITH typed AS (SELECT *, {_TYPE} AS action_type FROM user_visit_action),
o AS (
  SELECT user_id, action_time, seq, unnest({_split('order_product_ids')}) AS product_id
  FROM typed WHERE action_type = 'order' AND order_product_ids <> 'null'
), p AS (
  SELECT user_id, action_time, seq, unnest({_split('pay_product_ids')}) AS product_id
  FROM typed WHERE action_type = 'pay' AND pay_product_ids <> 'null'
), latest AS (
  SELECT DISTINCT ON (user_id, product_id) * FROM o ORDER BY user_id, product_id, action_time DESC, seq DESC
)
SELECT user_id, product_id, action_time AS last_order_time FROM latest l
WHERE NOT EXISTS (
  SELECT 1 FROM p WHERE p.user_id = l.user_id AND p.product_id = l.product_id
    AND (p.action_time > l.action_time OR p.action_time = l.action_time AND p.seq > l.seq))"""

LAST_CLICK_ATTRIBUTION_SQL = f"""
WITH typed AS (SELECT *, {_TYPE} AS action_type FROM user_visit_action),
pays AS (
  SELECT row_number() OVER () AS id, * FROM (
    SELECT user_id, action_time, seq, unnest({_split('pay_category_ids')}) AS category_id FROM typed WHERE action_type = 'pay')
), clicks AS (
  SELECT user_id, action_time, seq, page_id, CAST(click_category_id AS VARCHAR) AS category_id FROM typed WHERE action_type = 'click'
), credited AS (
  SELECT p.id, any_value(p.user_id) AS user_id, arg_max(c.page_id, (c.action_time, c.seq)) AS page_id
  FROM pays p LEFT JOIN clicks c ON c.user_id = p.user_id AND c.category_id = p.category_id
    AND (c.action_time < p.action_time OR c.action_time = p.action_time AND c.seq < p.seq)
  GROUP BY p.id
)
SELECT page_id, count(*) AS payments, count(DISTINCT user_id) AS users FROM credited GROUP BY page_id"""

PAGE_DWELL_TIMES_SQL = """
WITH t AS (
  SELECT session_id, page_id, action_time, seq,
    CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{1,2}:[0-9]{2}:[0-5][0-9]')
         THEN epoch(try_strptime(replace(action_time, 'T', ' '), '%Y-%m-%d %H:%M:%S')) END AS secs
  FROM user_visit_action
), o AS (
  SELECT page_id, lead(secs) OVER w - secs AS s, lead(seq) OVER w IS NULL AS is_last
  FROM t WINDOW w AS (PARTITION BY session_id ORDER BY action_time, seq)
)
SELECT page_id, count(*) FILTER (WHERE s >= 0) AS timed_stays, count(*) FILTER (WHERE s IS NULL OR s < 0) AS untimed_stays,
  avg(s) FILTER (WHERE s >= 0) AS mean_seconds, median(s) FILTER (WHERE s >= 0) AS median_seconds
FROM o WHERE NOT is_last GROUP BY page_id"""

FREQUENT_PAGE_PATHS_SQL = """
WITH o AS (
  SELECT session_id, list(page_id) OVER w AS pages
  FROM user_visit_action WINDOW w AS (PARTITION BY session_id ORDER BY action_time, seq ROWS BETWEEN CURRENT ROW AND 5 FOLLOWING)
), c AS (
  SELECT array_to_string(pages, '-') AS path, count(DISTINCT session_id) AS sessions, count(*) AS walks
  FROM o WHERE len(pages) = 6 GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY sessions DESC, walks DESC, path) AS rank, * FROM c ORDER BY rank LIMIT 10"""

DAILY_COUNTS_AUDIT_SQL = f"""WITH {_EVENTS},
log AS (SELECT date AS count_date, category_id, action_type, count(*) AS n FROM events GROUP BY ALL),
stored AS (
  SELECT count_date, category_id, action_type, CAST(sum(n) AS BIGINT) AS n
  FROM (SELECT DISTINCT * FROM daily_category_counts) GROUP BY ALL
)
SELECT count_date, category_id, action_type, coalesce(s.n, 0) AS stored_n, coalesce(l.n, 0) AS log_n, log_n - stored_n AS difference
FROM stored s FULL JOIN log l USING (count_date, category_id, action_type)
WHERE count_date IN (SELECT count_date FROM stored) AND count_date IN (SELECT count_date FROM log)
  AND coalesce(s.n, 0) <> coalesce(l.n, 0)"""

USER_VALUE_SCORES_SQL = f"""
WITH typed AS (SELECT *, {_TYPE} AS action_type FROM user_visit_action), u AS (
  SELECT user_id, max(date) AS last_pay_date, count(*) AS payments,
    CAST(sum(CASE WHEN pay_product_ids IS NULL OR pay_product_ids = 'null' THEN 0 ELSE len({_split('pay_product_ids')}) END) AS BIGINT) AS paid_items
  FROM typed WHERE action_type = 'pay' GROUP BY user_id
)
SELECT *,
  1 + 5 * (rank() OVER (ORDER BY last_pay_date) - 1) // count(*) OVER () AS recency_score,
  1 + 5 * (rank() OVER (ORDER BY payments) - 1) // count(*) OVER () AS frequency_score,
  1 + 5 * (rank() OVER (ORDER BY paid_items) - 1) // count(*) OVER () AS volume_score
FROM u"""

ORDER_PRODUCT_RULES_SQL = f"""
WITH typed AS (SELECT DISTINCT *, {_TYPE} AS action_type FROM user_visit_action), b AS (
  SELECT row_number() OVER () AS id, list_distinct({_split('order_product_ids')}) AS ids
  FROM typed WHERE action_type = 'order' AND order_product_ids <> 'null'
), total AS (SELECT count(*) AS n FROM b WHERE len(ids) > 0
), i AS (SELECT id, unnest(ids) AS p FROM b
), one AS (SELECT [p] AS s, count(*) AS n FROM i GROUP BY p
), two AS (SELECT [x.p, y.p] AS s, count(*) AS n FROM i x JOIN i y ON x.id = y.id AND x.p < y.p GROUP BY x.p, y.p
), three AS (
  SELECT [x.p, y.p, z.p] AS s, count(*) AS n FROM i x JOIN i y ON x.id = y.id AND x.p < y.p JOIN i z ON y.id = z.id AND y.p < z.p
  GROUP BY x.p, y.p, z.p
), sets AS (
  SELECT * FROM (FROM one UNION ALL FROM two UNION ALL FROM three) WHERE n >= 2 AND 10000 * n >= (SELECT n FROM total)
), rules AS (
  SELECT list_filter(s, lambda x: x <> c) AS a, c, n FROM (SELECT s, n, unnest(s) AS c FROM sets WHERE len(s) > 1)
)
SELECT array_to_string(r.a, ',') AS antecedent, r.c AS consequent, r.n AS baskets, r.n / w.n AS confidence,
  r.n / w.n / (o.n / (SELECT n FROM total)) AS lift
FROM rules r JOIN sets w ON w.s = r.a JOIN sets o ON o.s = [r.c]"""
