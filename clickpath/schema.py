"""Schemas, sentinels and defaults of the action log."""

from pyspark.sql import types as T

# The 13 positional fields of a logged action, in file order.
LINE_FIELDS = [
    ("date", T.StringType()),
    ("user_id", T.LongType()),
    ("session_id", T.StringType()),
    ("page_id", T.LongType()),
    ("action_time", T.StringType()),
    ("search_keyword", T.StringType()),
    ("click_category_id", T.LongType()),
    ("click_product_id", T.LongType()),
    ("order_category_ids", T.StringType()),
    ("order_product_ids", T.StringType()),
    ("pay_category_ids", T.StringType()),
    ("pay_product_ids", T.StringType()),
    ("city_id", T.LongType()),
]

# The typed table adds the collector offset, which breaks ties in action_time.
ACTION_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, dtype in LINE_FIELDS]
    + [T.StructField("seq", T.LongType(), True)]
)
ACTION_COLUMNS = [f.name for f in ACTION_SCHEMA.fields]

# Fields that must parse as 64-bit integers in a landed line.
NUMERIC_FIELDS = [name for name, dtype in LINE_FIELDS if isinstance(dtype, T.LongType)]

# In-band "none" markers: -1 for a click id, the lower-case text 'null' for a list.
NO_CLICK = -1
NULL_TEXT = "null"

ACTION_TYPES = ("click", "order", "pay")

# The page path whose single-hop conversion is reported by default.
DEFAULT_PATH = (1, 2, 3, 4, 5, 6)

# Default sizes of the ranked reports.
TOP_CATEGORIES = 10
TOP_SESSIONS = 10

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
    ]
)

DAILY_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("count_date", T.StringType(), True),
        T.StructField("category_id", T.StringType(), True),
        T.StructField("action_type", T.StringType(), True),
        T.StructField("n", T.LongType(), True),
    ]
)
