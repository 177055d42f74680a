"""Expressions that read one action row: its type, its category ids, its search."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickpath.schema import NO_CLICK, NULL_TEXT


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_click(c="click_category_id") -> Column:
    """A click id is present unless it is SQL NULL or the sentinel -1 (0 and -2 are ids)."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(NO_CLICK))


def has_list(c) -> Column:
    """A list is present unless it is SQL NULL or exactly the lower-case text 'null'.

    Any other text counts, even '', ',' or 'NULL'.
    """
    c = _col(c)
    return c.isNotNull() & (c != F.lit(NULL_TEXT))


def has_search(c="search_keyword") -> Column:
    """A row is a search when its keyword is neither SQL NULL nor the text 'null'."""
    return has_list(c)


def action_type(
    click="click_category_id", order="order_category_ids", pay="pay_category_ids"
) -> Column:
    """The single type of a row: click, else order, else pay, else NULL.

    A row carrying a click and an order is a click only, so no row is counted
    under two types.
    """
    return (
        F.when(has_click(click), F.lit("click"))
        .when(has_list(order), F.lit("order"))
        .when(has_list(pay), F.lit("pay"))
    )


def click_category(c="click_category_id") -> Column:
    """Category id of a click, as decimal text (the long is normalised: no padding)."""
    return _col(c).cast("string")


def split_ids(c) -> Column:
    """Split a comma list the way the JVM's ``String.split(",")`` does.

    Items are kept verbatim (no trimming, no case change) and repeats stay.
    Trailing empty items are dropped: '1,2,' -> [1, 2], ',' -> [], '1,,2' ->
    [1, '', 2]; but the empty string itself gives [''].
    """
    c = _col(c)
    trimmed = F.regexp_replace(c, r",+\z", "")
    return (
        F.when(c == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, ",", -1))
    )


def canonical_integer_text(c) -> Column:
    """True when the text is a plain integer: '0', or an optional '-', a digit 1-9, more digits."""
    return _col(c).rlike(r"^(0|-?[1-9][0-9]*)\z")


# A readable action time: date, a space or 'T', an hour of one or two digits, minutes, seconds.
_EVENT_TIME = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{1,2}):(\d{2}):([0-5]\d)\z"


def event_time(c="action_time") -> Column:
    """action_time read as a UTC instant; NULL when it is not a readable time."""
    col = _col(c)
    parts = [F.regexp_extract(col, _EVENT_TIME, i) for i in range(1, 7)]
    ts = F.try_make_timestamp(*[p.cast("int") for p in parts[:5]], parts[5].cast("decimal(8,6)"), F.lit("UTC"))
    return F.when(col.rlike(_EVENT_TIME), ts)
