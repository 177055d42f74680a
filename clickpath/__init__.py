"""clickpath: clickstream analytics on Spark.

Ranks product categories by clicks, orders and payments, finds the most active
sessions of the top categories, and measures page-to-page conversion, over a
log of user actions. Every operator is a DataFrame -> DataFrame function made
of built-in Spark SQL expressions, so Catalyst plans the whole job.

Subpackages:

* ``sources``   -- readers for the stored tables and the landed text files.
* ``functions`` -- column expressions shared by the operators.
* ``operators`` -- the DataFrame operators (categories, sessions, page flow, ...).
* ``plans``     -- runnable jobs over a data folder: read, compute, store.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

from clickpath.schema import ACTION_COLUMNS, DEFAULT_PATH

__all__ = ["ACTION_COLUMNS", "DEFAULT_PATH"]
