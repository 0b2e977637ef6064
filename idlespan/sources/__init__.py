"""Reading inputs: declared table schemas, activity logs from any table, card payments and
franchise CSV lines."""

from idlespan.sources.activity import activity_log, payment_activity, payment_days, trading_days
from idlespan.sources.csv_files import read_csv_by_header
from idlespan.sources.feed import classify_lines, feed_lines, read_activity_csv, rejected_lines, typed_lines
from idlespan.sources.tables import SCHEMAS, read_table, table_path

__all__ = [
    "SCHEMAS",
    "activity_log",
    "classify_lines",
    "feed_lines",
    "payment_activity",
    "payment_days",
    "read_activity_csv",
    "read_csv_by_header",
    "read_table",
    "rejected_lines",
    "table_path",
    "trading_days",
    "typed_lines",
]
