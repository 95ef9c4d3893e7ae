"""Article readership analytics on Apache Spark.

Three DataFrame transformations make up the core, and ``summarise_lines`` chains them::

    lines -> decode_lines -> messages -> build_visits -> visits -> summarise_visits -> hourly summaries
"""

from readmeter.operators.decode import decode_lines, reject_lines
from readmeter.operators.sessions import SessionRule, build_sessions, build_visits
from readmeter.operators.summaries import (
    summarise_lines,
    summarise_messages,
    summarise_visits,
)
from readmeter.sources.logs import as_lines, read_log, stream_log
from readmeter.sources.table import Table

__all__ = [
    "SessionRule",
    "Table",
    "as_lines",
    "build_sessions",
    "build_visits",
    "decode_lines",
    "read_log",
    "reject_lines",
    "stream_log",
    "summarise_lines",
    "summarise_messages",
    "summarise_visits",
]
