"""Log a bounded number of warnings about the rows of a stored table."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Row

MAX_LOGGED_ROWS = 20

log = logging.getLogger(__name__)


def log_row_warnings(
    df: DataFrame, table: str, format_message: Callable[[Row], str]
) -> None:
    """Log up to ``MAX_LOGGED_ROWS`` rows, then the count of any others and the table listing them."""
    sample_rows = df.take(MAX_LOGGED_ROWS + 1)
    for row in sample_rows[:MAX_LOGGED_ROWS]:
        log.warning("%s", format_message(row))
    if len(sample_rows) > MAX_LOGGED_ROWS:
        log.warning(
            "%d more such files are listed in %s", df.count() - MAX_LOGGED_ROWS, table
        )
