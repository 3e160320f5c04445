"""Pagination limits and HTTP status checks for the source service."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Service limits: records per page, concurrent workers, and the delay after each request.
PAGE_SIZE = 200
WORKERS = 10
PAUSE_SECONDS = 1.0

HTTP_OK = 200
HTTP_THROTTLED = 429


def page_count(total: str, page_size: int = PAGE_SIZE) -> Column:
    """Return the number of pages for ``total`` records; 0 if the total is null or not positive."""
    return F.expr(f"if({total} > 0, ({total} - 1) div {page_size} + 1, 0L)")


def is_ok(status: str = "status") -> Column:
    """Return true only for HTTP 200. A null status means no response and counts as a failure."""
    return F.col(status).eqNullSafe(HTTP_OK)


def is_throttled(status: str = "status") -> Column:
    """Return true if the request was rate limited (HTTP 429)."""
    return F.col(status).eqNullSafe(HTTP_THROTTLED)
