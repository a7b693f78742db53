"""Order status and lateness tests."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

DELIVERED = "delivered"


def is_delivered(status: str = "order_status") -> Column:
    """True when the status reads ``delivered`` in any letter case.

    Surrounding white space is not trimmed: `` delivered`` is a different status.
    """
    return F.lower(F.col(status)) == F.lit(DELIVERED)


def is_late(delivered: str = "delivered_customer_at", estimate: str = "estimated_delivery") -> Column:
    """Delivered strictly after the estimate, comparing full timestamps.

    09:00 on the estimated day is late. A NULL estimate or delivery gives NULL, which
    conditional counts treat as not late.
    """
    return F.col(delivered) > F.col(estimate)
