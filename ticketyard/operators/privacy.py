"""Pseudonyms for personal data, made with a secret key."""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PUBLISHED = ["event_id", "order_id", "order_date", "quantity", "ticket_type", "attendee_id", "event_date",
             "order_location", "discount", "affiliate", "total_paid", "survey_excited_for", "survey_heard_from",
             "survey_attended_before", "survey_attended_last_year"]


def pseudonymous(rows: DataFrame, secret: bytes) -> DataFrame:
    """Ticket rows without personal data; ``attendee`` and ``buyer`` stand for the two e-mail addresses.

    A pseudonym is a keyed hash (HMAC-SHA-256) of the address without case and
    surrounding spaces. The secret travels as a broadcast variable: as an
    argument of a Spark function it would show in plans and event logs.
    """
    key = rows.sparkSession.sparkContext.broadcast(secret)

    @F.pandas_udf("string")
    def keyed(addresses: pd.Series) -> pd.Series:
        return addresses.map(lambda x: None if x is None else hmac.digest(key.value, x.encode(), "sha256").hex())

    def pseudonym(column: str) -> Column:
        return keyed(F.lower(F.trim(column)))
    return rows.select(*PUBLISHED, pseudonym("email").alias("attendee"), pseudonym("buyer_email").alias("buyer"))
