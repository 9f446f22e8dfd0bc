"""Copies of the bookings for readers outside the company.

A guest code is an identity document's number and must not leave. Outside readers
get a reference in its place: the code's HMAC-SHA256 under a secret. Equal guests get
equal references in every copy made with that secret, and nobody without it can test
a guessed code. The secret goes to the tasks inside the function, not as a literal,
so query plans and event logs don't show it.
"""

from __future__ import annotations

import hmac
import secrets

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions import loyalty_tier, nights

SECRET_SETTING = "spark.innsight.sharing.secret"
_DRAWN = secrets.token_hex(32)


def sharing_secret(spark: SparkSession) -> str:
    """The session's ``spark.innsight.sharing.secret`` (Spark hides the values of
    settings with such names in its logs). Without one, a secret drawn for this
    process: copies then join with each other only within it."""
    return spark.conf.get(SECRET_SETTING, None) or _DRAWN


def deidentified_bookings(bookings: DataFrame, guests: DataFrame, rooms: DataFrame, secret: str) -> DataFrame:
    """One row per booking with ``guest_ref`` for the guest and no column that names them."""
    if not secret:
        raise ValueError("a secret is needed: without one anybody could work out the guest codes")
    key = secret.encode()

    @F.pandas_udf("string")
    def reference(codes: pd.Series) -> pd.Series:
        return codes.map(lambda code: hmac.digest(key, code.encode(), "sha256").hex())

    known = guests.select(
        "guest_code", reference("guest_code").alias("guest_ref"), "country_code", loyalty_tier("loyalty_points").alias("loyalty_tier")
    )
    return (
        bookings.join(known, "guest_code")
        .join(rooms.select("room_id", "hotel_code", "room_type_code"), "room_id")
        .select(
            "guest_ref",
            "country_code",
            "loyalty_tier",
            "hotel_code",
            "room_type_code",
            "check_in_date",
            nights().cast("int").alias("nights"),
            "guests_count",
            "total_price",
            "status_code",
        )
    )
