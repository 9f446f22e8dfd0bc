"""Moving upcoming stays out of double-booked and closed rooms.

Most stays hold an active room alone and keep it; window functions find them. The
rest move within their hotel and room type. Such a type's stays are cut where no
stay is under way, and only stretches in which someone must move go to a task of
their own, with the type's active rooms. A stretch holds at most the stays promised
for one room type without a free night, never a hotel's whole history.
"""

from __future__ import annotations

from bisect import bisect_left
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.plans.analytics import live
from innsight.session import materialize

STRETCH = ["hotel_code", "room_type_code", "stretch"]


def place_stays(stays: pd.DataFrame, rooms: pd.DataFrame) -> pd.DataFrame:
    """Give every stay that ``must_move`` its own room if that is active and free,
    else the first free one, in order of arrival; none if every room is taken. Days
    are numbers; the other stays hold their rooms."""
    taken: dict[int, tuple[list[int], list[int]]] = {room: ([], []) for room in sorted(rooms["room_id"])}
    stays = stays.sort_values(["begins", "booking_code"])
    held = stays[~stays["must_move"] & stays["room_id"].isin(list(taken))]
    for room, begin, end in zip(held["room_id"], held["begins"], held["ends"], strict=True):
        begins, ends = taken[room]
        if ends and begin < ends[-1]:  # stays already begun may clash with each other
            ends[-1] = max(ends[-1], end)
        else:
            begins.append(begin)
            ends.append(end)
    moving = stays[stays["must_move"]]
    found = []
    for own, begin, end in zip(moving["room_id"], moving["begins"], moving["ends"], strict=True):
        for room in ([own] if own in taken else []) + list(taken):
            begins, ends = taken[room]
            at = bisect_left(begins, end)
            if at == 0 or ends[at - 1] <= begin:
                begins.insert(at, begin)
                ends.insert(at, end)
                found.append(room)
                break
        else:
            found.append(None)
    return pd.DataFrame(
        {"booking_code": moving["booking_code"].to_numpy(), "room_id": moving["room_id"].to_numpy(), "new_room_id": pd.array(found, "Int64")}
    )


def resolve_double_bookings(bookings: DataFrame, rooms: DataFrame, run_date: date | str) -> DataFrame:
    """``(booking_code, room_id, new_room_id)`` for every live stay that begins on or
    after ``run_date``, so that no room is promised twice for one night. Stays already
    begun keep their rooms. ``new_room_id`` is NULL where no active room of the hotel
    and type is free for the whole stay."""
    today = F.lit(str(run_date)).cast("date")
    stays = (
        live(bookings)
        .filter(F.col("check_out_date") > today)
        .join(rooms.select("room_id", "hotel_code", "room_type_code", "is_active"), "room_id")
        .select(
            "booking_code",
            "room_id",
            "hotel_code",
            "room_type_code",
            "is_active",
            F.unix_date("check_in_date").alias("begins"),
            F.unix_date("check_out_date").alias("ends"),
            (F.col("check_in_date") >= today).alias("upcoming"),
        )
    )
    by_type = Window.partitionBy("hotel_code", "room_type_code").orderBy("begins", "booking_code")
    by_room = Window.partitionBy("hotel_code", "room_type_code", "room_id").orderBy("begins", "booking_code")
    before = (Window.unboundedPreceding, -1)
    pause = F.coalesce(F.col("begins") >= F.max("ends").over(by_type.rowsBetween(*before)), F.lit(True))
    clash = F.coalesce(F.max("ends").over(by_room.rowsBetween(*before)) > F.col("begins"), F.lit(False)) | F.coalesce(
        F.lead("begins").over(by_room) < F.col("ends"), F.lit(False)
    )
    marked = (
        stays.withColumn("pause", pause.cast("int"))
        .withColumn("stretch", F.sum("pause").over(by_type.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("must_move", F.col("upcoming") & (~F.col("is_active") | clash))
        .withColumn("moves", F.max("must_move").over(Window.partitionBy(*STRETCH)))
    )
    marked = materialize(marked.drop("pause", "is_active"))

    settled = marked.filter("upcoming AND NOT must_move").select("booking_code", "room_id", F.col("room_id").alias("new_room_id"))
    open_ = marked.filter("moves")
    active = rooms.filter("is_active").select("room_id", "hotel_code", "room_type_code")
    choice = open_.select(*STRETCH).distinct().join(active, ["hotel_code", "room_type_code"])
    choice = choice.select(*[F.col(c).alias(c) for c in STRETCH], "room_id")
    moved = (
        open_.groupBy(*STRETCH)
        .cogroup(choice.groupBy(*STRETCH))
        .applyInPandas(place_stays, "booking_code string, room_id bigint, new_room_id bigint")
    )
    return settled.unionByName(moved)
