"""A six-application data set with answers worked by hand, and edge-case feeds.

All names, ids and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

from pyspark.sql import SparkSession

from dutyroll.sources.schemas import (
    APPLICATION_CHANGE_SCHEMA,
    APPLICATION_SCHEMA,
    LOOKUP_SCHEMA,
    USER_CHANGE_SCHEMA,
    USER_SCHEMA,
)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def money(value) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.0001"))


SECTORS = [(1, "Agriculture"), (2, "Manufacturing"), (3, "Mining")]
STATUSES = [(1, "Pending"), (3, "Rejected"), (5, "Approved")]
APPLICATION_TYPES = [(1, "New"), (2, "Renewal")]
USER_TYPES = [(1, "Company"), (2, "Individual")]
USERS = [
    (1, 1, ts("2022-09-30 08:00:00"), None),
    (2, 2, ts("2022-09-30 23:59:59"), None),
    (3, 1, ts("2022-10-01 00:00:00"), None),
]
# id, user, type, sector, status, shipping, waiver, created_at, updated_at
APPLICATIONS = [
    (1, 1, 1, 1, 5, 1000, 100, "2022-10-03 09:00:30", "2022-10-03 09:27:29"),
    (2, 2, 1, 2, 5, 2000, 100, "2022-10-03 10:00:00", "2022-10-03 10:27:00"),
    (3, 1, 2, 1, 1, 500, None, "2022-10-03 23:59:59", "2022-10-03 23:59:59"),
    (4, 3, 1, 3, 5, 400, 40, "2022-10-03 12:00:00", "2022-10-04 13:05:00"),
    (5, 1, 1, 2, 3, 3000, 30, "2022-11-15 08:00:00", "2023-01-15 08:00:00"),
    (6, 1, 2, 1, 5, 800, 60, "2023-01-09 00:00:00", "2023-01-09 00:10:00"),
]


def app_row(spec) -> tuple:
    i, user, kind, sector, status, shipping, waiver, created, updated = spec
    return (i, user, kind, sector, status, money(shipping), money(waiver),
            ts(created) if created else None, ts(updated) if updated else None)


def app_by_id(i: int, **changes) -> tuple:
    base = dict(zip(
        ["id", "user_id", "application_type_id", "sector_id", "status_id",
         "total_shipping_amount", "actual_waiver_amount", "created_at", "updated_at"],
        app_row(next(a for a in APPLICATIONS if a[0] == i)),
    ))
    for key, value in changes.items():
        base[key] = money(value) if key.endswith("amount") else value
    return tuple(base.values())


def write_folder(spark: SparkSession, root: str, applications=None, app_changes=(),
                 users=None, user_changes=(), sectors=None) -> str:
    """Write a complete source folder and return its path."""
    folder = os.path.join(root, f"src-{uuid.uuid4().hex[:8]}")
    tables = {
        "applications": ([app_row(a) for a in APPLICATIONS] if applications is None else applications,
                         APPLICATION_SCHEMA),
        "application_changes": (list(app_changes), APPLICATION_CHANGE_SCHEMA),
        "users": (USERS if users is None else users, USER_SCHEMA),
        "user_changes": (list(user_changes), USER_CHANGE_SCHEMA),
        "lk_sectors": (SECTORS if sectors is None else sectors, LOOKUP_SCHEMA),
        "lk_status": (STATUSES, LOOKUP_SCHEMA),
        "lk_application_types": (APPLICATION_TYPES, LOOKUP_SCHEMA),
        "lk_user_types": (USER_TYPES, LOOKUP_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def update(seq: int, before: tuple, after: tuple, at: str = "2024-07-02 10:00:00") -> tuple:
    return (seq, "U", ts(at), before, after)


def insert(seq: int, after: tuple, at: str = "2024-07-02 10:00:00") -> tuple:
    return (seq, "I", ts(at), None, after)


def delete(seq: int, before: tuple, at: str = "2024-07-02 10:00:00") -> tuple:
    return (seq, "D", ts(at), before, None)
