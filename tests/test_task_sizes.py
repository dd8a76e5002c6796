"""The number of tasks follows the number of rows, also where the session asks for few partitions."""

from __future__ import annotations

import datetime as dt
import re
import uuid
from itertools import product

from dutyroll.operators import insight
from dutyroll.plans import history_jobs
from dutyroll.sources.schemas import (APPLICATION_CHANGE_SCHEMA, APPLICATION_SCHEMA, LOOKUP_SCHEMA, LOOKUPS, STATUS_LOG_SCHEMA,
                                      USER_SCHEMA)


def tasks_by(key: str, df, capsys) -> list[int]:
    """Partitions of the shuffles by ``key`` whose number the query itself sets."""
    capsys.readouterr()
    df.explain()
    return [int(n) for n in re.findall(rf"hashpartitioning\({key}#\d+L?, (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)]


def test_cube_multiplies_a_bounded_number_of_rows_per_task(spark, monkeypatch, capsys):
    monkeypatch.setattr(insight, "CUBE_ROWS_PER_TASK", 10, raising=False)
    # User 0 files most applications, user 7 is unknown, and some applications name no user.
    filers = [0] * 60 + [1, 2, 3, 7, None] * 7
    rows = [(n, user, n % 3 or None, n % 2, n % 5, None, None, dt.datetime(2024, 1 + n % 12, 1), None)
            for n, user in enumerate(filers)]
    types = {0: 1, 1: 1, 2: 2, 3: None}
    cube = insight.dashboard_cube(
        spark.createDataFrame(rows, APPLICATION_SCHEMA),
        spark.createDataFrame([(user, kind, None, None) for user, kind in types.items()], USER_SCHEMA),
        {name: spark.createDataFrame([(1, "one")], LOOKUP_SCHEMA) for name in LOOKUPS})
    assert tasks_by("user_id", cube, capsys) == [10]

    names = list(insight.CUBE_DIMENSIONS)
    expected: dict[tuple, tuple[int, set]] = {}
    for _, user, kind, sector, status, _, _, filed, _ in rows:
        values = (dt.date(2024, (filed.month - 1) // 3 * 3 + 1, 1), kind, sector, status, types.get(user))
        for inside in product((False, True), repeat=len(names)):
            key = (",".join(n for n, i in zip(names, inside) if i), *[v if i else None for v, i in zip(values, inside)])
            count, users = expected.get(key, (0, set()))
            expected[key] = count + 1, users | {user} - {None}
    found = {(r.dimensions, *[r[n] for n in names]): (r.applications, r.applicants) for r in cube.collect()}
    assert found == {key: (count, len(users)) for key, (count, users) in expected.items()}


def test_time_in_status_sorts_a_bounded_number_of_entries_per_task(spark, scratch, monkeypatch, capsys):
    monkeypatch.setattr(history_jobs, "ENTRIES_PER_TASK", 10, raising=False)
    start = dt.datetime(2024, 1, 1)
    minutes = lambda n: start + dt.timedelta(minutes=n)
    row = lambda n, status: (n, 1, 1, 1, status, None, None, start, start)
    # Each application is pending for n minutes, then in review, and half of them are approved later.
    # The log of application 99 has no application.
    tables = {
        "applications": ([row(n, 2) for n in range(20)], APPLICATION_SCHEMA),
        "application_status_log": ([(2 * n + k, n, 1 + k, minutes(n * k)) for n in [*range(20), 99] for k in (0, 1)], STATUS_LOG_SCHEMA),
        "application_changes": ([(n, "U", minutes(100), row(n, 2), row(n, 5)) for n in range(10)], APPLICATION_CHANGE_SCHEMA),
        "lk_status": ([(1, "Pending"), (2, "In review")], LOOKUP_SCHEMA),
    }
    folder = f"{scratch}/status-{uuid.uuid4().hex[:8]}"
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    stays = history_jobs.time_in_status(spark, folder)
    assert tasks_by("id", stays, capsys) == [8]
    quarter = start.date()
    assert sorted(tuple(r) for r in stays.collect()) == [
        (quarter, 1, "Pending", 20, 0, 9), (quarter, 2, "In review", 20, 10, 95), (quarter, 5, "Not Specified", 10, 10, None)]
