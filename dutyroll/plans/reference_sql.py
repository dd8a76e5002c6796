"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each constant computes one job's result directly from the source tables,
registered as views under their table names, with no shared logic with the
Spark code: valid changes are filtered and de-duplicated with ``DISTINCT ON``,
current facts take the highest-seq change per id, rollups are plain
``GROUP BY`` queries.  The tests compare every job with its SQL.
"""

from __future__ import annotations

# Valid application / user changes, each seq once, with the row id.
_VALID = """
valid_{name} AS (
  SELECT DISTINCT ON (seq) seq, op, changed_at, "before", "after",
         coalesce("after".id, "before".id) AS id
  FROM {feed}
  WHERE (op = 'I' AND "after" IS NOT NULL AND "after".id IS NOT NULL)
     OR (op = 'D' AND "before" IS NOT NULL AND "before".id IS NOT NULL)
     OR (op = 'U' AND "before" IS NOT NULL AND "after" IS NOT NULL AND "before".id = "after".id)
)"""

# Current rows: the snapshot with each id's highest-seq valid change applied.
_CURRENT = """
latest_{name} AS (
  SELECT * FROM valid_{name} {where}
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
),
current_{name} AS (
  SELECT * FROM {snapshot} WHERE id NOT IN (SELECT id FROM latest_{name})
  UNION ALL BY NAME
  SELECT "after".* FROM latest_{name} WHERE op <> 'D'
)"""

VALID_APPLICATION_CHANGES_CTE = _VALID.format(name="app", feed="application_changes")
VALID_USER_CHANGES_CTE = _VALID.format(name="usr", feed="user_changes")
CURRENT_APPLICATIONS_CTE = VALID_APPLICATION_CHANGES_CTE + "," + _CURRENT.format(
    name="app", snapshot="applications", where="")
CURRENT_USERS_CTE = VALID_USER_CHANGES_CTE + "," + _CURRENT.format(
    name="usr", snapshot="users", where="")
APPLICATIONS_AS_OF_CTE = VALID_APPLICATION_CHANGES_CTE + "," + _CURRENT.format(
    name="app", snapshot="applications", where="WHERE changed_at < TIMESTAMP '2024-08-15 00:00:00'")

_CALENDAR = """CAST(created_at AS DATE) AS created_date, CAST(day(created_at) AS INT) AS day,
  dayname(created_at) AS dayname, CAST(quarter(created_at) AS INT) AS quarter,
  CAST(year(created_at) AS INT) AS year"""


def _rollup(name: str, facts: str) -> str:
    """SELECT of rollup ``name`` over the relation ``facts``."""
    if name == "application_type_daily":
        return f"""SELECT {_CALENDAR}, f.application_type_id,
  coalesce(l.name, 'Not Specified') AS application_type,
  count(*) AS daily_application_type_count,
  CAST(sum(actual_waiver_amount) AS DECIMAL(28,4)) AS daily_waiver_value
FROM {facts} f LEFT JOIN lk_application_types l ON f.application_type_id = l.id
GROUP BY ALL"""
    if name == "sector_daily":
        return f"""SELECT {_CALENDAR}, f.sector_id, coalesce(l.name, 'Not Specified') AS sector,
  count(*) AS daily_count,
  CAST(sum(total_shipping_amount) AS DECIMAL(28,4)) AS daily_shipping_value,
  CAST(sum(actual_waiver_amount) AS DECIMAL(28,4)) AS daily_waiver_value
FROM {facts} f LEFT JOIN lk_sectors l ON f.sector_id = l.id
GROUP BY ALL"""
    if name == "sector_approved_daily":
        return f"""SELECT {_CALENDAR}, f.sector_id, coalesce(l.name, 'Not Specified') AS sector,
  CAST(sum(actual_waiver_amount) AS DECIMAL(28,4)) AS daily_waiver_value
FROM {facts} f LEFT JOIN lk_sectors l ON f.sector_id = l.id
WHERE f.status_id = 5
GROUP BY ALL"""
    if name == "status_daily":
        return f"""SELECT {_CALENDAR}, f.status_id, coalesce(l.name, 'Not Specified') AS application_status,
  count(*) AS status_counter
FROM {facts} f LEFT JOIN lk_status l ON f.status_id = l.id
GROUP BY ALL"""
    if name == "user_type_daily":
        return f"""SELECT {_CALENDAR.replace('created_at', 'f.created_at')}, u.user_type_id,
  coalesce(l.name, 'Not Specified') AS user_category,
  count(*) AS daily_count,
  CAST(sum(total_shipping_amount) AS DECIMAL(28,4)) AS daily_shipping_value,
  CAST(sum(actual_waiver_amount) AS DECIMAL(28,4)) AS daily_waiver_value
FROM {facts} f LEFT JOIN users u ON f.user_id = u.id
LEFT JOIN lk_user_types l ON u.user_type_id = l.id
GROUP BY ALL"""
    if name == "registered_users_daily":
        return f"""SELECT {_CALENDAR}, count(*) AS user_daily_count
FROM {facts} GROUP BY ALL"""
    raise KeyError(name)


ROLLUP_NAMES = ["application_type_daily", "sector_daily", "sector_approved_daily",
                "status_daily", "user_type_daily", "registered_users_daily"]

# Backfills over the snapshots.
APPLICATION_TYPE_DAILY_SQL = _rollup("application_type_daily", "applications")
SECTOR_DAILY_SQL = _rollup("sector_daily", "applications")
SECTOR_APPROVED_DAILY_SQL = _rollup("sector_approved_daily", "applications")
STATUS_DAILY_SQL = _rollup("status_daily", "applications")
USER_TYPE_DAILY_SQL = _rollup("user_type_daily", "applications")
REGISTERED_USERS_DAILY_SQL = _rollup("registered_users_daily", "users")


def _over_current(name: str) -> str:
    if name == "registered_users_daily":
        return f"WITH {CURRENT_USERS_CTE}\n{_rollup(name, 'current_usr')}"
    return f"WITH {CURRENT_APPLICATIONS_CTE}\n{_rollup(name, 'current_app')}"


# Net maintenance equals a rebuild over the current facts.
CURRENT_APPLICATION_TYPE_DAILY_SQL = _over_current("application_type_daily")
CURRENT_SECTOR_DAILY_SQL = _over_current("sector_daily")
CURRENT_SECTOR_APPROVED_DAILY_SQL = _over_current("sector_approved_daily")
CURRENT_STATUS_DAILY_SQL = _over_current("status_daily")
CURRENT_USER_TYPE_DAILY_SQL = _over_current("user_type_daily")
CURRENT_REGISTERED_USERS_DAILY_SQL = _over_current("registered_users_daily")

STATUS_DAILY_AS_OF_SQL = f"WITH {APPLICATIONS_AS_OF_CTE}\n{_rollup('status_daily', 'current_app')}"

_WITH_INSERTS = f"""WITH {VALID_APPLICATION_CHANGES_CTE},
with_inserts AS (
  SELECT * FROM applications
  UNION ALL BY NAME SELECT "after".* FROM valid_app WHERE op = 'I'
)
"""
SECTOR_APPROVED_WITH_INSERTS_SQL = _WITH_INSERTS + _rollup("sector_approved_daily", "with_inserts")
STATUS_WITH_INSERTS_SQL = _WITH_INSERTS + _rollup("status_daily", "with_inserts")
SECTOR_WITH_INSERTS_SQL = _WITH_INSERTS + _rollup("sector_daily", "with_inserts")

# Original trigger rules for the approved waivers: every approved I/U adds again.
POSTED_SECTOR_APPROVED_SQL = f"""WITH {VALID_APPLICATION_CHANGES_CTE},
booked AS (
  SELECT created_at, sector_id, actual_waiver_amount FROM applications WHERE status_id = 5
  UNION ALL
  SELECT "after".created_at, "after".sector_id, "after".actual_waiver_amount
  FROM valid_app WHERE op IN ('I', 'U') AND "after".status_id = 5
)
SELECT {_CALENDAR}, b.sector_id, coalesce(l.name, 'Not Specified') AS sector,
  CAST(sum(actual_waiver_amount) AS DECIMAL(28,4)) AS daily_waiver_value
FROM booked b LEFT JOIN lk_sectors l ON b.sector_id = l.id
GROUP BY ALL"""

# Original trigger rules for status: moves booked on the old image's filing day.
POSTED_STATUS_DAILY_SQL = f"""WITH {VALID_APPLICATION_CHANGES_CTE},
booked AS (
  SELECT created_at, status_id, 1 AS n FROM applications
  UNION ALL SELECT "after".created_at, "after".status_id, 1 FROM valid_app WHERE op = 'I'
  UNION ALL SELECT "before".created_at, "before".status_id, -1 FROM valid_app WHERE op = 'U'
  UNION ALL SELECT "before".created_at, "after".status_id, 1 FROM valid_app WHERE op = 'U'
)
SELECT {_CALENDAR}, b.status_id, coalesce(l.name, 'Not Specified') AS application_status,
  CAST(sum(n) AS BIGINT) AS status_counter
FROM booked b LEFT JOIN lk_status l ON b.status_id = l.id
GROUP BY ALL"""


def _quarantine(feed: str) -> str:
    return f"""SELECT DISTINCT ON (seq) seq, op, changed_at,
  CASE
    WHEN op IS NULL OR op NOT IN ('I', 'U', 'D') THEN 'bad_op'
    WHEN (op IN ('I', 'U') AND "after" IS NULL) OR (op IN ('U', 'D') AND "before" IS NULL) THEN 'missing_image'
    WHEN (op IN ('I', 'U') AND "after".id IS NULL) OR (op IN ('U', 'D') AND "before".id IS NULL) THEN 'missing_id'
    WHEN op = 'U' AND "before".id <> "after".id THEN 'id_mismatch'
  END AS reason
FROM {feed}
WHERE NOT coalesce(
     (op = 'I' AND "after" IS NOT NULL AND "after".id IS NOT NULL)
  OR (op = 'D' AND "before" IS NOT NULL AND "before".id IS NOT NULL)
  OR (op = 'U' AND "before" IS NOT NULL AND "after" IS NOT NULL AND "before".id = "after".id), false)"""


QUARANTINED_APPLICATION_CHANGES_SQL = _quarantine("application_changes")
QUARANTINED_USER_CHANGES_SQL = _quarantine("user_changes")
CURRENT_APPLICATIONS_SQL = f"WITH {CURRENT_APPLICATIONS_CTE}\nSELECT * FROM current_app"
CURRENT_USERS_SQL = f"WITH {CURRENT_USERS_CTE}\nSELECT * FROM current_usr"


def _by_label(facts: str, lookup: str, key: str, label: str, measure: str, out_total: str,
              join: str = "", money: bool = True, where: str = "") -> str:
    total = f"CAST(sum({measure}) AS DECIMAL(38,4))" if money else f"CAST(count(*) AS BIGINT)"
    return f"""SELECT min(coalesce(l.name, 'Not Specified')) AS {label}, {total} AS {out_total}
FROM {facts} f {join} LEFT JOIN {lookup} l ON {key} = l.id {where}
GROUP BY lower(strip_accents(rtrim(coalesce(l.name, 'Not Specified'))))
ORDER BY {out_total} DESC NULLS LAST, {label}"""


def _reports(facts: str, users: str = "users") -> dict[str, str]:
    return {
        "report_status_counts": _by_label(facts, "lk_status", "f.status_id", "application_status",
                                          "", "status_counter", money=False),
        "report_top_approved_sectors": _by_label(facts, "lk_sectors", "f.sector_id",
                                                 "sector_with_approved_applications",
                                                 "actual_waiver_amount", "total_waiver",
                                                 where="WHERE f.status_id = 5"),
        "report_waiver_by_sector": _by_label(facts, "lk_sectors", "f.sector_id", "sector",
                                             "actual_waiver_amount", "total_waiver"),
        "report_waiver_by_user_type": _by_label(facts, "lk_user_types", "u.user_type_id",
                                                "user_category", "actual_waiver_amount",
                                                "total_waiver",
                                                join="LEFT JOIN users u ON f.user_id = u.id"),
        "report_registered_users": f"SELECT CAST(count(*) AS BIGINT) AS total_registered_users FROM {users}",
        "report_shipping_and_waiver": f"""SELECT CAST(sum(actual_waiver_amount) AS DECIMAL(38,4)) AS total_waiver,
  CAST(sum(total_shipping_amount) AS DECIMAL(38,4)) AS total_shipping FROM {facts}""",
    }


SNAPSHOT_REPORTS_SQL = _reports("applications")
CURRENT_TOP_APPROVED_SECTORS_SQL = (
    f"WITH {CURRENT_APPLICATIONS_CTE}\n" + _reports("current_app")["report_top_approved_sectors"]
)

_LONG_FORM = [
    ("report_status_counts", "status_counts", "application_status", ["status_counter"]),
    ("report_top_approved_sectors", "top_approved_sectors", "sector_with_approved_applications", ["total_waiver"]),
    ("report_waiver_by_sector", "waiver_by_sector", "sector", ["total_waiver"]),
    ("report_waiver_by_user_type", "waiver_by_user_type", "user_category", ["total_waiver"]),
    ("report_registered_users", "registered_users", None, ["total_registered_users"]),
    ("report_shipping_and_waiver", "shipping_and_waiver", None, ["total_waiver", "total_shipping"]),
]


def _dashboard_long_form() -> str:
    current = _reports("current_app", users="current_usr")
    parts = []
    for name, report, label, measures in _LONG_FORM:
        for measure in measures:
            lab = label if label else "CAST(NULL AS VARCHAR)"
            parts.append(
                f"SELECT '{report}' AS report, {lab} AS label, '{measure}' AS measure, "
                f"CAST({measure} AS DECIMAL(38,4)) AS value FROM ({current[name]})"
            )
    return f"WITH {CURRENT_APPLICATIONS_CTE}, {_CURRENT_USERS_ONLY}\n" + "\nUNION ALL\n".join(parts)


_CURRENT_USERS_ONLY = CURRENT_USERS_CTE
DASHBOARD_FEED_SQL = _dashboard_long_form()


def _row_counts(queries: dict[str, str], label: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS {label}, CAST(count(*) AS BIGINT) AS rows FROM ({sql})"
        for name, sql in queries.items()
    )


BACKFILL_ROW_COUNTS_SQL = _row_counts(
    {n: _rollup(n, "users" if n == "registered_users_daily" else "applications") for n in ROLLUP_NAMES},
    "rollup",
)
CURRENT_ROLLUP_ROW_COUNTS_SQL = _row_counts({n: _over_current(n) for n in ROLLUP_NAMES}, "rollup")
REPORT_ROW_COUNTS_SQL = _row_counts(SNAPSHOT_REPORTS_SQL, "report")

SHIPPING_TOTAL_SQL = "SELECT CAST(sum(total_shipping_amount) AS DECIMAL(28,4)) AS total_shipping FROM applications"
SHIPPING_MAX_SQL = "SELECT max(total_shipping_amount) AS max_shipping FROM applications"
SHIPPING_AVG_SQL = """SELECT CAST(sum(total_shipping_amount) AS DOUBLE) / count(total_shipping_amount) AS avg_shipping
FROM applications HAVING count(total_shipping_amount) > 0
UNION ALL SELECT NULL WHERE (SELECT count(total_shipping_amount) FROM applications) = 0"""

_APPROVED_ROLLUP = f"approved AS ({SECTOR_APPROVED_DAILY_SQL})"
DAILY_PEAK_WAIVER_SQL = f"""WITH {_APPROVED_ROLLUP}
SELECT created_date, max(daily_waiver_value) OVER (PARTITION BY created_date) AS max_daily_waiver FROM approved"""
DAILY_SECTOR_RANKING_SQL = f"""WITH {_APPROVED_ROLLUP}
SELECT created_date, sector_id, sector, daily_waiver_value,
  CAST(rank() OVER (PARTITION BY created_date ORDER BY daily_waiver_value DESC NULLS LAST) AS INT) AS rnk,
  CAST(dense_rank() OVER (PARTITION BY created_date ORDER BY daily_waiver_value DESC NULLS LAST) AS INT) AS drnk,
  CAST(row_number() OVER (PARTITION BY created_date ORDER BY daily_waiver_value DESC NULLS LAST,
                          sector_id ASC NULLS LAST) AS INT) AS rn
FROM approved"""
DAILY_WAIVER_NEIGHBORS_SQL = f"""WITH {_APPROVED_ROLLUP},
daily AS (SELECT created_date, CAST(sum(daily_waiver_value) AS DECIMAL(38,4)) AS daily_waiver_value
          FROM approved WHERE created_date IS NOT NULL GROUP BY created_date)
SELECT created_date, daily_waiver_value,
  lag(daily_waiver_value) OVER (ORDER BY created_date) AS previous_value,
  lead(daily_waiver_value) OVER (ORDER BY created_date) AS next_value
FROM daily"""

_MINUTES = "abs(date_sub('minute', created_at, updated_at))"
FAST_TURNAROUND_SHARE_SQL = f"""SELECT CAST(round(CAST(count(*) FILTER (WHERE {_MINUTES} < 27) AS DECIMAL(38,10))
  / nullif(count(*), 0), 4) AS DOUBLE) AS share FROM applications"""
TURNAROUND_MINUTES_SQL = f"""SELECT id, CAST({_MINUTES} AS BIGINT) AS minutes,
  CAST({_MINUTES} % 60 AS INT) AS minute_part FROM applications"""
CONSECUTIVE_MONTH_ACTIVITY_SQL = """SELECT a.id, a.user_id, a.created_at, u.user_type_id, u.created_at AS user_created_at
FROM applications a LEFT JOIN users u ON a.user_id = u.id
WHERE a.user_id IS NOT NULL AND a.created_at IS NOT NULL
  AND EXISTS (SELECT 1 FROM applications b
              WHERE b.user_id = a.user_id AND b.created_at IS NOT NULL
                AND date_trunc('month', b.created_at) = date_trunc('month', a.created_at) - INTERVAL 1 MONTH)"""
REPEAT_APPLICANT_VOLUME_SQL = """SELECT CAST(coalesce(sum(n * (CAST(m10 AND m11 AS INT) + CAST(m11 AND m1 AS INT))), 0) AS BIGINT) AS total
FROM (SELECT user_id, count(*) AS n,
        coalesce(bool_or(month(created_at) = 10), false) AS m10,
        coalesce(bool_or(month(created_at) = 11), false) AS m11,
        coalesce(bool_or(month(created_at) = 1), false) AS m1
      FROM applications WHERE user_id IS NOT NULL GROUP BY user_id)"""
ACTIVE_MONTHS_SQL = "SELECT DISTINCT CAST(month(created_at) AS INT) AS month FROM applications"
ORPHAN_APPLICATIONS_SQL = """SELECT id, user_id FROM applications a
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = a.user_id)"""
UNKNOWN_LOOKUP_IDS_SQL = """
SELECT 'application_type' AS dimension, application_type_id AS id, count(*) AS rows FROM applications
WHERE application_type_id IS NOT NULL AND application_type_id NOT IN (SELECT id FROM lk_application_types) GROUP BY 2
UNION ALL
SELECT 'sector', sector_id, count(*) FROM applications
WHERE sector_id IS NOT NULL AND sector_id NOT IN (SELECT id FROM lk_sectors) GROUP BY 2
UNION ALL
SELECT 'status', status_id, count(*) FROM applications
WHERE status_id IS NOT NULL AND status_id NOT IN (SELECT id FROM lk_status) GROUP BY 2
UNION ALL
SELECT 'user_type', user_type_id, count(*) FROM users
WHERE user_type_id IS NOT NULL AND user_type_id NOT IN (SELECT id FROM lk_user_types) GROUP BY 2"""
LABEL_COLLATION_GROUPS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS lookup, min(name) AS label, list(id ORDER BY id) AS ids FROM {table}
GROUP BY lower(strip_accents(rtrim(name))) HAVING count(*) >= 2"""
    for name, table in [("application_type", "lk_application_types"), ("sector", "lk_sectors"),
                        ("status", "lk_status"), ("user_type", "lk_user_types")]
)
LATE_CHANGE_REPORT_SQL = f"""WITH {VALID_APPLICATION_CHANGES_CTE},
aged AS (SELECT op, CASE WHEN op = 'I' THEN "after".created_at ELSE "before".created_at END AS filed,
                CAST(changed_at AS DATE) AS changed FROM valid_app)
SELECT op, CASE WHEN filed IS NULL THEN 'unknown'
                WHEN changed - CAST(filed AS DATE) <= 1 THEN '0-1'
                WHEN changed - CAST(filed AS DATE) <= 7 THEN '2-7'
                WHEN changed - CAST(filed AS DATE) <= 30 THEN '8-30'
                WHEN changed - CAST(filed AS DATE) <= 365 THEN '31-365'
                ELSE 'over 365' END AS band,
  count(*) AS changes
FROM aged GROUP BY ALL"""
STATUS_TRANSITION_MATRIX_SQL = f"""WITH {VALID_APPLICATION_CHANGES_CTE}
SELECT "before".status_id AS from_status_id, "after".status_id AS to_status_id, count(*) AS changes
FROM valid_app WHERE op = 'U' GROUP BY ALL"""
APPROVAL_REVOCATIONS_SQL = f"""WITH {VALID_APPLICATION_CHANGES_CTE}
SELECT seq, id AS application_id, changed_at, "after".status_id AS new_status_id,
  "before".sector_id AS sector_id, CAST("before".created_at AS DATE) AS created_date,
  "before".actual_waiver_amount AS waiver
FROM valid_app
WHERE op = 'U' AND "before".status_id = 5 AND coalesce("after".status_id <> 5, true)"""
TIME_TO_APPROVAL_SQL = f"""WITH {VALID_APPLICATION_CHANGES_CTE}
SELECT id, "after".created_at AS created_at, changed_at AS approved_at,
  CAST(floor((epoch_us(changed_at) - epoch_us("after".created_at)) / 60000000) AS BIGINT) AS minutes
FROM valid_app
WHERE (op = 'I' AND "after".status_id = 5)
   OR (op = 'U' AND "after".status_id = 5 AND coalesce("before".status_id <> 5, true))
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1"""
USER_TYPE_CHANGE_IMPACT_SQL = f"""WITH {CURRENT_USERS_CTE}
SELECT o.id AS user_id, o.user_type_id AS old_user_type_id, c.user_type_id AS new_user_type_id,
  (SELECT count(*) FROM applications a WHERE a.user_id = o.id) AS applications
FROM users o JOIN current_usr c ON o.id = c.id
WHERE o.user_type_id IS DISTINCT FROM c.user_type_id"""
MONTHLY_SECTOR_WAIVER_RANKING_SQL = """WITH m AS (
  SELECT CAST(year(created_at) AS INT) AS year, CAST(month(created_at) AS INT) AS month, sector_id,
         CAST(sum(actual_waiver_amount) AS DECIMAL(28,4)) AS total_waiver
  FROM applications WHERE status_id = 5 AND created_at IS NOT NULL GROUP BY ALL)
SELECT year, month, m.sector_id, coalesce(l.name, 'Not Specified') AS sector, total_waiver,
  CAST(rank() OVER (PARTITION BY year, month ORDER BY total_waiver DESC NULLS LAST) AS INT) AS rnk
FROM m LEFT JOIN lk_sectors l ON m.sector_id = l.id"""
SECTOR_WAIVER_SHARE_QUARTERLY_SQL = """WITH q AS (
  SELECT CAST(year(created_at) AS INT) AS year, CAST(quarter(created_at) AS INT) AS quarter, sector_id,
         CAST(sum(actual_waiver_amount) AS DECIMAL(28,4)) AS total_waiver
  FROM applications WHERE created_at IS NOT NULL GROUP BY ALL)
SELECT year, quarter, sector_id, total_waiver,
  CAST(total_waiver AS DOUBLE) / nullif(CAST(sum(total_waiver) OVER (PARTITION BY year, quarter) AS DOUBLE), 0) AS share
FROM q"""
USER_TYPE_APPROVAL_RATE_SQL = """SELECT u.user_type_id, coalesce(l.name, 'Not Specified') AS user_category,
  count(*) AS applications, count(*) FILTER (WHERE a.status_id = 5) AS approved,
  CAST(count(*) FILTER (WHERE a.status_id = 5) AS DOUBLE) / count(*) AS approval_rate
FROM applications a LEFT JOIN users u ON a.user_id = u.id LEFT JOIN lk_user_types l ON u.user_type_id = l.id
GROUP BY ALL"""
APPROVAL_TURNAROUND_BY_SECTOR_SQL = f"""SELECT sector_id, count(*) AS approved,
  avg({_MINUTES}) AS avg_minutes, CAST(max({_MINUTES}) AS BIGINT) AS max_minutes
FROM applications WHERE status_id = 5 AND created_at IS NOT NULL AND updated_at IS NOT NULL GROUP BY sector_id"""
OPEN_BACKLOG_BY_AGE_SQL = """WITH aged AS (
  SELECT status_id, actual_waiver_amount,
         floor((epoch_us(TIMESTAMP '2024-07-01 00:00:00') - epoch_us(created_at)) / 86400000000) AS age,
         created_at FROM applications WHERE status_id IN (1, 2, 4))
SELECT status_id, CASE WHEN created_at IS NULL THEN 'unknown' WHEN age < 7 THEN '0-6'
                       WHEN age < 30 THEN '7-29' WHEN age < 90 THEN '30-89' ELSE '90+' END AS band,
  count(*) AS applications, CAST(sum(actual_waiver_amount) AS DECIMAL(28,4)) AS proposed_waiver
FROM aged GROUP BY ALL"""
TOP_APPLICANTS_BY_WAIVER_SQL = """SELECT CAST(row_number() OVER (ORDER BY total_waiver DESC NULLS LAST, user_id) AS INT) AS rank,
  user_id, approved_applications, total_waiver
FROM (SELECT user_id, count(*) AS approved_applications,
             CAST(sum(actual_waiver_amount) AS DECIMAL(28,4)) AS total_waiver
      FROM applications WHERE status_id = 5 AND user_id IS NOT NULL GROUP BY user_id)
QUALIFY rank <= 10"""
RUNNING_APPROVED_WAIVER_SQL = """WITH d AS (
  SELECT CAST(created_at AS DATE) AS created_date, CAST(sum(actual_waiver_amount) AS DECIMAL(28,4)) AS daily_waiver_value
  FROM applications WHERE status_id = 5 AND created_at IS NOT NULL GROUP BY 1)
SELECT created_date, daily_waiver_value,
  CAST(sum(daily_waiver_value) OVER (ORDER BY created_date) AS DECIMAL(38,4)) AS cumulative_waiver FROM d"""
WEEKDAY_FILING_PROFILE_SQL = """SELECT dayname(created_at) AS dayname, count(*) AS applications,
  count(*) FILTER (WHERE status_id = 5) AS approved,
  CAST(sum(total_shipping_amount) AS DECIMAL(28,4)) AS total_shipping
FROM applications WHERE created_at IS NOT NULL GROUP BY 1"""
REPEAT_APPLICANTS_BY_MONTH_PAIR_SQL = """WITH m AS (
  SELECT user_id, CAST(date_trunc('month', created_at) AS DATE) AS month_start FROM applications
  WHERE created_at IS NOT NULL),
months AS (SELECT DISTINCT month_start FROM m),
ret AS (SELECT cur.month_start, cur.user_id, count(*) AS n FROM m cur
        WHERE cur.user_id IS NOT NULL AND EXISTS (
          SELECT 1 FROM m prev WHERE prev.user_id = cur.user_id
            AND prev.month_start = cur.month_start - INTERVAL 1 MONTH)
        GROUP BY 1, 2)
SELECT months.month_start, CAST(count(ret.user_id) AS BIGINT) AS returning_users,
  CAST(coalesce(sum(ret.n), 0) AS BIGINT) AS returning_applications
FROM months LEFT JOIN ret ON months.month_start = ret.month_start GROUP BY 1"""
RERATED_APPLICATIONS_SQL = """SELECT id, user_id, application_type_id, sector_id, status_id, total_shipping_amount,
  CAST(round(total_shipping_amount * 0.1, 4) AS DECIMAL(18,4)) AS actual_waiver_amount, created_at, updated_at
FROM applications"""
RERATE_PROPAGATION_SQL = """SELECT CAST(created_at AS DATE) AS created_date, a.sector_id,
  coalesce(l.name, 'Not Specified') AS sector,
  CAST(sum(round(total_shipping_amount * 0.1, 4)) AS DECIMAL(38,4)) AS net_waiver_value,
  CAST(CASE WHEN count(actual_waiver_amount) + count(total_shipping_amount) > 0
            THEN coalesce(sum(actual_waiver_amount), 0) + coalesce(sum(round(total_shipping_amount * 0.1, 4)), 0)
       END AS DECIMAL(38,4)) AS posted_waiver_value
FROM applications a LEFT JOIN lk_sectors l ON a.sector_id = l.id
WHERE status_id = 5 GROUP BY ALL"""
RECONCILE_POSTED_APPROVED_SQL = f"""WITH stored AS ({POSTED_SECTOR_APPROVED_SQL}),
rebuilt AS ({CURRENT_SECTOR_APPROVED_DAILY_SQL})
SELECT coalesce(s.created_date, r.created_date) AS created_date, coalesce(s.sector_id, r.sector_id) AS sector_id,
  s.daily_waiver_value AS stored_value, r.daily_waiver_value AS rebuilt_value,
  s.sector IS NOT NULL AS in_stored, r.sector IS NOT NULL AS in_rebuilt
FROM stored s FULL OUTER JOIN rebuilt r
  ON s.created_date IS NOT DISTINCT FROM r.created_date AND s.sector_id IS NOT DISTINCT FROM r.sector_id
WHERE s.daily_waiver_value IS DISTINCT FROM r.daily_waiver_value"""
BATCH_REPLAY_TOTALS_SQL = f"""WITH {VALID_APPLICATION_CHANGES_CTE},
batches AS (SELECT DISTINCT CAST(changed_at AS DATE) AS b FROM valid_app),
lat AS (SELECT batches.b, v.* FROM batches JOIN valid_app v ON CAST(v.changed_at AS DATE) <= batches.b
        QUALIFY row_number() OVER (PARTITION BY batches.b, v.id ORDER BY v.seq DESC) = 1),
state AS (
  SELECT batches.b, a.status_id, a.actual_waiver_amount FROM batches, applications a
  WHERE NOT EXISTS (SELECT 1 FROM lat WHERE lat.b = batches.b AND lat.id = a.id)
  UNION ALL SELECT b, "after".status_id, "after".actual_waiver_amount FROM lat WHERE op <> 'D')
SELECT b AS batch_date, count(*) AS live_applications,
  count(*) FILTER (WHERE status_id = 5) AS approved_applications,
  CAST(sum(actual_waiver_amount) FILTER (WHERE status_id = 5) AS DECIMAL(28,4)) AS approved_waiver
FROM state GROUP BY b"""
WEEKLY_BACKLOG_SQL = f"""WITH {VALID_APPLICATION_CHANGES_CTE},
weeks AS (SELECT DISTINCT CAST(date_trunc('week', changed_at) AS DATE) AS w FROM valid_app),
lat AS (SELECT weeks.w, v.* FROM weeks JOIN valid_app v ON CAST(date_trunc('week', v.changed_at) AS DATE) <= weeks.w
        QUALIFY row_number() OVER (PARTITION BY weeks.w, v.id ORDER BY v.seq DESC) = 1),
state AS (
  SELECT weeks.w, a.status_id, a.actual_waiver_amount FROM weeks, applications a
  WHERE NOT EXISTS (SELECT 1 FROM lat WHERE lat.w = weeks.w AND lat.id = a.id)
  UNION ALL SELECT w, "after".status_id, "after".actual_waiver_amount FROM lat WHERE op <> 'D')
SELECT w AS week_start,
  count(*) FILTER (WHERE status_id IN (1, 2, 4)) AS open_applications,
  CAST(sum(actual_waiver_amount) FILTER (WHERE status_id IN (1, 2, 4)) AS DECIMAL(28,4)) AS proposed_waiver,
  count(*) FILTER (WHERE status_id = 5) AS approved_applications,
  CAST(sum(actual_waiver_amount) FILTER (WHERE status_id = 5) AS DECIMAL(28,4)) AS approved_waiver
FROM state GROUP BY w"""
INGESTED_LOOKUPS_SQL = """SELECT 'application_type' AS lookup, id, name FROM lk_application_types
UNION ALL SELECT 'sector', id, name FROM lk_sectors
UNION ALL SELECT 'status', id, name FROM lk_status
UNION ALL SELECT 'user_type', id, name FROM lk_user_types"""

SECTOR_DAILY_AS_OF_SQL = f"WITH {APPLICATIONS_AS_OF_CTE}\n{_rollup('sector_daily', 'current_app')}"
USER_TYPE_DAILY_CURRENT_USERS_SQL = (
    f"WITH {CURRENT_APPLICATIONS_CTE}, {CURRENT_USERS_CTE}\n"
    + _rollup("user_type_daily", "current_app").replace("LEFT JOIN users u", "LEFT JOIN current_usr u")
)


def _drift_states(facts: str, approved_rows: str, status_rows: str) -> str:
    """Rollup states (rows, shipping, waiver) of the five application rollups."""
    money = "CAST(sum({}) AS DECIMAL(38,4))"
    return f"""
  SELECT 'application_type_daily' AS rollup, CAST(created_at AS DATE) AS created_date,
         application_type_id AS dim_id, CAST(count(*) AS DECIMAL(38,4)) AS rows_v,
         CAST(NULL AS DECIMAL(38,4)) AS ship, {money.format('actual_waiver_amount')} AS waiver
  FROM {facts} GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'sector_daily', CAST(created_at AS DATE), sector_id, count(*),
         {money.format('total_shipping_amount')}, {money.format('actual_waiver_amount')}
  FROM {facts} GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'user_type_daily', CAST(f.created_at AS DATE), u.user_type_id, count(*),
         {money.format('total_shipping_amount')}, {money.format('actual_waiver_amount')}
  FROM {facts} f LEFT JOIN users u ON f.user_id = u.id GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'status_daily', CAST(created_at AS DATE), status_id, sum(n), NULL, NULL
  FROM {status_rows} GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'sector_approved_daily', CAST(created_at AS DATE), sector_id, NULL, NULL,
         {money.format('actual_waiver_amount')}
  FROM {approved_rows} GROUP BY 1, 2, 3"""


def _drift_long(states: str) -> str:
    return f"""
  SELECT rollup, created_date, dim_id, 'rows' AS measure, rows_v AS value FROM {states}
  WHERE rollup IN ('application_type_daily', 'sector_daily', 'status_daily', 'user_type_daily')
  UNION ALL
  SELECT rollup, created_date, dim_id, 'shipping', ship FROM {states}
  WHERE rollup IN ('sector_daily', 'user_type_daily')
  UNION ALL
  SELECT rollup, created_date, dim_id, 'waiver', waiver FROM {states}
  WHERE rollup IN ('application_type_daily', 'sector_daily', 'sector_approved_daily', 'user_type_daily')"""


REGISTERED_USERS_BY_TYPE_DAILY_SQL = f"""WITH {CURRENT_USERS_CTE}
SELECT {_CALENDAR}, f.user_type_id, coalesce(l.name, 'Not Specified') AS user_category,
  count(*) AS user_daily_count
FROM current_usr f LEFT JOIN lk_user_types l ON f.user_type_id = l.id
GROUP BY ALL"""

ROLLUP_DRIFT_BY_RULE_SQL = f"""WITH {CURRENT_APPLICATIONS_CTE},
with_inserts AS (
  SELECT * FROM applications UNION ALL BY NAME SELECT "after".* FROM valid_app WHERE op = 'I'),
posted_approved AS (
  SELECT created_at, sector_id, actual_waiver_amount FROM applications WHERE status_id = 5
  UNION ALL SELECT "after".created_at, "after".sector_id, "after".actual_waiver_amount
  FROM valid_app WHERE op IN ('I', 'U') AND "after".status_id = 5),
posted_status AS (
  SELECT created_at, status_id, 1 AS n FROM applications
  UNION ALL SELECT "after".created_at, "after".status_id, 1 FROM valid_app WHERE op = 'I'
  UNION ALL SELECT "before".created_at, "before".status_id, -1 FROM valid_app WHERE op = 'U'
  UNION ALL SELECT "before".created_at, "after".status_id, 1 FROM valid_app WHERE op = 'U'),
current_approved AS (SELECT * FROM current_app WHERE status_id = 5),
current_status AS (SELECT created_at, status_id, 1 AS n FROM current_app),
stored_states AS ({_drift_states('with_inserts', 'posted_approved', 'posted_status')}),
rebuilt_states AS ({_drift_states('current_app', 'current_approved', 'current_status')}),
stored AS ({_drift_long('stored_states')}),
rebuilt AS ({_drift_long('rebuilt_states')})
SELECT coalesce(s.rollup, r.rollup) AS rollup, coalesce(s.created_date, r.created_date) AS created_date,
  CAST(coalesce(s.dim_id, r.dim_id) AS INT) AS dim_id, coalesce(s.measure, r.measure) AS measure,
  s.value AS stored_value, r.value AS rebuilt_value,
  s.rollup IS NOT NULL AS in_stored, r.rollup IS NOT NULL AS in_rebuilt
FROM stored s FULL OUTER JOIN rebuilt r
  ON s.rollup = r.rollup AND s.measure = r.measure
 AND s.created_date IS NOT DISTINCT FROM r.created_date AND s.dim_id IS NOT DISTINCT FROM r.dim_id
WHERE s.value IS DISTINCT FROM r.value"""

# One row per version of an application, with the time it held.
APPLICATION_HISTORY_SQL = f"""WITH {VALID_APPLICATION_CHANGES_CTE},
steps AS (
  SELECT id, CAST(NULL AS BIGINT) AS seq, 'S' AS op, CAST(NULL AS TIMESTAMP) AS changed_at, a AS image FROM applications a
  UNION ALL
  SELECT id, seq, op, changed_at, "after" FROM valid_app
),
timed AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY id ORDER BY seq NULLS FIRST) AS valid_to FROM steps
)
SELECT image.*, CAST(row_number() OVER (PARTITION BY id ORDER BY seq NULLS FIRST) AS INT) AS version,
  seq, changed_at AS valid_from, valid_to
FROM timed WHERE op <> 'D'"""

# Approved waiver by filing quarter, approval quarter and sector.
WAIVER_BY_APPROVAL_QUARTER_SQL = f"""WITH {CURRENT_APPLICATIONS_CTE},
fed AS (
  SELECT id, changed_at FROM valid_app
  WHERE "after".status_id = 5 AND (op = 'I' OR (op = 'U' AND "before".status_id IS DISTINCT FROM 5))
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
),
logged AS (
  SELECT application_id, entered_at FROM application_status_log WHERE status_id = 5
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY id DESC) = 1
)
SELECT CAST(date_trunc('quarter', c.created_at) AS DATE) AS filing_quarter,
  CAST(date_trunc('quarter', CASE WHEN f.id IS NOT NULL THEN f.changed_at ELSE g.entered_at END) AS DATE) AS approval_quarter,
  c.sector_id, coalesce(l.name, 'Not Specified') AS sector, count(*) AS applications,
  CAST(sum(c.actual_waiver_amount) AS DECIMAL(28,4)) AS waiver
FROM current_app c LEFT JOIN fed f ON c.id = f.id LEFT JOIN logged g ON c.id = g.application_id
  LEFT JOIN lk_sectors l ON c.sector_id = l.id
WHERE c.status_id = 5 GROUP BY ALL"""

# Length of stays per status and the quarter in which they began.
TIME_IN_STATUS_SQL = f"""WITH {VALID_APPLICATION_CHANGES_CTE},
entries AS (
  SELECT application_id AS id, 0 AS part, id AS place, status_id, entered_at AS entered, false AS gone
  FROM application_status_log
  WHERE application_id IN (SELECT id FROM applications UNION SELECT id FROM valid_app)
  UNION ALL SELECT id, 1, 0, status_id, NULL, false FROM applications
  UNION ALL SELECT id, 2, seq, CASE WHEN op <> 'D' THEN "after".status_id END, changed_at, op = 'D' FROM valid_app
),
filled AS (
  SELECT *, lag(status_id) OVER (PARTITION BY id ORDER BY part, place) AS last
  FROM entries WHERE gone OR status_id IS NOT NULL
),
stays AS (
  SELECT *, lead(entered) OVER w AS left_at, lead(id) OVER w IS NULL AS is_open
  FROM filled WHERE gone OR last IS NULL OR last <> status_id WINDOW w AS (PARTITION BY id ORDER BY part, place)
)
SELECT CAST(date_trunc('quarter', entered) AS DATE) AS entered_quarter, status_id,
  coalesce(any_value(l.name), 'Not Specified') AS application_status, count(*) AS stays,
  count(*) FILTER (WHERE is_open) AS open_stays,
  quantile_disc(CAST(floor(date_diff('second', entered, left_at) / 60.0) AS BIGINT), 0.5) AS median_minutes
FROM stays s LEFT JOIN lk_status l ON s.status_id = l.id WHERE NOT gone GROUP BY 1, 2"""


def _gaps_sql(feed: str, valid: str, snapshot: str, columns: str) -> str:
    """Changes of one feed that don't fit the row before them."""
    differing = ", ".join(f"""CASE WHEN "before".{c} IS DISTINCT FROM expected.{c} THEN '{c}' END""" for c in columns.split())
    return f"""SELECT '{feed}' AS feed, seq, op, id AS row_id, changed_at, previous_seq,
  CASE WHEN op = 'I' THEN 'already_exists' WHEN expected IS NULL THEN 'unknown_row' ELSE 'row_differs' END AS problem,
  CASE WHEN op <> 'I' AND expected IS NOT NULL THEN list_filter([{differing}], lambda x: x IS NOT NULL) END AS differing_columns
FROM (
  SELECT v.*, v.previous_seq, CASE WHEN v.previous_seq IS NOT NULL THEN v.previous_image WHEN s.id IS NOT NULL THEN s END AS expected
  FROM (SELECT *, lag(seq) OVER w AS previous_seq, lag(CASE WHEN op <> 'D' THEN "after" END) OVER w AS previous_image
        FROM {valid} WINDOW w AS (PARTITION BY id ORDER BY seq)) v
  LEFT JOIN {snapshot} s ON v.id = s.id)
WHERE CASE WHEN op = 'I' THEN expected IS NOT NULL ELSE expected IS NULL OR "before" IS DISTINCT FROM expected END"""


FEED_GAPS_SQL = f"WITH {VALID_APPLICATION_CHANGES_CTE}, {VALID_USER_CHANGES_CTE} " + " UNION ALL ".join([
    _gaps_sql("application_changes", "valid_app", "applications", "id user_id application_type_id sector_id status_id total_shipping_amount actual_waiver_amount created_at updated_at"),
    _gaps_sql("user_changes", "valid_usr", "users", "id user_type_id created_at updated_at"),
])


_KEYED = {
    "application_type_daily": ("application_type_id", "daily_application_type_count", "NULL", "daily_waiver_value"),
    "sector_daily": ("sector_id", "daily_count", "daily_shipping_value", "daily_waiver_value"),
    "sector_approved_daily": ("sector_id", "NULL", "NULL", "daily_waiver_value"),
    "status_daily": ("status_id", "status_counter", "NULL", "NULL"),
    "user_type_daily": ("user_type_id", "daily_count", "daily_shipping_value", "daily_waiver_value"),
    "registered_users_daily": ("NULL", "user_daily_count", "NULL", "NULL"),
}


def _keyed_rollups(applications: str, users: str) -> str:
    """All six rollups as rows of key and measures."""
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS rollup, created_date, CAST({dimension} AS INT) AS dimension_id,
  CAST({count} AS BIGINT) AS row_count, CAST({shipping} AS DECIMAL(28,4)) AS shipping_value,
  CAST({waiver} AS DECIMAL(28,4)) AS waiver_value
FROM ({_rollup(name, users if name == "registered_users_daily" else applications)})"""
        for name, (dimension, count, shipping, waiver) in _KEYED.items())


_TOUCHED = " UNION ALL ".join(
    f"SELECT '{name}' AS rollup, CAST(i.created_at AS DATE) AS created_date, {key} AS dimension_id, changed_at FROM {source}"
    for name, key, source in (
        ("application_type_daily", "i.application_type_id", "app_images"), ("sector_daily", "i.sector_id", "app_images"),
        ("sector_approved_daily", "i.sector_id", "app_images WHERE i.status_id = 5"),
        ("status_daily", "i.status_id", "app_images"),
        ("user_type_daily", "u.user_type_id", "app_images LEFT JOIN users u ON u.id = i.user_id"),
        ("registered_users_daily", "NULL", "usr_images")))
_IMAGES = """{name}_images AS (
  SELECT changed_at, "after" AS i FROM valid_{name} WHERE op <> 'D'
  UNION ALL SELECT changed_at, "before" FROM valid_{name} WHERE op <> 'I')"""
TOUCHED_ROLLUP_ROWS_SQL = f"""WITH {CURRENT_APPLICATIONS_CTE}, {CURRENT_USERS_CTE},
{_IMAGES.format(name="app")}, {_IMAGES.format(name="usr")},
touched AS (SELECT rollup, created_date, dimension_id, max(changed_at) AS updated_at FROM ({_TOUCHED}) GROUP BY ALL),
present AS ({_keyed_rollups("current_app", "current_usr")})
SELECT t.rollup, t.created_date, t.dimension_id, t.updated_at, p.rollup IS NULL AS removed,
  p.row_count, p.shipping_value, p.waiver_value
FROM touched t LEFT JOIN present p ON t.rollup = p.rollup AND t.created_date IS NOT DISTINCT FROM p.created_date
  AND t.dimension_id IS NOT DISTINCT FROM p.dimension_id"""
OUTDATED_ROLLUP_DAYS_SQL = f"""WITH {CURRENT_APPLICATIONS_CTE}, {CURRENT_USERS_CTE},
stored AS ({_keyed_rollups("applications", "users")}),
rebuilt AS ({_keyed_rollups("current_app", "current_usr")})
SELECT coalesce(s.rollup, r.rollup) AS rollup, coalesce(s.created_date, r.created_date) AS created_date,
  count(*) FILTER (WHERE s.rollup IS NULL) AS missing_keys, count(*) FILTER (WHERE r.rollup IS NULL) AS extra_keys,
  count(*) FILTER (WHERE s.rollup = r.rollup) AS changed_keys
FROM stored s FULL JOIN rebuilt r ON s.rollup = r.rollup AND s.created_date IS NOT DISTINCT FROM r.created_date
  AND s.dimension_id IS NOT DISTINCT FROM r.dimension_id
WHERE s.rollup IS NULL OR r.rollup IS NULL
  OR (s.row_count, s.shipping_value, s.waiver_value) IS DISTINCT FROM (r.row_count, r.shipping_value, r.waiver_value)
GROUP BY ALL"""

APPLICANT_RETENTION_SQL = """
WITH registered AS (SELECT id, date_trunc('quarter', created_at) AS cohort FROM users WHERE created_at IS NOT NULL),
filed AS (
  SELECT DISTINCT r.id, r.cohort, datediff('quarter', r.cohort, a.created_at) AS since
  FROM registered r JOIN applications a ON a.user_id = r.id
  WHERE a.created_at IS NOT NULL AND date_trunc('quarter', a.created_at) >= r.cohort
),
places AS (SELECT DISTINCT cohort, since FROM filed UNION SELECT DISTINCT cohort, 0 FROM registered)
SELECT p.cohort::DATE, p.since::INT,
       (SELECT count(*) FROM registered r WHERE r.cohort = p.cohort),
       (SELECT count(*) FROM filed f WHERE f.cohort = p.cohort AND f.since = p.since),
       (SELECT count(*) FROM (SELECT cohort, min(since) AS since FROM filed GROUP BY id, cohort) f
        WHERE f.cohort = p.cohort AND f.since = p.since)
FROM places p
"""

DASHBOARD_CUBE_SQL = """
WITH a AS (
  SELECT date_trunc('quarter', a.created_at)::DATE AS filing_quarter, a.application_type_id, a.sector_id, a.status_id,
         u.user_type_id, a.user_id, a.total_shipping_amount, a.actual_waiver_amount
  FROM applications a LEFT JOIN users u ON u.id = a.user_id
),
cubed AS (
  SELECT concat_ws(',', CASE WHEN grouping(filing_quarter) = 0 THEN 'filing_quarter' END,
                   CASE WHEN grouping(application_type_id) = 0 THEN 'application_type_id' END,
                   CASE WHEN grouping(sector_id) = 0 THEN 'sector_id' END,
                   CASE WHEN grouping(status_id) = 0 THEN 'status_id' END,
                   CASE WHEN grouping(user_type_id) = 0 THEN 'user_type_id' END) AS dimensions,
         filing_quarter, application_type_id, sector_id, status_id, user_type_id, count(*) AS applications,
         count(DISTINCT user_id) AS applicants, sum(total_shipping_amount) AS shipping, sum(actual_waiver_amount) AS waiver
  FROM a GROUP BY CUBE (filing_quarter, application_type_id, sector_id, status_id, user_type_id)
)
SELECT dimensions, filing_quarter,
       application_type_id, CASE WHEN dimensions LIKE '%application_type_id%' THEN coalesce(t.name, 'Not Specified') END,
       sector_id, CASE WHEN dimensions LIKE '%sector_id%' THEN coalesce(s.name, 'Not Specified') END,
       status_id, CASE WHEN dimensions LIKE '%status_id%' THEN coalesce(st.name, 'Not Specified') END,
       user_type_id, CASE WHEN dimensions LIKE '%user_type_id%' THEN coalesce(ut.name, 'Not Specified') END,
       applications, applicants, shipping, waiver
FROM cubed LEFT JOIN lk_application_types t ON t.id = application_type_id LEFT JOIN lk_sectors s ON s.id = sector_id
LEFT JOIN lk_status st ON st.id = status_id LEFT JOIN lk_user_types ut ON ut.id = user_type_id
"""

EXCESS_WAIVERS_SQL = """
WITH units AS (
  SELECT *, (actual_waiver_amount * 10000)::HUGEINT AS w, (total_shipping_amount * 10000)::HUGEINT AS s
  FROM applications WHERE status_id = 5 AND actual_waiver_amount IS NOT NULL AND total_shipping_amount > 0
),
rated AS (
  SELECT *, (sign(w) * ((2000000 * abs(w) + s) // (2 * s)))::DECIMAL(22,0) * 0.000001::DECIMAL(6,6) AS rate FROM units
),
limits AS (
  SELECT sector_id, quantile_disc(rate, 0.75) + 3 * (quantile_disc(rate, 0.75) - quantile_disc(rate, 0.25)) AS rate_limit
  FROM rated GROUP BY sector_id
)
SELECT r.id, r.user_id, r.sector_id, r.total_shipping_amount, r.actual_waiver_amount, r.rate, l.rate_limit
FROM rated r JOIN limits l ON l.sector_id IS NOT DISTINCT FROM r.sector_id WHERE r.rate > l.rate_limit
"""

REFERENCE_SQL: dict[str, str] = {
    "ingest_applications": "SELECT * FROM applications",
    "ingest_users": "SELECT * FROM users",
    "ingest_lookups": INGESTED_LOOKUPS_SQL,
    "backfill_rollups": BACKFILL_ROW_COUNTS_SQL,
    "application_type_daily": APPLICATION_TYPE_DAILY_SQL,
    "sector_daily": SECTOR_DAILY_SQL,
    "sector_approved_daily": SECTOR_APPROVED_DAILY_SQL,
    "status_daily": STATUS_DAILY_SQL,
    "user_type_daily": USER_TYPE_DAILY_SQL,
    "registered_users_daily": REGISTERED_USERS_DAILY_SQL,
    "quarantine_application_changes": QUARANTINED_APPLICATION_CHANGES_SQL,
    "quarantine_user_changes": QUARANTINED_USER_CHANGES_SQL,
    "merge_applications": CURRENT_APPLICATIONS_SQL,
    "merge_users": CURRENT_USERS_SQL,
    "maintain_rollups": CURRENT_ROLLUP_ROW_COUNTS_SQL,
    "incr_application_type": CURRENT_APPLICATION_TYPE_DAILY_SQL,
    "incr_sector": CURRENT_SECTOR_DAILY_SQL,
    "incr_sector_approved_insert": SECTOR_APPROVED_WITH_INSERTS_SQL,
    "incr_sector_approved_update": CURRENT_SECTOR_APPROVED_DAILY_SQL,
    "incr_status_insert": STATUS_WITH_INSERTS_SQL,
    "incr_status_transition": CURRENT_STATUS_DAILY_SQL,
    "incr_user_type": CURRENT_USER_TYPE_DAILY_SQL,
    "incr_registered_users": CURRENT_REGISTERED_USERS_DAILY_SQL,
    "posted_sector_approved": POSTED_SECTOR_APPROVED_SQL,
    "posted_status_daily": POSTED_STATUS_DAILY_SQL,
    "posted_sector_daily": SECTOR_WITH_INSERTS_SQL,
    "apply_changes_in_batches": BATCH_REPLAY_TOTALS_SQL,
    "reconcile_rollup": RECONCILE_POSTED_APPROVED_SQL,
    "rerate_waivers": RERATED_APPLICATIONS_SQL,
    "rerate_propagation": RERATE_PROPAGATION_SQL,
    "status_daily_as_of": STATUS_DAILY_AS_OF_SQL,
    **SNAPSHOT_REPORTS_SQL,
    "publish_dashboard": REPORT_ROW_COUNTS_SQL,
    "refresh_dashboard": CURRENT_TOP_APPROVED_SECTORS_SQL,
    "shipping_total": SHIPPING_TOTAL_SQL,
    "shipping_max": SHIPPING_MAX_SQL,
    "shipping_avg": SHIPPING_AVG_SQL,
    "daily_peak_waiver": DAILY_PEAK_WAIVER_SQL,
    "daily_sector_ranking": DAILY_SECTOR_RANKING_SQL,
    "daily_waiver_neighbors": DAILY_WAIVER_NEIGHBORS_SQL,
    "fast_turnaround_share": FAST_TURNAROUND_SHARE_SQL,
    "turnaround_minutes": TURNAROUND_MINUTES_SQL,
    "consecutive_month_activity": CONSECUTIVE_MONTH_ACTIVITY_SQL,
    "repeat_applicant_volume": REPEAT_APPLICANT_VOLUME_SQL,
    "active_months": ACTIVE_MONTHS_SQL,
    "orphan_applications": ORPHAN_APPLICATIONS_SQL,
    "unknown_lookup_ids": UNKNOWN_LOOKUP_IDS_SQL,
    "label_collation_groups": LABEL_COLLATION_GROUPS_SQL,
    "late_change_report": LATE_CHANGE_REPORT_SQL,
    "status_transition_matrix": STATUS_TRANSITION_MATRIX_SQL,
    "monthly_sector_waiver_ranking": MONTHLY_SECTOR_WAIVER_RANKING_SQL,
    "sector_waiver_share_quarterly": SECTOR_WAIVER_SHARE_QUARTERLY_SQL,
    "user_type_approval_rate": USER_TYPE_APPROVAL_RATE_SQL,
    "approval_turnaround_by_sector": APPROVAL_TURNAROUND_BY_SECTOR_SQL,
    "open_backlog_by_age": OPEN_BACKLOG_BY_AGE_SQL,
    "top_applicants_by_waiver": TOP_APPLICANTS_BY_WAIVER_SQL,
    "running_approved_waiver": RUNNING_APPROVED_WAIVER_SQL,
    "weekday_filing_profile": WEEKDAY_FILING_PROFILE_SQL,
    "repeat_applicants_by_month_pair": REPEAT_APPLICANTS_BY_MONTH_PAIR_SQL,
    "time_to_approval": TIME_TO_APPROVAL_SQL,
    "user_type_change_impact": USER_TYPE_CHANGE_IMPACT_SQL,
    "approval_revocations": APPROVAL_REVOCATIONS_SQL,
    "stream_sector_daily": CURRENT_SECTOR_DAILY_SQL,
    "stream_status_daily": CURRENT_STATUS_DAILY_SQL,
    "stream_sector_approved_daily": CURRENT_SECTOR_APPROVED_DAILY_SQL,
    "stream_registered_users_daily": CURRENT_REGISTERED_USERS_DAILY_SQL,
    "stream_all_rollups": CURRENT_ROLLUP_ROW_COUNTS_SQL,
    "stream_merge_applications": CURRENT_APPLICATIONS_SQL,
    "stream_dashboard_feed": DASHBOARD_FEED_SQL,
    "sector_daily_as_of": SECTOR_DAILY_AS_OF_SQL,
    "user_type_daily_current_users": USER_TYPE_DAILY_CURRENT_USERS_SQL,
    "rollup_drift_by_rule": ROLLUP_DRIFT_BY_RULE_SQL,
    "registered_users_by_type_daily": REGISTERED_USERS_BY_TYPE_DAILY_SQL,
    "waiver_backlog_ageing": WEEKLY_BACKLOG_SQL,
    "build_application_history": APPLICATION_HISTORY_SQL,
    "waiver_by_approval_quarter": WAIVER_BY_APPROVAL_QUARTER_SQL,
    "time_in_status": TIME_IN_STATUS_SQL,
    "find_feed_gaps": FEED_GAPS_SQL,
    "export_rollup_changes": TOUCHED_ROLLUP_ROWS_SQL,
    "audit_stored_rollups": OUTDATED_ROLLUP_DAYS_SQL,
    "applicant_retention": APPLICANT_RETENTION_SQL,
    "build_dashboard_cube": DASHBOARD_CUBE_SQL,
    "find_excess_waivers": EXCESS_WAIVERS_SQL,
}
