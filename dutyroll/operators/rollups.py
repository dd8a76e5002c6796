"""Declarative daily rollups: one definition drives backfill and maintenance.

A rollup is a sum over *signed rows*: source rows carrying ``_sign`` = +1 (the
row counts) or -1 (the row is retracted).  A backfill is the rollup of the
snapshot with every sign +1; maintenance adds the rollup of the changed rows
(old image -1, new image +1, or the original trigger rules) to the stored
state.  Because all measures are exact sums, the order of batches does not
matter and a retraction cancels its addition exactly.

Stored state is one table for any set of rollups: ``rollup, created_date,
dim_id``, ``rows`` (the signed row count) and, per source amount, the exact
sum ``s_<amount>`` and the count of non-NULL amounts ``n_<amount>``.  The
counts tell when a retraction has emptied a group or left it with only NULL
amounts.  ``updated_at`` is the time of the last change that touched the group,
NULL if none did.  Several rollups of one source are computed in one pass over it.
:func:`publish` turns state into a public table: measures, calendar columns
and lookup labels.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutyroll.functions.calendar import calendar_columns, day_of
from dutyroll.functions.labels import with_label
from dutyroll.sources.schemas import MONEY, MONEY_SUM

SIGN = "_sign"
APPROVED_STATUS = 5
# Statuses of applications still awaiting a decision: pending, in review, query raised.
OPEN_STATUSES = (1, 2, 4)


@dataclass(frozen=True)
class RollupSpec:
    """Definition of one daily rollup.

    ``source`` is ``applications`` or ``users``.  ``dimension`` is the id column
    kept in the output (None for a date-only rollup); when ``via_user`` is set,
    it is taken from the users row of the application's ``user_id``.
    ``only_status`` keeps rows of that status.  ``count`` names the row-count
    measure and ``sums`` maps each summed measure to its source amount column.
    """

    name: str
    source: str
    dimension: str | None = None
    lookup: str | None = None
    label: str | None = None
    count: str | None = None
    sums: tuple[tuple[str, str], ...] = field(default_factory=tuple)
    only_status: int | None = None
    via_user: bool = False

    @property
    def keys(self) -> list[str]:
        return ["created_date"] + ([self.dimension] if self.dimension else [])

    @property
    def measures(self) -> list[str]:
        return ([self.count] if self.count else []) + [name for name, _ in self.sums]

    def public_columns(self) -> list[str]:
        cols = ["created_date", "day", "dayname", "quarter", "year"]
        if self.dimension:
            cols += [self.dimension, self.label]
        return cols + self.measures


APPLICATION_TYPE_DAILY = RollupSpec(
    name="application_type_daily",
    source="applications",
    dimension="application_type_id",
    lookup="application_type",
    label="application_type",
    count="daily_application_type_count",
    sums=(("daily_waiver_value", "actual_waiver_amount"),),
)

SECTOR_DAILY = RollupSpec(
    name="sector_daily",
    source="applications",
    dimension="sector_id",
    lookup="sector",
    label="sector",
    count="daily_count",
    sums=(
        ("daily_shipping_value", "total_shipping_amount"),
        ("daily_waiver_value", "actual_waiver_amount"),
    ),
)

SECTOR_APPROVED_DAILY = RollupSpec(
    name="sector_approved_daily",
    source="applications",
    dimension="sector_id",
    lookup="sector",
    label="sector",
    sums=(("daily_waiver_value", "actual_waiver_amount"),),
    only_status=APPROVED_STATUS,
)

STATUS_DAILY = RollupSpec(
    name="status_daily",
    source="applications",
    dimension="status_id",
    lookup="status",
    label="application_status",
    count="status_counter",
)

USER_TYPE_DAILY = RollupSpec(
    name="user_type_daily",
    source="applications",
    dimension="user_type_id",
    lookup="user_type",
    label="user_category",
    count="daily_count",
    sums=(
        ("daily_shipping_value", "total_shipping_amount"),
        ("daily_waiver_value", "actual_waiver_amount"),
    ),
    via_user=True,
)

REGISTERED_USERS_DAILY = RollupSpec(
    name="registered_users_daily",
    source="users",
    count="user_daily_count",
)

# Not one of the six maintained rollups: registrations split by user type.
REGISTERED_USERS_BY_TYPE_DAILY = RollupSpec(
    name="registered_users_by_type_daily",
    source="users",
    dimension="user_type_id",
    lookup="user_type",
    label="user_category",
    count="user_daily_count",
)

ROLLUPS: dict[str, RollupSpec] = {
    spec.name: spec
    for spec in (
        APPLICATION_TYPE_DAILY,
        SECTOR_DAILY,
        SECTOR_APPROVED_DAILY,
        STATUS_DAILY,
        USER_TYPE_DAILY,
        REGISTERED_USERS_DAILY,
    )
}
APPLICATION_ROLLUPS = [s for s in ROLLUPS.values() if s.source == "applications"]


def signed(rows: DataFrame, sign: int | Column = 1) -> DataFrame:
    """Attach a ``_sign`` to source rows (+1 adds them, -1 retracts them)."""
    sign_col = sign if isinstance(sign, Column) else F.lit(sign)
    return rows.withColumn(SIGN, sign_col.cast("int"))


# Stored state of any set of rollups, one row per (rollup, created_date, dim_id).
# Amount sums and their non-NULL counts are kept per source amount.
AMOUNTS = {"shipping": "total_shipping_amount", "waiver": "actual_waiver_amount"}
STATE_KEYS = ["rollup", "created_date", "dim_id"]
STATE_COLUMNS = STATE_KEYS + ["rows"] + [f"{p}_{a}" for a in AMOUNTS for p in ("s", "n")] + ["updated_at"]
# Users with more applications than this are joined to their type apart from the others.
LARGE_FILER = 1_000_000


def _amount_key(column: str) -> str:
    return next(k for k, v in AMOUNTS.items() if v == column)


def _signed_amount(amount: str) -> Column:
    # Negation keeps DECIMAL(18,4); multiplying by the sign would widen it.
    return F.when(F.col(SIGN) > 0, F.col(amount)).otherwise(-F.col(amount))


def _sum_signed_rows() -> list[Column]:
    aggs = [F.sum(SIGN).cast("bigint").alias("rows")]
    for key, amount in AMOUNTS.items():
        aggs += [
            F.sum(_signed_amount(amount)).cast(MONEY_SUM).alias(f"s_{key}"),
            F.sum(F.when(F.col(amount).isNotNull(), F.col(SIGN)).otherwise(0))
            .cast("bigint").alias(f"n_{key}"),
        ]
    return aggs


def _sum_states() -> list[Column]:
    aggs = [F.sum("rows").cast("bigint").alias("rows")]
    for key in AMOUNTS:
        aggs += [
            F.sum(f"s_{key}").cast(MONEY_SUM).alias(f"s_{key}"),
            F.sum(f"n_{key}").cast("bigint").alias(f"n_{key}"),
        ]
    return aggs + [F.max("updated_at").alias("updated_at")]


def _branch(spec: RollupSpec) -> Column:
    """The (rollup, member) a source row contributes to under ``spec``, or NULL."""
    member = F.col(spec.dimension).cast("int") if spec.dimension else F.lit(None).cast("int")
    branch = F.struct(F.lit(spec.name).alias("rollup"), member.alias("dim_id"))
    if spec.only_status is not None:
        return F.when(F.col("status_id") == F.lit(spec.only_status), branch)
    return branch


def with_user_types(applications: DataFrame, users: DataFrame) -> DataFrame:
    """Append the ``user_type_id`` of the filing user, NULL for unknown users."""
    types = users.select(F.col("id").alias("_uid"), "user_type_id")
    return applications.join(types, F.col("user_id") == F.col("_uid"), "left").drop("_uid")


def with_user_types_of_all(applications: DataFrame, users: DataFrame) -> DataFrame:
    """As :func:`with_user_types`, for a whole table in which some users file a large share of the rows.

    The applications of one user would all meet in one task.  Users with more than
    ``LARGE_FILER`` applications are few, at most one for each so many rows: their types are
    broadcast, and their applications are dealt out by application id instead.
    """
    large = applications.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > LARGE_FILER).select(
        F.col("user_id").alias("_large"))
    types = users.select(F.col("id").alias("_uid"), "user_type_id", F.lit(0).alias("_in"))
    large = large.join(types, F.col("_large") == F.col("_uid"), "left").select("_large", F.col("user_type_id").alias("_type"))
    rows = applications.join(F.broadcast(large), F.col("user_id") == F.col("_large"), "left").withColumn(
        "_part", F.when(F.col("_large").isNull(), 0).otherwise(1 + F.pmod("id", F.lit(1000))).cast("int"))
    joined = rows.join(types, (F.col("user_id") == F.col("_uid")) & (F.col("_part") == F.col("_in")), "left")
    return joined.select(*[rows[c] for c in applications.columns], F.coalesce("_type", "user_type_id").alias("user_type_id"))


def rollups_delta(specs: list[RollupSpec], signed_rows: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """State rows of several rollups of one source from one pass over ``signed_rows``.

    Each row fans out to the rollups it belongs to and is summed per
    (rollup, day, member) in the same stage, so the source is scanned once and
    only small partial aggregates are shuffled, however many rollups there are.
    The status filter of an approved-only rollup applies to each image on its
    own, which retracts an approval when a row leaves the status.

    A rollup by the filing user's type looks the types up in ``users``, unless the rows
    have them already.
    """
    if not specs:
        raise ValueError("no rollups given")
    needed = {"status_id", "created_at", SIGN, *AMOUNTS.values(), *[spec.dimension for spec in specs if spec.dimension]}
    by_user = any(spec.via_user for spec in specs)
    if by_user and "user_type_id" not in signed_rows.columns:
        if users is None:
            raise ValueError("rollups by user type need the users table")
        signed_rows = with_user_types(signed_rows, users)
    present = [c for c in signed_rows.columns if c in needed]
    fanned = signed_rows.select(*present).select(
        day_of("created_at").alias("created_date"),
        SIGN,
        *[F.col(a) for a in AMOUNTS.values() if a in present],
        F.explode(F.array(*[_branch(spec) for spec in specs])).alias("_b"),
    ).where(F.col("_b").isNotNull())
    for amount in AMOUNTS.values():
        if amount not in present:
            fanned = fanned.withColumn(amount, F.lit(None).cast(MONEY))
    return fanned.groupBy("_b.rollup", "created_date", "_b.dim_id").agg(*_sum_signed_rows()).withColumn(
        "updated_at", F.lit(None).cast("timestamp_ntz")).select(STATE_COLUMNS)


def touched_state(specs: list[RollupSpec], images: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """State rows without content that carry the last ``changed_at`` of each group that changed rows belong to."""
    if any(spec.via_user for spec in specs):
        images = with_user_types(images, users)
    stamps = images.select(
        day_of("created_at").alias("created_date"), "changed_at",
        F.explode(F.array(*[_branch(spec) for spec in specs])).alias("_b"),
    ).where(F.col("_b").isNotNull()).groupBy("_b.rollup", "created_date", "_b.dim_id").agg(
        F.max("changed_at").alias("updated_at"))
    empty = [F.lit(0).cast(MONEY_SUM if c.startswith("s_") else "bigint").alias(c) for c in STATE_COLUMNS[3:-1]]
    return stamps.select(*STATE_KEYS, *empty, "updated_at")


def rollup_delta(spec: RollupSpec, signed_rows: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """State rows of one rollup from signed source rows."""
    return rollups_delta([spec], signed_rows, users)


def backfill_state(spec: RollupSpec, facts: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """State of ``spec`` over a snapshot of its source table."""
    if spec.via_user:
        facts = with_user_types_of_all(facts, users)
    return rollup_delta(spec, signed(facts, 1), users)


def merge_state(spec: RollupSpec | None, state: DataFrame, delta: DataFrame,
                keep_empty: bool = False) -> DataFrame:
    """Add ``delta`` to ``state`` key by key (an additive upsert).

    New keys are created, existing keys are summed.  Under the net policy a
    group whose row count returns to zero is removed (``keep_empty=False``), unless
    it has a stamp, which tells copies of the rollup to remove it too;
    the original trigger rules keep every key once it exists.  ``spec`` is
    unused: states of several rollups merge the same way.
    """
    merged = (
        state.select(STATE_COLUMNS)
        .unionByName(delta.select(STATE_COLUMNS))
        .groupBy(*STATE_KEYS)
        .agg(*_sum_states())
    )
    if not keep_empty:
        merged = merged.where((F.col("rows") != 0) | F.col("updated_at").isNotNull())
    return merged


def measure_columns(spec: RollupSpec) -> list[Column]:
    cols = []
    if spec.count:
        cols.append(F.col("rows").cast("bigint").alias(spec.count))
    for name, amount in spec.sums:
        key = _amount_key(amount)
        cols.append(F.when(F.col(f"n_{key}") > 0, F.col(f"s_{key}")).cast(MONEY_SUM).alias(name))
    return cols


def spec_state(spec: RollupSpec, state: DataFrame) -> DataFrame:
    """Rows of ``spec`` in a state of several rollups, keyed by its own columns."""
    rows = state.where(F.col("rollup") == F.lit(spec.name))
    if spec.dimension:
        rows = rows.withColumnRenamed("dim_id", spec.dimension)
    return rows


def publish(spec: RollupSpec, state: DataFrame, lookup: DataFrame | None = None) -> DataFrame:
    """Public table of a rollup: calendar columns, id, label and measures."""
    dims = [spec.dimension] if spec.dimension else []
    rows = spec_state(spec, state)
    out = rows.select(*calendar_columns("created_date"), *dims, *measure_columns(spec))
    if spec.dimension:
        if lookup is None:
            raise ValueError(f"{spec.name} needs the {spec.lookup} lookup")
        out = with_label(out, spec.dimension, lookup, spec.label)
    return out.select(spec.public_columns())


def build(spec: RollupSpec, facts: DataFrame, lookup: DataFrame | None = None,
          users: DataFrame | None = None) -> DataFrame:
    """Backfill and publish in one plan: the rollup of ``facts``."""
    return publish(spec, backfill_state(spec, facts, users), lookup)
