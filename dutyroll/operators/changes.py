"""Change feeds: validation, de-duplication, merge and signed rows.

A change row is ``(seq, op, changed_at, before, after)``.  It is valid when
``op`` is exactly ``I``, ``U`` or ``D``; an ``I`` needs ``after`` with an id,
a ``D`` needs ``before`` with an id, a ``U`` needs both with equal ids.  A
``seq`` delivered twice is one change (re-deliveries are exact copies).

Per id, the valid change of highest ``seq`` decides the current row: ``D``
removes it, ``I``/``U`` make ``after`` the row.  Ordering is by ``seq`` only,
never by file order or ``changed_at``.

The facts *state* used by incremental jobs is the current table plus two
bookkeeping columns: ``_seq``, the seq of the change that wrote the row (NULL
for snapshot rows), and ``_deleted``, a tombstone kept for deleted ids.  A
change applies only if its seq is higher than the stored one, so replays and
stale deliveries are no-ops and the result does not depend on batching.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALID_OPS = ("I", "U", "D")
APPLIED_SEQ = "_seq"
DELETED = "_deleted"


def invalid_reason() -> Column:
    """First validation rule a change row breaks, NULL for a valid row."""
    op, before, after = F.col("op"), F.col("before"), F.col("after")
    needs_after = op.isin("I", "U")
    needs_before = op.isin("U", "D")
    return (
        F.when(op.isNull() | ~op.isin(*VALID_OPS), F.lit("bad_op"))
        .when((needs_after & after.isNull()) | (needs_before & before.isNull()), F.lit("missing_image"))
        .when(
            (needs_after & after["id"].isNull()) | (needs_before & before["id"].isNull()),
            F.lit("missing_id"),
        )
        .when((op == "U") & (before["id"] != after["id"]), F.lit("id_mismatch"))
    )


def quarantine(feed: DataFrame) -> DataFrame:
    """Invalid change rows, one per seq, with the reason they fail."""
    return (
        feed.withColumn("reason", invalid_reason())
        .where(F.col("reason").isNotNull())
        .select("seq", "op", "changed_at", "reason")
        .dropDuplicates(["seq"])
    )


def valid_rows(feed: DataFrame) -> DataFrame:
    """Valid change rows with their row id ``id``; re-deliveries not yet removed."""
    return feed.where(invalid_reason().isNull()).withColumn(
        "id", F.coalesce(F.col("after.id"), F.col("before.id"))
    )


def valid_changes(feed: DataFrame) -> DataFrame:
    """Valid changes, each seq once, with the row id in ``id``."""
    return valid_rows(feed).dropDuplicates(["seq"])


def stamped_images(feed: DataFrame) -> DataFrame:
    """All rows that valid changes took away or wrote, each with the time of its change."""
    before, after = F.when(F.col("op") != "I", F.col("before")), F.when(F.col("op") != "D", F.col("after"))
    return valid_rows(feed).select("changed_at", F.explode(F.array(before, after)).alias("image")).where(
        F.col("image").isNotNull()).select("changed_at", "image.*")


def latest_changes(feed: DataFrame, before: Column | None = None) -> DataFrame:
    """Per id, the valid change of highest seq: ``id, seq, op, after``.

    Re-deliveries need no separate de-duplication here: copies of one seq are
    identical, so taking the maximum over them gives the same row.  ``before``
    optionally restricts the changes considered (e.g. ``changed_at < t``).
    """
    rows = valid_rows(feed)
    if before is not None:
        rows = rows.where(before)
    return rows.groupBy("id").agg(
        F.max_by(F.struct("seq", "op", "after"), F.col("seq")).alias("_c")
    ).select("id", "_c.seq", "_c.op", "_c.after")


def snapshot_state(snapshot: DataFrame) -> DataFrame:
    """Facts state of a snapshot: every row live, written by no change."""
    return snapshot.withColumn(APPLIED_SEQ, F.lit(None).cast("bigint")).withColumn(
        DELETED, F.lit(False)
    )


def live_rows(state: DataFrame, columns: list[str]) -> DataFrame:
    """Current table of a facts state (tombstones removed)."""
    return state.where(~F.col(DELETED)).select(columns)


def transition_rows(state: DataFrame, latest: DataFrame, columns: list[str]) -> DataFrame:
    """Changes of a batch that take effect on a facts state, with both rows.

    One row per id whose latest change in the batch is newer than the change
    that wrote its stored row: ``id, seq, op, old`` (the live row it replaces,
    NULL for a new id or a tombstone) and ``new`` (the row it writes, NULL for
    a delete).  A rollup under the net policy changes by exactly
    ``rollup(new) - rollup(old)``; stale and replayed changes drop out here.
    """
    prior = state.select(
        "id",
        F.col(APPLIED_SEQ).alias("_prior_seq"),
        F.col(DELETED).alias("_prior_deleted"),
        F.struct(*columns).alias("_prior"),
    )
    joined = latest.join(prior, "id", "left")
    row_type = joined.schema["_prior"].dataType
    return joined.where(
        F.col("_prior_seq").isNull() | (F.col("seq") > F.col("_prior_seq"))
    ).select(
        "id",
        "seq",
        "op",
        F.when(F.col("_prior_deleted") == F.lit(False), F.col("_prior")).cast(row_type).alias("old"),
        F.when(F.col("op") != "D", F.struct(*[F.col(f"after.{c}") for c in columns]))
        .cast(row_type)
        .alias("new"),
    )


def old_and_new(transitions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replaced rows and written rows of a transition table."""
    old_rows = transitions.where(F.col("old").isNotNull()).select("old.*")
    new_rows = transitions.where(F.col("new").isNotNull()).select("new.*")
    return old_rows, new_rows


def written_rows(transitions: DataFrame, columns: list[str]) -> DataFrame:
    """State rows a transition table writes: new rows, or tombstones for deletes."""
    return transitions.select(
        *[(F.col("id") if c == "id" else F.col(f"new.{c}")).alias(c) for c in columns],
        F.col("seq").alias(APPLIED_SEQ),
        F.col("new").isNull().alias(DELETED),
    )


def resolve(state_rows: DataFrame, columns: list[str]) -> DataFrame:
    """One state row per id from rows of several layers: the one of highest seq.

    Snapshot rows (NULL seq) lose to any change.  The shuffle is by id, which
    is unique in the snapshot and spread evenly.
    """
    rank = F.coalesce(F.col(APPLIED_SEQ), F.lit(-1).cast("bigint"))
    packed = F.struct(*[F.col(c) for c in columns if c != "id"], APPLIED_SEQ, DELETED)
    return state_rows.groupBy("id").agg(F.max_by(packed, rank).alias("_r")).select(
        "id", *[F.col(f"_r.{c}").alias(c) for c in columns if c != "id"],
        F.col(f"_r.{APPLIED_SEQ}").alias(APPLIED_SEQ), F.col(f"_r.{DELETED}").alias(DELETED),
    ).select(*columns, APPLIED_SEQ, DELETED)


def current_rows(snapshot: DataFrame, feed: DataFrame, columns: list[str],
                 before: Column | None = None) -> DataFrame:
    """The snapshot after applying, per id, its valid change of highest seq."""
    latest = latest_changes(feed, before)
    kept = snapshot.select(columns).join(latest.select("id"), "id", "left_anti")
    written = latest.where(F.col("op") != "D").select(
        *[F.col(f"after.{c}").alias(c) for c in columns]
    )
    return kept.unionByName(written)


def changed_snapshot_rows(snapshot: DataFrame, feed: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """``(old_rows, new_rows)`` of the ids the feed changes, relative to a snapshot."""
    latest = latest_changes(feed)
    old_rows = snapshot.select(columns).join(latest.select("id"), "id", "left_semi")
    new_rows = latest.where(F.col("op") != "D").select(
        *[F.col(f"after.{c}").alias(c) for c in columns]
    )
    return old_rows, new_rows


def inserted_rows(feed: DataFrame, columns: list[str]) -> DataFrame:
    """``after`` images of valid inserts, each seq once."""
    return valid_changes(feed).where(F.col("op") == "I").select(
        *[F.col(f"after.{c}").alias(c) for c in columns]
    )
