"""Incremental maintenance of the facts and the six rollups.

State lives in a :class:`~dutyroll.plans.store.TableStore`:

* ``applications_state`` / ``users_state``: current facts, merge-on-read.
  Version 0 is the source snapshot; each later version is a small overlay of
  the rows its batch wrote, with the seq that wrote them and tombstones for
  deleted ids.  The facts at a version are the base plus its overlays, the
  highest seq winning per id.  A batch therefore writes only what it changed,
  never the whole facts.  Every ``compact_every`` overlays are folded into one,
  and every ``compact_every`` of those again, so a row is rewritten a few times
  at most and a batch meets few layers.
* ``rollup_state``: the state of all kept rollups in one table, partitioned
  by rollup, so a batch updates every rollup with one aggregation and one
  write, and a reader of one rollup prunes to its partition.  Its rows keep the
  time of the last change that touched them, also when a group is empty again.
* ``feed_files``: the files that the batches so far were made of.

A batch finds the rows that it replaces by their ids.  Batch jobs commit the
snapshot by reference, without a copy, and scan it for them.  With ``by_id``, for
streams of many small batches, the snapshot is copied once into folders by range
of ids, and a batch reads only the folders that its ids lie in.

Version ``n`` applies one batch of changes to version ``n - 1`` of every
table.  Each version is computed only from committed earlier versions, so a
batch can be re-run after a failure: tables it already committed are
skipped, the others are recomputed from the same inputs.  The streaming
runner calls :meth:`RollupMaintainer.apply_batch` with the micro-batch id, so
a replayed micro-batch is a no-op.

Per batch, the only join against the large facts state is the one that builds
the batch's transition table; it is written to the store, which cuts the
lineage, and the rollup delta and the next facts state are derived from it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyroll.operators import changes as ch
from dutyroll.operators.rollups import (
    ROLLUPS,
    RollupSpec,
    merge_state,
    publish,
    rollups_delta,
    signed,
    touched_state,
    with_user_types_of_all,
)
from dutyroll.plans.ledger import FeedLedger
from dutyroll.plans.store import TableStore
from dutyroll.sources.files import files_digest
from dutyroll.sources.readers import conform, table_path
from dutyroll.sources.schemas import APPLICATION_COLUMNS, APPLICATION_SCHEMA, USER_COLUMNS, USER_SCHEMA
from dutyroll.sources.tables import SourceTables

ROLLUP_STATE = "rollup_state"
# Largest number of changed ids per batch that is broadcast (8 bytes each).
BROADCAST_MAX_IDS = 1_000_000
# Rows of the facts in one folder, when they are stored by id.
FOLDER_ROWS = 1_000_000
# A batch that touches more folders than this reads all of them.
MAX_FOLDERS = 10_000
ID_RANGE = "id_range"
FACTS = {
    "applications": ("applications_state", "application_transitions",
                     "application_changes_quarantine", APPLICATION_COLUMNS, APPLICATION_SCHEMA),
    "users": ("users_state", "user_transitions", "user_changes_quarantine", USER_COLUMNS, USER_SCHEMA),
}


class SnapshotChanged(RuntimeError):
    """A store's versions build on a snapshot whose files were replaced since."""


def source_delta(specs: list[RollupSpec], old_rows: DataFrame, new_rows: DataFrame,
                 users: DataFrame | None) -> DataFrame:
    """Net delta of several rollups of one source: retract old rows, add new rows."""
    rows = signed(old_rows, -1).unionByName(signed(new_rows, 1))
    return rollups_delta(specs, rows, users)


class RollupMaintainer:
    """Keeps current facts and rollup states in a store under the net policy.

    The user-type rollup takes types from the users table as given (the
    snapshot); registrations follow the user change feed.
    """

    def __init__(self, store: TableStore, tables: SourceTables,
                 specs: list[RollupSpec] | None = None,
                 sources: tuple[str, ...] | None = None,
                 compact_every: int = 20, by_id: bool = False):
        self.compact_every = compact_every
        self.by_id = by_id
        self.store = store
        self.tables = tables
        self.spark: SparkSession = store.spark
        self.specs = list(specs) if specs is not None else list(ROLLUPS.values())
        self.sources = set(sources or ()) | {s.source for s in self.specs}
        self.user_types = tables.users

    def specs_of(self, source: str) -> list[RollupSpec]:
        return [s for s in self.specs if s.source == source]

    def _layers(self, source: str, version: int, after: int = -1) -> list[DataFrame]:
        """Layers of the facts of ``source`` at ``version``, newest first; the last one is the base.

        Only layers that begin after version ``after`` are given.
        """
        table, _, _, _, schema = FACTS[source]
        layers = []
        while version >= 0:
            meta = self.store.metadata(table, version)
            if meta["from"] <= after:
                break
            df = self.store.read(table, version)
            if ch.APPLIED_SEQ not in df.columns:
                df = ch.snapshot_state(conform(df, schema, source))
            layers.append(df)
            version = meta["from"] - 1
        return layers

    def _id_range(self, source: str) -> Column | None:
        """Folder of a row of ``source``, None if the facts are not stored by id."""
        width = self.store.metadata(FACTS[source][0], 0).get("id_width")
        return F.floor(F.col("id") / width).cast("bigint") if width else None

    def facts_state(self, source: str, version: int) -> DataFrame:
        """Facts state of ``source`` at ``version``: one row per id, tombstones kept.

        An overlay row always has a higher seq than the base row of its id
        (a change is applied only if newer than the stored row), so only the
        small overlays are resolved per id; the base is kept where no overlay
        touches it, with an anti join instead of a shuffle of the whole base.
        """
        layers = [layer.drop(ID_RANGE) for layer in self._layers(source, version)]
        base, overlays = layers[-1], layers[:-1]
        if not overlays:
            return base
        changed = overlays[0]
        for layer in overlays[1:]:
            changed = changed.unionByName(layer)
        resolved = ch.resolve(changed, FACTS[source][3])
        return base.join(resolved.select("id"), "id", "left_anti").unionByName(resolved)

    def _write_by_id(self, source: str, digest: str) -> None:
        """Copy the snapshot of ``source`` into folders that each hold a range of ids."""
        facts = conform(self.tables.read(source), FACTS[source][4], source)
        span = facts.agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count(F.lit(1)).alias("rows")).first()
        width = max(1, ((span["high"] or 0) - (span["low"] or 0) + 1) * FOLDER_ROWS // max(1, span["rows"]))
        rows = ch.snapshot_state(facts).withColumn(ID_RANGE, F.floor(F.col("id") / width).cast("bigint"))
        self.store.write(FACTS[source][0], rows.repartitionByRange(ID_RANGE, "id"), 0,
                         {"position": "snapshot", "files": digest, "from": 0, "id_width": width}, partition_by=[ID_RANGE])

    def backfill(self) -> None:
        """Version 0: the snapshots and the rollups over them, in one pass per source.

        Later versions retract rows of the snapshot, so a store refuses to go on
        when the files it refers to have been replaced.
        """
        for source in sorted(self.sources):
            table, path = FACTS[source][0], table_path(self.tables.source_dir, source)
            digest = files_digest(self.spark, [path])
            if not self.store.is_committed(table, 0):
                if self.by_id:
                    self._write_by_id(source, digest)
                else:
                    self.store.link(table, 0, path, {"position": "snapshot", "files": digest, "from": 0})
            elif self.store.metadata(table, 0).get("files") != digest:
                raise SnapshotChanged(f"{path} has changed since {self.store.root} was built; start a new store")
        if self.specs and not self.store.is_committed(ROLLUP_STATE, 0):
            self.store.write(ROLLUP_STATE, self.snapshot_state(), 0, {"position": "snapshot"}, partition_by=["rollup"])

    def snapshot_state(self) -> DataFrame:
        """State of all kept rollups over the snapshots."""
        state = None
        for source in ("applications", "users"):
            specs, rows = self.specs_of(source), self.tables.read(source)
            if not specs:
                continue
            if any(spec.via_user for spec in specs):
                rows = with_user_types_of_all(rows, self.user_types)
            part = rollups_delta(specs, signed(rows, 1))
            state = part if state is None else state.unionByName(part)
        return state

    def rows_near(self, source: str, version: int, latest: DataFrame) -> DataFrame:
        """State rows (all layers) at ``version`` from the folders that hold the ids of ``latest``."""
        layers, folder = self._layers(source, version), self._id_range(source)
        if folder is not None:
            near = [row[0] for row in latest.select(folder).distinct().limit(MAX_FOLDERS + 1).collect()]
            if len(near) <= MAX_FOLDERS:
                layers = [layer.where(F.col(ID_RANGE).isin(near)) if ID_RANGE in layer.columns else layer for layer in layers]
        out = layers[0].drop(ID_RANGE)
        for layer in layers[1:]:
            out = out.unionByName(layer.drop(ID_RANGE))
        return out

    def touched_rows(self, source: str, version: int, latest: DataFrame) -> DataFrame:
        """State rows (all layers) at ``version`` of the ids a batch changes.

        A batch of at most BROADCAST_MAX_IDS ids is broadcast, so the facts are
        only scanned; a larger one is left to a shuffle join.  The size is
        counted here because the planner cannot know it in advance, and
        adaptive execution would switch to a broadcast only after the facts
        had been shuffled.
        """
        rows, ids = self.rows_near(source, version, latest), latest.select("id")
        if ids.count() <= BROADCAST_MAX_IDS:
            ids = F.broadcast(ids)
        return rows.join(ids, "id", "left_semi")

    def _transitions(self, version: int, source: str, feed: DataFrame) -> DataFrame:
        table, transitions, quarantine, columns, _ = FACTS[source]
        if not self.store.is_committed(quarantine, version):
            self.store.write(quarantine, ch.quarantine(feed), version)
        if not self.store.is_committed(transitions, version):
            latest = ch.latest_changes(feed).persist()
            try:
                prior = ch.resolve(self.touched_rows(source, version - 1, latest), columns)
                self.store.write(transitions, ch.transition_rows(prior, latest, columns), version)
            finally:
                latest.unpersist()
        return self.store.read(transitions, version)

    def _write_overlay(self, source: str, version: int, written: DataFrame) -> None:
        """Write the rows of a batch; at every ``compact_every`` versions, together with the overlays before it."""
        table, _, _, columns, _ = FACTS[source]
        span = 1
        while self.compact_every > 1 and version % (span * self.compact_every) == 0:
            span *= self.compact_every
        begin = version - span + 1
        folded = self._layers(source, version - 1, after=max(0, begin - 1)) if span > 1 else []
        if not folded:
            self.store.write(table, written, version, {"from": version})
            return
        rows = reduce(DataFrame.unionByName, [layer.drop(ID_RANGE) for layer in folded], written)
        rows, folder = ch.resolve(rows, columns), self._id_range(source)
        if folder is not None:
            rows = rows.withColumn(ID_RANGE, folder).repartitionByRange(ID_RANGE, "id")
        self.store.write(table, rows, version, {"from": begin}, partition_by=None if folder is None else [ID_RANGE])

    def apply_batch(self, version: int, application_feed: DataFrame | None,
                    user_feed: DataFrame | None) -> None:
        """Apply one batch of both feeds as ``version`` (version >= 1)."""
        if version < 1:
            raise ValueError("version 0 is the backfill")
        feeds = {"applications": application_feed, "users": user_feed}
        deltas = []
        position = dict(self.store.metadata(ROLLUP_STATE, version - 1).get("feed_seq") or {}) \
            if self.specs else {}
        for source in sorted(self.sources):
            table, _, _, columns, _ = FACTS[source]
            feed = feeds[source]
            if feed is None:
                self.store.carry(table, version)
                continue
            transitions = self._transitions(version, source, feed)
            specs = self.specs_of(source)
            if specs and not self.store.is_committed(ROLLUP_STATE, version):
                applied = transitions.agg(F.max("seq")).first()[0]
                if applied is not None:
                    position[source] = max(applied, position.get(source) or applied)
            if specs:
                old_rows, new_rows = ch.old_and_new(transitions)
                # The transition table is small and already written, so the
                # rollups can read it twice without staging.
                deltas.append(source_delta(specs, old_rows, new_rows, self.user_types))
                deltas.append(touched_state(specs, ch.stamped_images(feed), self.user_types))
            if not self.store.is_committed(table, version):
                self._write_overlay(source, version, ch.written_rows(transitions, columns))
        if self.specs and not self.store.is_committed(ROLLUP_STATE, version):
            if not deltas:
                self.store.carry(ROLLUP_STATE, version)
                return
            delta = reduce(DataFrame.unionByName, deltas)
            merged = merge_state(None, self.store.read(ROLLUP_STATE, version - 1), delta)
            self.store.write(ROLLUP_STATE, merged, version, {"feed_seq": position},
                             partition_by=["rollup"])

    def apply_feeds(self) -> int:
        """Apply the feed files that no earlier version was made of; returns the last version.

        If a run stops midway, the next one finishes its version from the same files and
        then goes on.  A late file is a new file, whatever changes it holds: per id, the
        highest seq decides, also across versions.
        """
        self.backfill()
        ledger = FeedLedger(self.store, self.tables.source_dir, self.sources)

        def apply(version: int) -> int:
            feeds = [ledger.read(source, version) if source in self.sources else None for source in ("applications", "users")]
            self.apply_batch(version, *feeds)
            return version

        version = self.latest_version()
        if ledger.is_planned(version + 1):
            version = apply(version + 1)
        return apply(version + 1) if ledger.plan(version + 1) else version

    def feed_position(self, version: int | None = None) -> dict:
        """Highest seq applied per feed by the rollup state at ``version``."""
        return dict(self.store.metadata(ROLLUP_STATE, version).get("feed_seq") or {})

    def latest_version(self) -> int:
        """Highest version committed for every kept table (-1 before the backfill)."""
        names = [FACTS[s][0] for s in self.sources] + ([ROLLUP_STATE] if self.specs else [])
        versions = [self.store.latest_version(t) for t in names]
        return -1 if any(v is None for v in versions) else min(versions)

    def state(self, version: int | None = None) -> DataFrame:
        """State rows at ``version``, without groups that are kept only for their stamp."""
        return self.store.read(ROLLUP_STATE, version).where("rows != 0")

    def row_counts(self, version: int | None = None) -> DataFrame:
        """Rows of each kept rollup at ``version``, 0 for an empty one.

        A published rollup has exactly one row per state row, so the counts
        come from one aggregation of the state, without publishing.
        """
        names = self.spark.createDataFrame([(s.name,) for s in self.specs], "rollup string")
        counts = self.state(version).groupBy("rollup").agg(F.count(F.lit(1)).alias("n"))
        return names.join(counts, "rollup", "left").select(
            "rollup", F.coalesce("n", F.lit(0)).cast("bigint").alias("rows")
        )

    def rollup(self, name: str, version: int | None = None) -> DataFrame:
        """Public table of rollup ``name`` at ``version`` (latest by default)."""
        spec = ROLLUPS[name]
        lookup = self.tables.lookup(spec.lookup) if spec.lookup else None
        return publish(spec, self.state(version), lookup)

    def current(self, source: str = "applications", version: int | None = None) -> DataFrame:
        """Current facts (``applications`` or ``users``) at ``version``."""
        version = self.store.latest_version(FACTS[source][0]) if version is None else version
        return ch.live_rows(self.facts_state(source, version), FACTS[source][3])
