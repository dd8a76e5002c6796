"""Property: net maintenance over any batch split equals a rebuild.

Histories are generated over the six-application data set: edits of status,
sector and waiver, deletes, inserts of new ids, re-deliveries and changes that
arrive after a higher seq of the same id.  All values are made up.
"""

from __future__ import annotations

import os
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import same_rows
from golden import APPLICATIONS, app_row, ts, write_folder
from dutyroll.operators import changes as ch
from dutyroll.operators.rollups import APPLICATION_ROLLUPS, build
from dutyroll.plans.maintain import RollupMaintainer
from dutyroll.plans.store import TableStore
from dutyroll.sources.schemas import APPLICATION_CHANGE_SCHEMA, APPLICATION_COLUMNS
from dutyroll.sources.tables import SourceTables

STATUSES = [1, 3, 5, None]
SECTORS = [1, 2, 3, 9, None]


@st.composite
def histories(draw):
    rows = {a[0]: app_row(a) for a in APPLICATIONS}
    changes = []
    seq = 100
    for _ in range(draw(st.integers(3, 12))):
        seq += 1
        kind = draw(st.sampled_from(["edit", "edit", "delete", "insert"]))
        live = sorted(rows)
        if kind == "insert" or not live:
            new_id = max(list(rows) + [a[0] for a in APPLICATIONS] + [10]) + 1
            after = (new_id, 1, 1, draw(st.sampled_from(SECTORS)), draw(st.sampled_from(STATUSES)),
                     None, None, ts("2022-10-0%d 08:00:00" % draw(st.integers(1, 9))), None)
            rows[new_id] = after
            changes.append((seq, "I", ts("2024-07-02 00:00:00"), None, after))
            continue
        target = draw(st.sampled_from(live))
        before = rows[target]
        if kind == "delete":
            del rows[target]
            changes.append((seq, "D", ts("2024-07-02 00:00:00"), before, None))
            continue
        after = list(before)
        after[3] = draw(st.sampled_from(SECTORS))
        after[4] = draw(st.sampled_from(STATUSES))
        if draw(st.booleans()):
            after[6] = None
        rows[target] = tuple(after)
        changes.append((seq, "U", ts("2024-07-02 00:00:00"), before, tuple(after)))
    # Re-deliver some changes and shuffle the delivery order.
    repeats = draw(st.lists(st.sampled_from(changes), max_size=3))
    delivered = draw(st.permutations(changes + repeats))
    cuts = sorted(draw(st.lists(st.integers(0, len(delivered)), max_size=3)))
    batches, start = [], 0
    for cut in cuts + [len(delivered)]:
        batches.append(delivered[start:cut])
        start = cut
    return changes, [b for b in batches if b]


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(history=histories())
def test_net_maintenance_equals_rebuild(spark, scratch, history):
    changes, batches = history
    source = write_folder(spark, scratch)
    tables = SourceTables(spark, source)
    root = os.path.join(scratch, f"store-{uuid.uuid4().hex[:8]}")
    maintainer = RollupMaintainer(TableStore(spark, root), tables, APPLICATION_ROLLUPS)
    maintainer.backfill()
    for version, batch in enumerate(batches, start=1):
        maintainer.apply_batch(version, spark.createDataFrame(batch, APPLICATION_CHANGE_SCHEMA), None)
    feed = spark.createDataFrame(changes, APPLICATION_CHANGE_SCHEMA)
    current = ch.current_rows(tables.applications, feed, APPLICATION_COLUMNS)
    got_current = [tuple(r) for r in maintainer.current("applications").collect()]
    assert same_rows(got_current, [tuple(r) for r in current.collect()])[0]
    for spec in APPLICATION_ROLLUPS:
        lookup = tables.lookup(spec.lookup)
        expected = build(spec, current, lookup, tables.users)
        ok, msg = same_rows([tuple(r) for r in maintainer.rollup(spec.name).collect()],
                            [tuple(r) for r in expected.collect()])
        assert ok, f"{spec.name}: {msg}"
