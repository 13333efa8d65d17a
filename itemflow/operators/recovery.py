"""Replay of a service log whose deletes may reference ids assigned earlier in the same log.

Such a delete frees a name, so the next claim (candidate insert) on that name gets a new id. This
shifts all later ids and changes which rows later deletes match. A name claimed only once is simply
inserted, so the dependency only involves names with multiple claims. It cannot be expressed as a
join and is solved by fixed-point iteration. Those claims and the deletes are partitioned, in log
order, into slices of bounded size. Slices are replayed in parallel, each from the initial state
computed by the previous iteration. Every iteration finalizes at least one more slice, and all
slices have converged once an iteration changes nothing.
"""

import math
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemflow.frames import materialize, union_by_name
from itemflow.operators import writes
from itemflow.operators.keyed import first_per_key, join_unique, lookup
from itemflow.operators.ordered import as_of_join, number_rows
from itemflow.operators.service_log import NEVER, ServiceLog
from itemflow.operators.writes import WRITE_ORDER, filter_by_kind
from itemflow.session import register_module_by_value

register_module_by_value(__name__)

EVENTS_PER_SLICE = 250_000
MIN_SLICES = 3

# ``uncontested`` counts the single-claim names that precede an event, each of which consumed an id.
_INSERT_COLUMNS = ["slice", *WRITE_ORDER, "item_name", "uncontested"]


class Recovery:
    """Replays a mixed request log in which ``path_id`` may reference any row that exists at request time."""

    def __init__(
        self,
        items: DataFrame,
        requests: DataFrame,
        highest_id: int,
        events_per_slice: int = EVENTS_PER_SLICE,
    ):
        self._log = ServiceLog(items, requests)
        deletes = filter_by_kind(requests, "delete").selectExpr(
            "seq", "path_id AS item_id"
        )
        deletes = deletes.filter(F.col("item_id") > highest_id)
        claims = self._log.open_claims()
        if deletes.isEmpty():
            inserting_claims = first_per_key(claims, ["item_name"], WRITE_ORDER)
        else:
            inserting_claims = _find_inserting_claims(
                materialize(claims), deletes, highest_id, events_per_slice
            )
        inserts, self.highest_id = writes.assign_ids(inserting_claims, highest_id)
        self._births = materialize(inserts)
        first_deletes = (
            _filter_effective_deletes(deletes, self._births)
            .groupBy("item_id")
            .agg(F.min("seq").alias("deleted_at"))
        )
        self._lives = self._births.join(first_deletes, "item_id", "left").fillna(
            {"deleted_at": NEVER}
        )

    def items(self) -> DataFrame:
        """Return the catalog after applying all requests."""
        deleted_ids = self._lives.filter(F.col("deleted_at") < NEVER).select("item_id")
        return self._log.final_items(self._births).join(
            deleted_ids, "item_id", "left_anti"
        )

    def rejected(self) -> DataFrame:
        """Return the rejected requests and bulk entries with their ``reasons``."""
        invalid_df = self._with_last_birth(self._log.faulty())
        row_exists = (F.col("matched.born_at") < F.struct(*WRITE_ORDER)) & (
            F.col("seq") < F.col("matched.deleted_at")
        )
        return self._log.rejected(invalid_df.withColumn("is_born", row_exists))

    def row_changes(self) -> DataFrame:
        """Return a change log of 'inserted', 'updated' and 'deleted' rows, with the values written at each ``seq``."""
        log = self._log
        updates = materialize(log.overwrites(self._births))
        initial_df = log.starting_rows.select("item_id", "item_name", "deleted_at")
        updated_df = union_by_name(
            lookup(updates, initial_df, ["item_name"], WRITE_ORDER, "inner"),
            self._with_last_birth(updates).select(
                *updates.columns, "matched.item_id", "matched.deleted_at"
            ),
        )
        deleted_df = union_by_name(initial_df, self._lives).filter(
            F.col("deleted_at") < NEVER
        )
        changes = union_by_name(
            self._births.withColumn("status", F.lit("inserted")),
            updated_df.filter("seq < deleted_at").withColumn(
                "status", F.lit("updated")
            ),
            deleted_df.selectExpr(
                "deleted_at AS seq", "'deleted' AS status", "item_id"
            ),
        )
        return changes.select("seq", "status", "item_id", "item_name", "stored.*")

    def _with_last_birth(self, requests: DataFrame) -> DataFrame:
        lifetime = F.struct(
            "item_id", "deleted_at", F.struct(*WRITE_ORDER).alias("born_at")
        )
        return as_of_join(requests, self._lives, ["item_name"], "seq", lifetime)


def _filter_effective_deletes(deletes: DataFrame, inserts: DataFrame) -> DataFrame:
    """Keep the deletes that occur after their target id was assigned."""
    insert_seqs = inserts.select("item_id", F.col("seq").alias("born_at"))
    return lookup(deletes, insert_seqs, ["item_id"], ["seq"], "inner").filter(
        "seq > born_at"
    )


def _find_inserting_claims(
    claims: DataFrame, deletes: DataFrame, highest_id: int, events_per_slice: int
) -> DataFrame:
    duplicate_names = (
        claims.groupBy("item_name")
        .count()
        .filter("count > 1")
        .selectExpr("item_name", "true AS contested")
    )
    flagged_claims = lookup(
        claims.drop("stored"), duplicate_names, ["item_name"], WRITE_ORDER
    )
    timeline = materialize(
        union_by_name(flagged_claims, deletes.withColumn("contested", F.lit(True)))
    )
    numbered_df, _ = number_rows(timeline, WRITE_ORDER, "place")
    contested_df, num_events = number_rows(
        materialize(numbered_df.filter("contested")), WRITE_ORDER, "turn"
    )

    num_slices = max(math.ceil(num_events / events_per_slice), MIN_SLICES)
    slice_size = math.ceil(num_events / num_slices) or 1
    events = contested_df.selectExpr(
        f"CAST((turn - 1) DIV {slice_size} AS INT) AS slice",
        *_INSERT_COLUMNS[1:-1],
        "place - turn AS uncontested",
        "item_id",
    )
    inserts = union_by_name(
        timeline.filter("contested IS NULL"),
        _resolve_claims(materialize(events), highest_id, num_slices),
    )
    return claims.join(inserts.select(*WRITE_ORDER), WRITE_ORDER, "left_semi")


def _resolve_claims(events: DataFrame, highest_id: int, num_slices: int) -> DataFrame:
    """Return the claims that insert a row. ``events`` contains claims (with a name) and deletes (with an id)."""
    claims = events.filter("item_name IS NOT NULL").select(*_INSERT_COLUMNS)
    inserts = materialize(first_per_key(claims, ["item_name"], WRITE_ORDER))
    num_converged = 0
    while num_converged < num_slices:
        insert_counts = dict(inserts.groupBy("slice").count().collect())
        last_ids = list(
            accumulate(
                (insert_counts.get(n, 0) for n in range(num_slices)), initial=highest_id
            )
        )
        name_owners = _find_initial_name_owners(events, inserts, highest_id)
        is_pending = F.col("slice") >= num_converged
        inputs = union_by_name(events, name_owners).filter(is_pending)
        next_inserts = materialize(
            inserts.filter(~is_pending).unionByName(_replay_slices(inputs, last_ids))
        )

        diff_df = (
            inserts.unionByName(next_inserts)
            .groupBy(*_INSERT_COLUMNS)
            .count()
            .filter("count = 1")
        )
        first_changed = diff_df.agg(F.min("slice")).first()[0]
        inserts = next_inserts
        num_converged = num_slices if first_changed is None else first_changed + 1
    return inserts


def _find_initial_name_owners(
    events: DataFrame, inserts: DataFrame, highest_id: int
) -> DataFrame:
    """For each name claimed in a slice, return the ``item_id`` that owns it at the start of that slice."""
    numbered_df, _ = number_rows(
        inserts, WRITE_ORDER, "item_id", highest_id, F.col("slice")
    )
    numbered_df = numbered_df.withColumn(
        "item_id", F.col("item_id") + F.col("uncontested")
    )
    deletes = events.filter("item_name IS NULL").select("item_id", "seq", "slice")
    first_deletes = (
        _filter_effective_deletes(deletes, numbered_df)
        .groupBy("item_id")
        .agg(F.min("slice").alias("deleted_in"))
    )
    lifetimes = join_unique(numbered_df, first_deletes, ["item_id"], "left").select(
        "item_name", "slice", F.struct("item_id", "deleted_in").alias("life")
    )
    claimed_names = events.filter("item_name IS NOT NULL").select("item_name", "slice")
    name_window = Window.partitionBy("item_name").orderBy("slice")
    return (
        union_by_name(claimed_names, lifetimes)
        .groupBy("item_name", "slice")
        .agg(F.max("life").alias("life"))
        .withColumn(
            "life",
            F.max("life").over(name_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .filter(
            "life IS NOT NULL AND (life.deleted_in IS NULL OR life.deleted_in >= slice)"
        )
        .select("slice", "item_name", "life.item_id")
    )


def _replay_slices(events: DataFrame, last_ids: list[int]) -> DataFrame:
    """Return each slice's inserts, given its id offset and initial name owners (rows with a null ``seq``)."""

    def replay_slice(key: tuple, table: pa.Table) -> pa.Table:
        is_event = table["seq"].is_valid()
        name_owners = table.filter(pc.invert(is_event)).to_pydict()
        name_by_id = dict(
            zip(name_owners["item_id"], name_owners["item_name"], strict=True)
        )
        sorted_events = table.filter(is_event).sort_by(
            [(name, "ascending") for name in WRITE_ORDER]
        )
        insert_flags = _iter_insert_flags(
            sorted_events, name_by_id, last_ids[key[0].as_py()]
        )
        return sorted_events.select(_INSERT_COLUMNS).filter(
            pa.array(insert_flags, pa.bool_())
        )

    return events.groupBy("slice").applyInArrow(
        replay_slice, events.select(*_INSERT_COLUMNS).schema
    )


def _iter_insert_flags(
    events: pa.Table, name_by_id: dict[int, str], last_id: int
) -> Iterator[bool]:
    """Yield whether each event inserts a row, starting from the existing rows in ``name_by_id``."""
    active_names = set(name_by_id.values())
    columns = (
        events[name].to_pylist() for name in ("item_name", "item_id", "uncontested")
    )
    for name, deleted_id, uncontested_count in zip(*columns, strict=True):
        is_insert = name is not None and name not in active_names
        if is_insert:
            last_id += 1
            name_by_id[last_id + uncontested_count] = name
            active_names.add(name)
        elif deleted_id in name_by_id:
            active_names.remove(name_by_id.pop(deleted_id))
        yield is_insert
