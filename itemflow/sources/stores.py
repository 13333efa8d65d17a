"""The two item stores: the catalog, which assigns ids, and the serving table."""

from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemflow.operators.records import conform_to_schema
from itemflow.operators.validation import first_violation
from itemflow.schemas import (
    ITEM_SCHEMA,
    ITEM_FIELDS,
    LINE_POSITION_SCHEMA,
    MESSAGE_ORDER_COLUMNS,
    MESSAGE_POSITION_SCHEMA,
    record,
)
from itemflow.sources.keyed_table import DELETED_COLUMN
from itemflow.sources.namespace import NamedTable, Namespace
from itemflow.sources.tables import BatchId


class Catalog(NamedTable):
    """All items keyed by id, stored with the highest id ever assigned.

    Rows with a missing id, name or price, or with overlong text, are quarantined in ``refused``.

    Reads return ``initial`` until the first write, so a job that replaces the whole catalog can
    start from existing data without copying it first.
    """

    def __init__(
        self,
        namespace: Namespace,
        name: str = "items",
        initial: DataFrame | None = None,
    ):
        super().__init__(namespace, name, ITEM_SCHEMA, ["item_id"])
        self._initial = initial

    def items(self) -> DataFrame:
        """Return the current items."""
        return self.read()

    def highest_id(self) -> int:
        """Return the highest id ever assigned, including deleted items, or 0 if there is none."""
        stored_id = self.properties().get("highest_id")
        return highest_id(self.items()) if stored_id is None else stored_id

    def _base_rows(self) -> DataFrame:
        if self._initial is None or self.is_written():
            return super()._base_rows()
        return conform_to_schema(self._initial, self.schema)

    def _fault(self) -> Column:
        return F.when(F.col(DELETED_COLUMN), super()._fault()).otherwise(
            first_violation()
        )

    def _write(
        self,
        df: DataFrame,
        batch_id: BatchId | None,
        properties: dict,
        replace: bool,
        valid: bool = False,
    ) -> Self:
        if self._initial is not None and not replace:
            self.restore(self._initial)
        if "highest_id" not in properties:
            previous_max = (
                [self.highest_id()]
                if self.is_written() or self._initial is not None
                else []
            )
            valid_df = (
                df
                if valid
                else conform_to_schema(df, self.schema).filter(self._fault().isNull())
            )
            properties = {
                **properties,
                "highest_id": max([highest_id(valid_df), *previous_max]),
            }
        return super()._write(df, batch_id, properties, replace, valid)


class ServingTable(NamedTable):
    """The served version of each item, with the position of its source message or file line.

    Versions from the topic are ordered by topic position, so batches may arrive out of order or be
    replayed. A write without a position inherits the stored row's position and takes precedence as
    the later write.
    """

    def __init__(self, namespace: Namespace, name: str = "items"):
        schema = record(ITEM_SCHEMA, MESSAGE_POSITION_SCHEMA, LINE_POSITION_SCHEMA)
        super().__init__(
            namespace,
            name,
            schema,
            ["item_id"],
            MESSAGE_ORDER_COLUMNS,
            shown=ITEM_FIELDS,
        )

    def items(self) -> DataFrame:
        """Return the current items."""
        return self.read().select(*ITEM_FIELDS)


def highest_id(items: DataFrame) -> int:
    """Return the highest id in ``items``, or 0 if there is none."""
    return items.agg(F.coalesce(F.max("item_id"), F.lit(0))).first()[0]
