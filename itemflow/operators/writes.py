"""Shared transforms for applying changes to the catalog.

A *write* is a valid request body reduced to ``seq``, ``entry_no``, the target ``item_name`` and the
``stored`` values. A *claim* is a candidate insert: a write that inserts a row if its name is not in
use. A claim that succeeds becomes an *insert*, which also has the new ``item_id``.

Two rules make set-based processing of a log equivalent to sequential replay: the first claim on an
unused name inserts it, and the last write to a name determines the values of its rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemflow.frames import materialize
from itemflow.functions.amounts import total
from itemflow.operators.keyed import last_per_key, lookup
from itemflow.operators.ordered import number_rows
from itemflow.operators.validation import lacks_required_fields, write_errors
from itemflow.schemas import BODY_SCHEMA

# The order in which writes take effect. ``entry_no`` is the 1-based position in a bulk request, otherwise 0.
WRITE_ORDER = ["seq", "entry_no"]
STORED_FIELDS = ("description", "price", "tax", "tax_with_price")


def filter_by_kind(requests: DataFrame, *kinds: str) -> DataFrame:
    """Return the requests whose ``kind`` is in ``kinds``."""
    return requests.filter(F.col("kind").isin(*kinds))


def check_upserts(requests: DataFrame) -> DataFrame:
    """Validate upserts, adding rejection ``reasons``. New rows use ``path_name`` as their name."""
    reasons = write_errors("path_name").alias("reasons")
    return requests.select(
        "seq", F.lit(0).alias("entry_no"), "path_name", *BODY_SCHEMA.names, reasons
    )


def check_bodies(requests: DataFrame, is_insert: bool) -> DataFrame:
    """Validate inserts or updates, adding rejection ``reasons``."""
    reasons = write_errors("item_name" if is_insert else None).alias("reasons")
    return requests.select(
        "seq", F.lit(0).alias("entry_no"), *BODY_SCHEMA.names, reasons
    )


def check_bulk_entries(requests: DataFrame) -> DataFrame:
    """Explode and validate bulk entries, adding per-entry ``reasons`` and a request-level ``refused`` flag."""
    entries = (
        requests.select("seq", "entries", is_bulk_request_rejected().alias("refused"))
        .select("seq", "refused", F.posexplode("entries").alias("place", "entry"))
        .select("seq", (F.col("place") + 1).alias("entry_no"), "entry.*", "refused")
    )
    reasons = F.when(F.col("refused"), "list_refused").otherwise(
        write_errors("item_name")
    )
    return entries.withColumn("reasons", reasons)


def is_bulk_request_rejected() -> Column:
    """Check whether any entry lacks a required field, which makes the service reject the whole request."""
    return F.exists("entries", lambda entry: lacks_required_fields(entry))


def stored_values() -> Column:
    """Build the struct of stored values. The total is computed as a double, then all amounts are cast to float."""
    return F.struct(
        "description",
        F.col("price").cast("float").alias("price"),
        F.col("tax").cast("float").alias("tax"),
        total().cast("float").alias("tax_with_price"),
    )


def build_valid_writes(
    validated_df: DataFrame, target_name_column: str = "item_name"
) -> DataFrame:
    """Convert bodies that passed validation into writes to the name in ``target_name_column``."""
    return validated_df.filter("reasons = ''").select(
        *WRITE_ORDER,
        F.col(target_name_column).alias("item_name"),
        stored_values().alias("stored"),
    )


def build_upsert_updates(validated_df: DataFrame, inserts: DataFrame) -> DataFrame:
    """Build updates for upserts whose path name already exists. They target the name in the body."""
    return build_valid_writes(validated_df).join(
        inserts.select("seq"), "seq", "left_anti"
    )


def assign_ids(inserting_claims: DataFrame, highest_id: int) -> tuple[DataFrame, int]:
    """Assign sequential ids in write order, returning the inserts and the new highest id."""
    return number_rows(
        materialize(inserting_claims), WRITE_ORDER, "item_id", highest_id
    )


def build_inserted_items(inserts: DataFrame) -> DataFrame:
    """Flatten inserts into item rows."""
    return inserts.select("item_id", "item_name", "stored.*")


def apply_updates(items: DataFrame, writes: DataFrame) -> DataFrame:
    """Apply the latest write for each name to all rows of ``items`` with that name."""
    latest_writes = last_per_key(writes, ["item_name"], WRITE_ORDER).select(
        "item_name", "stored"
    )
    joined_df = lookup(items, latest_writes, ["item_name"], ["item_id"])
    current_values = F.coalesce("stored", F.struct(*STORED_FIELDS))
    return joined_df.withColumn("stored", current_values).select(
        "item_id", "item_name", "stored.*"
    )


def apply_inserts_and_updates(
    items: DataFrame, inserts: DataFrame, writes: DataFrame
) -> DataFrame:
    """Append the inserted rows to ``items`` and apply all writes.

    An insert also counts as a write, so it takes precedence over writes made before its name existed.
    """
    all_writes = writes.unionByName(inserts.drop("item_id"))
    return apply_updates(items.unionByName(build_inserted_items(inserts)), all_writes)


def response_item_columns(condition: Column) -> list[Column]:
    """Return the six item columns from ``item_id``, ``item_name`` and ``stored``; null unless ``condition`` holds."""
    fields = {"item_id": F.col("item_id"), "item_name": F.col("item_name")}
    fields |= {name: F.col(f"stored.{name}") for name in STORED_FIELDS}
    return [F.when(condition, value).alias(name) for name, value in fields.items()]


def get_first_deletes(requests: DataFrame) -> DataFrame:
    """Return each ``item_id`` targeted by the delete requests, with its earliest ``seq`` as ``deleted_at``."""
    return requests.groupBy(F.col("path_id").alias("item_id")).agg(
        F.min("seq").alias("deleted_at")
    )
