"""Validate incoming item files against the item table's constraints and load the valid ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.frames import union_by_name
from itemflow.operators.keyed import lookup
from itemflow.operators.records import decode_json, decode_lines
from itemflow.operators.validation import check_constraints
from itemflow.schemas import (
    FILE_LINE_SCHEMA,
    ITEM_SCHEMA,
    LINE_ORDER_COLUMNS,
    LINE_POSITION_SCHEMA,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    record,
)
from itemflow.sources.inputs import read_input
from itemflow.sources.namespace import Namespace
from itemflow.sources.tables import BatchId, Table, split_write

FILE_RECORD_SCHEMA = record(LINE_POSITION_SCHEMA, ITEM_SCHEMA)
INVALID_LINE_SCHEMA = record(FILE_LINE_SCHEMA, item_id=LONG, violations=STRING)
LEDGER_ENTRY_SCHEMA = record(
    file_name=STRING,
    landed_at=TIMESTAMP_NTZ,
    line_count=LONG,
    bad_lines=LONG,
    status=STRING,
    rows_loaded=LONG,
)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse non-blank lines into items and add their ``violations``. Ids must be unique per file."""
    return check_constraints(
        decode_lines(lines), scope=["file_name"], row_id=["line_no"]
    )


def split_valid_and_invalid_lines(
    lines: DataFrame, namespace: Namespace, batch: BatchId | None = None
) -> tuple[Table, Table]:
    """Write valid lines as typed records, quarantine invalid lines, and return both tables."""
    accepted = namespace.table("accepted_records", FILE_RECORD_SCHEMA)
    quarantine = namespace.table("violating_lines", INVALID_LINE_SCHEMA)
    split_write(validate_lines(lines), F.col("accepted"), accepted, quarantine, batch)
    return accepted, quarantine


class FileLoader:
    """Loads each incoming file exactly once, with all-or-nothing semantics.

    A run persists the validation results for new files, stages or quarantines their records, and
    finally commits the results to the ledger. After an interruption, the next run resumes from the
    persisted results before processing more files.
    """

    def __init__(self, namespace: Namespace):
        self.ledger = namespace.table("file_ledger", LEDGER_ENTRY_SCHEMA)
        self.staging = namespace.table("staged_items", FILE_RECORD_SCHEMA)
        self.quarantine = namespace.table("refused_files", FILE_LINE_SCHEMA)
        self._verdicts = namespace.table("current_verdicts", LEDGER_ENTRY_SCHEMA)

    def run(self, lines: DataFrame) -> None:
        """Load or reject each file in ``lines`` that is not yet in the ledger."""
        self._carry_out_verdicts(lines)
        processed_files = self.ledger.read().select("file_name")
        self._verdicts.replace(
            _build_ledger_entries(
                lookup(lines, processed_files, ["file_name"], ["line_no"], "left_anti")
            )
        )
        self._carry_out_verdicts(lines)

    def _carry_out_verdicts(self, lines: DataFrame) -> None:
        batch = BatchId("file_loader", self._verdicts.head().number)
        if batch.number == 0 or self.ledger.has(batch):
            return
        validation_results = self._verdicts.read()
        file_statuses = validation_results.filter("status != 'empty'").select(
            "file_name", "status"
        )
        decoded_lines = decode_json(
            lookup(lines, file_statuses, ["file_name"], ["line_no"], "inner"),
            "line_text",
        )
        is_rejected = F.col("status") == "refused"
        output_rows = decoded_lines.filter(is_rejected | F.col("is_object"))
        split_write(output_rows, is_rejected, self.quarantine, self.staging, batch)
        self.ledger.append(validation_results, batch)


def file_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the constraint violations for each non-blank line of the incoming files."""
    lines = read_input(spark, data_dir, "file_lines")
    accepted, quarantine = split_valid_and_invalid_lines(
        lines, Namespace.fresh(spark, "files")
    )
    validation_results = union_by_name(
        accepted.read().withColumn("violations", F.lit("")), quarantine.read()
    )
    is_accepted = (F.col("violations") == "").alias("accepted")
    return validation_results.select(
        *LINE_ORDER_COLUMNS, "item_id", is_accepted, "violations"
    )


def gated_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an all-or-nothing load of each incoming file and return the ledger."""
    loader = FileLoader(Namespace.fresh(spark, "files"))
    loader.run(read_input(spark, data_dir, "file_lines"))
    return loader.ledger.read()


def _build_ledger_entries(lines: DataFrame) -> DataFrame:
    """Build one ledger entry per file. Blank lines contribute only to ``landed_at``."""
    validated_lines = validate_lines(lines).select("file_name", "accepted")
    status = (
        F.when(F.col("line_count") == 0, "empty")
        .when(F.col("bad_lines") > 0, "refused")
        .otherwise("loaded")
    )
    return (
        union_by_name(lines.select("file_name", "landed_at"), validated_lines)
        .groupBy("file_name")
        .agg(
            F.min("landed_at").alias("landed_at"),
            F.count("accepted").alias("line_count"),
            F.count_if(~F.col("accepted")).alias("bad_lines"),
        )
        .withColumn("status", status)
        .withColumn("rows_loaded", F.expr("IF(status = 'loaded', line_count, 0)"))
    )
