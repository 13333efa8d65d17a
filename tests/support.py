"""Helpers for building test inputs and comparing results."""

import json
import math
import re
import struct
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema

from itemflow.schemas import ITEM_FIELDS
from itemflow.sources.inputs import INPUT_SCHEMAS
from itemflow.sources.tables import Table

START_TIME = datetime(2026, 3, 28, 22)


def float32(number):
    """Round a number to 32-bit float precision, returning signed infinity on overflow."""
    try:
        return struct.unpack("f", struct.pack("f", number))[0]
    except OverflowError:
        return math.copysign(math.inf, number)


def make_item(item_id, name="lamp", price=600.0, description="A lamp.", tax=0.25):
    return (item_id, name, description, float32(price), tax, float32(price + tax))


def make_item_json(*args, **kwargs):
    return json.dumps(dict(zip(ITEM_FIELDS, make_item(*args, **kwargs), strict=True)))


def message(offset, item_id, price, minute=0, partition=0, **fields):
    value = make_item_json(item_id, price=price, **fields).encode()
    return (
        str(item_id),
        value,
        partition,
        offset,
        START_TIME + timedelta(minutes=minute),
    )


def write_tables(data_dir, tables, schemas=None):
    """Append one Parquet file to each of the given tables in ``data_dir``."""
    for name, rows in tables.items():
        schema = to_arrow_schema((schemas or INPUT_SCHEMAS)[name])
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        table_path = Path(data_dir) / f"{name}.parquet"
        table_path.mkdir(exist_ok=True, parents=True)
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            table_path / f"{uuid.uuid4().hex}.parquet",
        )
    return str(data_dir)


def run_sql(data_dir, statement):
    """Run a SQL statement in DuckDB against the tables in ``data_dir`` and return (columns, rows)."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, tolerating floating-point rounding errors such as those in sums."""
    rows = actual.collect() if hasattr(actual, "collect") else actual
    rows = sorted(map(tuple, rows), key=_order)
    expected = sorted(map(tuple, expected), key=_order)
    for row, expected_row in zip(rows, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(rows) == len(expected), f"{len(rows)} rows instead of {len(expected)}"


def delete_last_checkpoint_commit(checkpoint_dir):
    """Force a stream to replay its last micro-batch, simulating a crash just after the write."""
    last_commit = max(
        Path(checkpoint_dir, "commits").glob("[0-9]*"),
        key=lambda commit: int(commit.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable(plan):
    """Assert that the plan has no Cartesian products, nested loop joins or row-at-a-time Python UDFs."""
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan), plan


@contextmanager
def written_plans():
    """Capture the physical plan of every Parquet write in the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **options):
        plans.append(physical_plan(writer._df))
        return original_write(writer, *args, **options)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield plans


@contextmanager
def side_by_side(request, run):
    """Submit ``run(name)`` concurrently for a module's selected tests, since small jobs leave most cores idle."""
    tests = (test for test in request.session.items if test.module is request.module)
    names = dict.fromkeys(
        test.callspec.params["name"] for test in tests if "name" in test.fixturenames
    )
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {name: pool.submit(run, name) for name in names}
        pool.shutdown(cancel_futures=True)


class Crash(Exception):
    """Simulated process crash."""


class CrashInjector:
    """Context manager that raises ``Crash`` immediately after each table's first commit."""

    def __init__(self):
        self._crashed = set()
        self._lock = threading.Lock()

    def __enter__(self):
        original_commit = Table._commit

        def commit_and_crash(table, *args):
            original_commit(table, *args)
            with self._lock:
                is_first_commit = table.path not in self._crashed
                self._crashed.add(table.path)
            if is_first_commit:
                raise Crash(table.path)

        self._patch = patch.object(Table, "_commit", commit_and_crash)
        self._patch.start()
        return self

    def __exit__(self, *exc_info):
        self._patch.stop()

    def rearm(self, directory):
        """Reset the tables under ``directory`` so that their next commit crashes again."""
        with self._lock:
            self._crashed = {
                path for path in self._crashed if not path.startswith(str(directory))
            }


def retry_until_success(job):
    """Retry ``job`` after each simulated crash; return its result and the number of crashes."""
    for crash_count in range(50):
        try:
            return job(), crash_count
        except Crash:
            continue
        except StreamingQueryException as exc:
            if "Crash" not in str(exc):
                raise
    raise AssertionError("the job makes no progress")


def _order(row):
    return [
        f"{value + 0.0:.9g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_match(value, wanted):
    if isinstance(value, float) and isinstance(wanted, float):
        both_nan = math.isnan(value) and math.isnan(wanted)
        return both_nan or math.isclose(value, wanted, rel_tol=1e-11, abs_tol=1e-15)
    return value == wanted
