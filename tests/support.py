"""Helpers for building small inputs and comparing results. All input is synthetic. Timestamps are epoch milliseconds."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.sources.tables import Table

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("ms", "UTC"),
}


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    fields = {
        name: ARROW_TYPES[dtype]
        for name, dtype in (field.split() for field in schema.split(","))
    }
    records = [
        row if isinstance(row, dict) else dict(zip(fields, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(spark, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def store(data_dir: Path, table: Table, rows) -> str:
    """Write an input table to ``data_dir`` as Parquet and return the directory path."""
    data_dir.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(table.schema, rows), table.location(str(data_dir)))
    return str(data_dir)


def make_log_line(
    package="app.apk", status=200, time="29/Feb/2024:12:00:00 +0000", client="192.0.2.1"
) -> str:
    return (
        f'{client} - - [{time}] "GET /dl/{package} HTTP/1.1" {status} 512 "-" "agent"'
    )


def collect_rows(df: DataFrame, *column_names: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    dtypes = dict(df.dtypes)
    columns = [
        F.unix_millis(name) if dtypes.get(name) == "timestamp" else name
        for name in column_names or df.columns
    ]
    return sorted(map(tuple, df.select(*columns).collect()), key=sort_key)


def sort_key(row: tuple) -> list:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def read_sorted_lines(spark, path: str) -> list[str]:
    return sorted(row.value for row in spark.read.text(path).collect())


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same schema and rows, ignoring row order."""
    actual = _strip_time_zones(actual)
    expected = _strip_time_zones(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )


def _strip_time_zones(table: pa.Table) -> pa.Table:
    dtypes = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, dtypes)))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*table.to_pydict().values()), key=sort_key)


class StreamFolders:
    """Source, output and checkpoint folders for a streaming job."""

    def __init__(self, root: Path):
        self.source, self.output, self.checkpoint = (
            str(root / name) for name in ("source", "output", "checkpoint")
        )
        self._delivered = 0
        Path(self.source).mkdir()

    @property
    def locations(self) -> tuple[str, str, str]:
        return self.source, self.output, self.checkpoint

    def deliver(self, table: Table, rows) -> None:
        self._delivered += 1
        staging_path = Path(self.source) / "_draft"
        pq.write_table(make_arrow_table(table.schema, rows), staging_path)
        staging_path.rename(staging_path.with_name(f"{self._delivered}.parquet"))
