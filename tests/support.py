"""Helpers for building small input tables and comparing results against DuckDB."""

import math
import random
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barsift import expected_sql
from barsift.sources import files
from barsift.sources.tables import SCHEMAS, table_path
from barsift.vocabulary import FLAGS

START_TIME = datetime(2024, 3, 4, 7, 0)


class Tables:
    """A directory of input tables, each registered as a DuckDB view."""

    def __init__(self, folder: str | Path):
        self.folder = str(folder)
        self._database = duckdb.connect()
        for name in SCHEMAS:
            path = Path(table_path(self.folder, name))
            if path.exists():
                self._database.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )

    @classmethod
    def build(cls, folder: Path, **tables: Sequence[Mapping]) -> "Tables":
        """Write the given rows as input tables. Unspecified tables are created empty."""
        for name in SCHEMAS:
            write_input_file(folder, name, tables.get(name, []))
        return cls(folder)

    def expected(self, name: str) -> pa.Table:
        """Return the result of the named reference query as an Arrow table."""
        for table_name, query in expected_sql.resolve_dependencies(name).items():
            self._database.execute(
                f"CREATE TABLE IF NOT EXISTS {table_name} AS {query}"
            )
        return self._database.sql(f"FROM {name}").to_arrow_table()

    def frame(self, name: str) -> pd.DataFrame:
        return self.expected(name).to_pandas()


def write_input_file(
    folder: str | Path, table_name: str, rows: Sequence[Mapping]
) -> None:
    """Atomically add a Parquet file to an input table so a running stream never reads a partial file."""
    table_dir = Path(table_path(str(folder), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), table_dir / "_unfinished")
    (table_dir / "_unfinished").rename(part_file)


def make_bar(
    bar_id: int, step: int | None = None, symbol: str = "AAA", **overrides
) -> dict:
    """Build a complete bar priced at 100 that triggers no flags, ``5 * step`` minutes after 07:00 on a Monday."""
    bar_time = overrides.pop(
        "bar_time",
        START_TIME + timedelta(minutes=5 * (bar_id if step is None else step)),
    )
    price_columns = [
        "open_price",
        "close_price",
        "ema_8",
        "ema_21",
        "ema_90",
        "ema_200",
        "vwap",
        "orb_high",
        "orb_low",
    ]
    return {
        "bar_id": bar_id,
        "symbol": symbol,
        "bar_time": bar_time,
        **dict.fromkeys([*price_columns, "premarket_high", "premarket_low"], 100.0),
        **{
            "high_price": 101.0,
            "low_price": 99.0,
            "volume": 100,
            "rsi": 50.0,
            "macd": 0.0,
            "macd_signal": 0.0,
        },
        **{
            "bar_hour": bar_time and bar_time.hour,
            "bar_minute": bar_time and bar_time.minute,
            "return_15m": 0.0,
        },
        **overrides,
    }


def make_random_bars(
    timestamps: Iterable[datetime],
    symbol: str = "AAA",
    dirt: float = 0.0,
    first_id: int = 0,
) -> list[dict]:
    """Generate random-walk bars with a learnable signal.

    ``return_15m`` is positive when ``rsi_low`` and ``below_vwap`` are both true, with 10% label noise.
    A fraction ``dirt`` of the bars has a null, non-finite or zero value, and the same fraction is
    duplicated with different values.
    """
    rng = random.Random(f"{symbol}{first_id}")
    bars, close_price = [], 100.0
    for bar_time in timestamps:
        for _ in range(2 if rng.random() < dirt else 1):
            open_price, close_price = close_price, round(
                close_price * math.exp(rng.gauss(0, 0.004)), 2
            )
            level_columns = [
                "ema_8",
                "ema_21",
                "ema_90",
                "ema_200",
                "vwap",
                "orb_high",
                "orb_low",
            ]
            values = {
                column: close_price + rng.randint(-4, 4) / 4
                for column in [*level_columns, "premarket_high", "premarket_low"]
            }
            values |= {
                "open_price": open_price,
                "close_price": close_price,
                "high_price": max(open_price, close_price) + rng.randint(0, 5) / 10,
                "low_price": min(open_price, close_price) - rng.randint(0, 5) / 10,
                "volume": rng.choice([100, 100, 200, 900]),
                "rsi": rng.choice([20.0, 25.0, 30.0, 80.0]),
                "macd": rng.choice([-0.1, 0.0, 0.1]),
            }
            is_positive = (values["rsi"] < 30 and close_price < values["vwap"]) != (
                rng.random() < 0.1
            )
            values["return_15m"] = rng.uniform(0.001, 0.02) * (1 if is_positive else -1)
            if rng.random() < dirt:
                column = rng.choice(
                    [*values, "close_price", "close_price", "bar_hour", "bar_hour"]
                )
                non_finite = (
                    [] if column in ("volume", "bar_hour") else [math.nan, math.inf]
                )
                values[column] = rng.choice([None, 0, *non_finite])
            bars.append(
                make_bar(
                    first_id + len(bars), symbol=symbol, bar_time=bar_time, **values
                )
            )
    return bars


def make_bar_files(*csv_texts: str | None, first_id: int = 1) -> list[dict]:
    return [
        {
            "file_id": file_id,
            "symbol": "AAA",
            "received_at": START_TIME,
            "csv_text": csv_text,
        }
        for file_id, csv_text in enumerate(csv_texts, start=first_id)
    ]


def make_timestamps(
    interval_minutes: float, count: int, start: datetime = START_TIME
) -> list[datetime]:
    return [start + timedelta(minutes=interval_minutes * step) for step in range(count)]


def make_rule_entries(
    rules: Mapping[str, Sequence[str] | None], origin: str = "static"
) -> list[dict]:
    """Build rule catalog entries from a mapping of rule names to features."""
    return [
        {
            "entry_id": entry_id,
            "origin": origin,
            "rule_name": name,
            "features": features,
        }
        for entry_id, (name, features) in enumerate(rules.items(), start=1)
    ]


def make_log_rows(columns: str, *rows: Sequence) -> list[dict]:
    """Build run log rows with IDs starting at 1. ``logged_at`` defaults to one-second intervals."""
    return [
        {
            "id": row_id,
            "logged_at": START_TIME + timedelta(seconds=row_id),
            **dict(zip(columns.split(), row)),
        }
        for row_id, row in enumerate(rows, start=1)
    ]


@contextmanager
def stop_after_write(
    path_part: str, error: type[BaseException] = RuntimeError
) -> Iterator[None]:
    """Interrupt a job by raising ``error`` right after it completes a write to a path containing ``path_part``."""
    original_write = files.write_parquet

    def write_then_raise(df: DataFrame, folder: str, *partition_by: str) -> DataFrame:
        written_df = original_write(df, folder, *partition_by)
        if path_part in folder:
            raise error("stopped by the test")
        return written_df

    with mock.patch.object(files, "write_parquet", write_then_raise):
        yield


def frame(df: DataFrame, *order_by: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(order_by), ignore_index=True) if order_by else pdf


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect a column as a list, sorted by ``order_by`` (``bar_time`` by default)."""
    return df.orderBy(*(order_by or ["bar_time"])).toArrow()[column].to_pylist()


def compute_cell_ids(pdf: pd.DataFrame, combo: str) -> np.ndarray:
    """Encode each row's values for the combo's flags as an integer bitmask."""
    flags = [flag for flag in FLAGS if f"_{flag}_" in f"_{combo}_"]
    return sum(pdf[flag].to_numpy() << bit for bit, flag in enumerate(flags))


def read_report(out_dir: str, name: str) -> pd.DataFrame:
    parts = [
        pd.read_csv(part_file)
        for part_file in sorted(Path(out_dir, "reports").glob(f"{name}/*.csv"))
    ]
    return pd.concat([part for part in parts if len(part)] or parts[:1])


def assert_tables_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-12,
) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    actual, expected = _normalise_for_comparison(actual), _normalise_for_comparison(
        expected
    )
    for field in expected.schema:
        actual_column, expected_column = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_column.is_null() == expected_column.is_null(), field.name
            np.testing.assert_allclose(
                actual_column,
                expected_column,
                rtol=1e-9,
                atol=tolerance,
                err_msg=field.name,
            )
        elif actual_column != expected_column:
            mismatch_index = next(
                i
                for i in range(len(actual_column))
                if actual_column[i] != expected_column[i]
            )
            raise AssertionError(
                f"{actual.slice(mismatch_index, 1).to_pylist()} != {expected.slice(mismatch_index, 1).to_pylist()}"
            )


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def _normalise_for_comparison(table: pa.Table) -> pa.Table:
    for i, field in enumerate(table.schema):
        if pa.types.is_list(field.type):
            table = table.set_column(
                i, field.name, pa.array(map(repr, table[i].to_pylist()), pa.string())
            )
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
