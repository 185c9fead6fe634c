"""Helpers for order-insensitive result comparison and for running reference SQL in DuckDB."""

import importlib
import importlib.util
import math
from pathlib import Path

import duckdb

from logweir.plans import named_queries
from logweir.sources.tables import TABLE_SCHEMAS


def get_sql_statements():
    """Return the DuckDB reference SQL for each query that has it, keyed by query name."""
    statements = {}
    for name, query in named_queries().items():
        module = f"{query.__module__}_sql"
        if importlib.util.find_spec(module) and hasattr(
            importlib.import_module(module), name.upper()
        ):
            statements[name] = getattr(importlib.import_module(module), name.upper())
    return statements


def run_sql(folder, statement):
    """Run a statement in DuckDB against the tables in ``folder`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(statement).to_arrow_table()


def collect_rows(df):
    """Collect a DataFrame's rows as tuples."""
    return [tuple(row) for row in df.collect()]


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected):
    """Assert that two collections of tuples are equal as multisets, within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(df, folder, statement):
    """Assert that a DataFrame matches a DuckDB result in column names, types and rows. Return the row count."""
    actual = df.toArrow()
    expected = run_sql(folder, statement)

    def get_schema(table):
        return [
            (field.name, str(getattr(field.type, "value_type", field.type)))
            for field in table.schema
        ]

    assert get_schema(actual) == get_schema(
        expected
    ), f"got {get_schema(actual)}, wanted {get_schema(expected)}"
    assert_same_rows(
        *(
            [tuple(row.values()) for row in table.to_pylist()]
            for table in (actual, expected)
        )
    )
    return actual.num_rows


def snapshot_stores(stores):
    """Return the visible rows of every store table as sorted JSON, for order-insensitive comparison."""
    return [sorted(table.read().toJSON().collect()) for table in stores.tables()]
