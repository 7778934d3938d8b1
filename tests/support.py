"""Test helpers for building small input tables and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from touchloom.functions.dates import LOAD_TIME_COLUMN
from touchloom.sources.schemas import INPUT_COLUMNS

BASE_TIMESTAMP = datetime(2024, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_SQL_TYPES = {"string": "VARCHAR", "int": "INTEGER"}


def make_signup(user_id, name, entity_type="rider", **overrides):
    """Build an attribution row that credits a signup to a campaign."""
    name_column = "campaign_tag" if entity_type == "driver" else "campaign_name"
    base_row = {
        "entity_id": user_id,
        "entity_type": entity_type,
        "event_type": "Signup",
        "attribution_type": "lca",
    }
    return base_row | {name_column: name} | overrides


def order(event_id, name, **overrides):
    """Build an attribution row that credits an order to a campaign."""
    base_row = {
        "event_uuid": event_id,
        "entity_type": "eater",
        "event_type": "Order",
        "attribution_type": "lca",
    }
    return base_row | {"campaign_name": name} | overrides


def make_arrow_table(table, records):
    """Build an Arrow input table from dicts. Omitted columns are null, except ``loaded_ts``, which has a default."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in INPUT_COLUMNS[table].items()}
    )
    return pa.Table.from_pylist(
        [{"loaded_ts": BASE_TIMESTAMP} | record for record in records], schema
    )


def make_input_df(spark, table, records=()):
    return spark.createDataFrame(make_arrow_table(table, records))


def write_tables(folder, **records_by_table):
    """Write all seven input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table in INPUT_COLUMNS:
        pq.write_table(
            make_arrow_table(table, records_by_table.get(table, ())),
            f"{folder}/{table}.parquet",
        )
    return str(folder)


def rows(df, *columns):
    """Collect a DataFrame as a multiset of tuples, with timestamps in UTC and floats rounded to nine decimals."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _multiset(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def as_multiset(*records):
    return _multiset(records)


def run_sql(folder, query):
    """Execute a DuckDB query against the Parquet tables in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.execute(query)


def assert_matches_sql(df, folder, query):
    """Assert that the schema and rows match ``query``. A load timestamp column need only be constant and non-null."""
    if LOAD_TIME_COLUMN in df.columns:
        load_timestamps = rows(df, LOAD_TIME_COLUMN)
        assert len(load_timestamps) <= 1 and (None,) not in load_timestamps
        df = df.drop(LOAD_TIME_COLUMN)
    cursor = run_sql(folder, query)
    columns = [
        (name, _SQL_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ]
    assert columns == [
        (name, str(dtype)) for name, dtype, *_ in cursor.description
    ], columns
    actual = rows(df)
    expected = _multiset(cursor.fetchall())
    assert (
        actual == expected
    ), f"extra: {list(actual - expected)[:5]}, missing: {list(expected - actual)[:5]}"


def list_table_names(spark, database):
    return {
        row.tableName
        for row in spark.sql(f"SHOW TABLES IN {database}").collect()
        if not row.isTemporary
    }


def count_rows_read(spark, action):
    """Return the number of rows ``action`` reads from files, according to Spark's stage metrics."""
    return sum(stage.inputRecords() for stage in _capture_stages(spark, action))


def count_rows_shuffled(spark, action):
    """Return the number of shuffle records ``action`` writes, according to Spark's stage metrics."""
    return sum(stage.shuffleWriteRecords() for stage in _capture_stages(spark, action))


def _capture_stages(spark, action):
    jvm_context = spark.sparkContext._jsc.sc()

    def iter_stages_newest_first():
        jvm_context.listenerBus().waitUntilEmpty()
        empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            jvm_context.statusStore()
            .stageList(None, False, False, empty_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    baseline_stage_id = next(
        (stage.stageId() for stage in iter_stages_newest_first()), -1
    )
    action()
    return takewhile(
        lambda stage: stage.stageId() > baseline_stage_id, iter_stages_newest_first()
    )


@contextmanager
def override_spark_conf(spark, changes):
    """Temporarily override the Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _multiset(records):
    return Counter(tuple(map(_normalise_value, record)) for record in records)


def _normalise_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return round(value, 9) if isinstance(value, float) else value
