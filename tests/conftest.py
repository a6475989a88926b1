from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortloom import build_session
from cohortloom.hospital.tables import STREAM_SCHEMAS
from tests.helpers import settings
from tests.invented_hospital import write_hospital

EXPORT_SCHEMAS = STREAM_SCHEMAS | {
    "patients": "pseudo_id string, geboortejaar int, geslacht string, overlijdensdatum string",
    "observations": "pseudo_id string, item_code int, reading double, recorded_at timestamp_ntz",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone with daylight saving time, to expose time zone dependencies."""
    session = build_session(
        "cohortloom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Amsterdam",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[[str, Iterable[tuple]], DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema and tuples."""

    def create_df(ddl: str, rows: Iterable[tuple]) -> DataFrame:
        schema = StructType.fromDDL(ddl)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture
def no_broadcast(spark: SparkSession):
    """Disable automatic broadcast joins."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture(scope="session")
def awkward_hospital(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_hospital(tmp_path_factory.mktemp("awkward hospital"), patients=150)


@pytest.fixture(scope="session")
def empty_hospital(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_hospital(tmp_path_factory.mktemp("empty_hospital"), patients=0)


@pytest.fixture
def hospital_of(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., str]:
    """Return a factory that writes exports from tuples. Omitted tables are empty; omitted trailing values are null."""

    def write_exports(**tables: Iterable[tuple]) -> str:
        output_dir = tmp_path_factory.mktemp("hospital")
        for name, ddl in EXPORT_SCHEMAS.items():
            schema = to_arrow_schema(StructType.fromDDL(ddl))
            records = [
                dict(zip(schema.names, row, strict=False))
                for row in tables.get(name, ())
            ]
            pq.write_table(
                pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
            )
        return str(output_dir)

    return write_exports
