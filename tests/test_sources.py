import csv
import gzip
import io
import json
import random
from datetime import datetime, timedelta, timezone
from math import inf, nan

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import feather
from pyspark.sql.functions import raise_error, spark_partition_id

from cohortloom import (
    FeatureJob,
    SpecError,
    UnknownColumnError,
    load_spec,
    read_files,
    write_parquet,
)
from cohortloom.sources import warehouse
from cohortloom.sources.listing import FILE_ORDER
from tests.helpers import assert_rows, physical_plan, settings

# Synthetic strings that cover CSV parsing edge cases.
EDGE_CASE_STRINGS = [
    *("a,b", 'zegt "ja"', '"', "\\", 'a\\"b', "een\ntwee", "een\r\ntwee", "slot\r"),
    *(" \tx ", "#1", 'nul\x00"', "β≥", "na", "x" * 50_000),
]


def write_csv(path, rows, **dialect):
    path.parent.mkdir(exist_ok=True)
    with (gzip.open if path.suffix == ".gz" else open)(
        path, "wt", newline="", encoding="utf-8"
    ) as file:
        csv.writer(file, **dialect).writerows(rows)
    return str(path)


def collect_in_file_order(df, name):
    return [row[name] for row in df.orderBy(FILE_ORDER).collect()]


@pytest.mark.parametrize("name", ["notes.csv", "notes.csv.gz"])
@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_csv_text_is_preserved_exactly(spark, tmp_path, name, ending):
    rows = list(enumerate([*EDGE_CASE_STRINGS, "", "NA"]))
    path = write_csv(tmp_path / name, [("n", "text"), *rows], lineterminator=ending)
    assert_rows(read_files(spark, path), enumerate([*EDGE_CASE_STRINGS, None, None]))


def test_reads_csv_folder_with_mixed_compression_and_line_endings(spark, tmp_path):
    folder = tmp_path / "mixed notes.csv"
    write_csv(folder / "a.csv", [("n", "text"), (1, "x"), (2, "y\r\nz")])
    write_csv(folder / "b [2].csv.gz", [("n", "text"), (3, "x"), (4, "y\nz")])
    write_csv(folder / "c.csv", [("n", "text"), (5, "w")], lineterminator="\n")
    assert collect_in_file_order(
        read_files(spark, str(folder), file_order=True), "text"
    ) == ["x", "y\r\nz", "x", "y\nz", "w"]


@pytest.mark.parametrize(
    "text, spans_lines", [('a, "b"', False), ("a,\rb", False), ("a\nb", True)]
)
def test_large_csv_is_split_and_shuffles_only_for_multiline_fields(
    spark, tmp_path, text, spans_lines
):
    rows = [(n, text if n == 2500 else " x ") for n in range(3000)]
    path = write_csv(tmp_path / "t.csv", [("n", "text"), *rows])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        df = read_files(spark, path, schema="n int")
        assert (
            df.rdd.getNumPartitions() > 1
            and ("Exchange" in physical_plan(df)) == spans_lines
        )
        assert_rows(df, rows)


@pytest.mark.parametrize("piece_bytes", [7, 1 << 27])
@pytest.mark.parametrize("quoted", ["a", "a\r\n\r\n  \nid,smokes\nb"])
def test_irregular_csv_returns_same_rows_regardless_of_split_size(
    spark, tmp_path, piece_bytes, quoted
):
    body = (
        f'id,smokes\n1,Ja\r\n\r\n   \n2,Nee\n3\r\n4,"{quoted}"\r\n5,a 5" plate\n\n6, x '
    )
    (tmp_path / "t.csv").write_bytes(body.encode())
    expected = [
        (1, "Ja"),
        (2, "Nee"),
        (3, None),
        (4, quoted),
        (5, 'a 5" plate'),
        (6, " x "),
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": piece_bytes}):
        assert_rows(
            read_files(spark, str(tmp_path / "t.csv"), schema="id int"), expected
        )


def test_random_quotes_and_line_breaks_round_trip_across_many_splits(spark, tmp_path):
    rng = random.Random(1)
    buffer = io.StringIO(newline="")
    rows = [("n", "t")] * 2 + [
        (str(n), "".join(rng.choices('ab,"\n\r ', k=1 + n % 70))) for n in range(150)
    ]
    for row in rows:
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerow(row)
    (tmp_path / "t.csv").write_bytes(buffer.getvalue().encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 60}):
        df = read_files(
            spark, str(tmp_path / "t.csv"), schema="t string", file_order=True
        )
        assert collect_in_file_order(df, "t") == [value for _, value in rows[1:]]


@pytest.mark.parametrize(
    "body, options, complaint",
    [
        (b"1,2,3", {}, "record of 3 cells"),
        (b"1", {"short_rows": False}, "record of 1 cells"),
        (b'1,"a\nb"', {"multiline": False}, "never closed"),
        (b'1,"a\n2,b', {}, "never closed"),
        (b"1,insuffici\xebntie", {}, "not utf-8"),
        (b"1,\x81", {"encoding": "cp1252"}, "not cp1252"),
        (b"1,2", {"encoding": "utf-16"}, "one-byte"),
    ],
)
def test_malformed_csv_raises_even_if_selected_columns_are_valid(
    spark, tmp_path, body, options, complaint
):
    # The malformed input is synthetic.
    (tmp_path / "t.csv").write_bytes(b"n,t\n" + body)
    with pytest.raises(Exception, match=complaint):
        read_files(
            spark, str(tmp_path / "t.csv"), ["n"], schema="n string", **options
        ).collect()


@pytest.mark.parametrize(
    "encoding, text", [("latin-1", "nierinsufficiëntie"), ("cp1252", "€ 5 – ë")]
)
def test_reads_csv_with_non_utf8_encoding(spark, tmp_path, encoding, text):
    (tmp_path / "t.csv").write_bytes(f"patiënt|t\n1|{text}\n".encode(encoding))
    df = read_files(spark, str(tmp_path / "t.csv"), encoding=encoding, delimiter="|")
    assert df.first().asDict() == {"patiënt": 1, "t": text}


def test_job_loaded_from_uri_reads_csv_keys_and_codes_as_strings(spark, tmp_path):
    write_csv(
        tmp_path / "lab.csv",
        [("id", "code", "v"), ("1.10", "1e2", 5), ("1.1", "100", 6)],
    )
    spec = {
        "lab.csv": ["id", "code", {"v": [{"1e2": "a"}, {"100": "b"}]}],
        "final_cols": ["a", "b"],
    }
    (tmp_path / "spec.json").write_text(json.dumps(spec))
    job = FeatureJob(
        spark, load_spec((tmp_path / "spec.json").as_uri(), absolute_path=str(tmp_path))
    )
    assert_rows(job.table(), [("1.10", 5, None), ("1.1", None, 6)])


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_pandas_index_column_is_skipped(spark, tmp_path, quoting):
    pd.DataFrame({"code": ["007", "7"], "v": [0.5, 0]}).to_csv(
        tmp_path / "t.csv", quoting=quoting
    )
    assert_rows(read_files(spark, str(tmp_path / "t.csv")), [("007", 0.5), ("7", 0.0)])


def test_csv_schema_inference_ignores_null_tokens(spark, tmp_path):
    rows = [
        ("n", "x", "ok", "at", "t", "void"),
        (1, "NaN", "True", "2021-03-28 02:30:00", "1d", ""),
        ("NA", "-inf", "", "", 2, ""),
    ]
    df = read_files(spark, write_csv(tmp_path / "t.csv", rows))
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "timestamp_ntz",
        "string",
        "string",
    ]
    assert_rows(
        df,
        [
            (1, None, True, datetime(2021, 3, 28, 2, 30), "1d", None),
            (None, -inf, None, None, "2", None),
        ],
    )


@pytest.mark.parametrize("schema", [None, "n bigint"])
def test_missing_value_tokens_are_null_in_numeric_but_not_string_columns(
    spark, tmp_path, schema
):
    path = write_csv(
        tmp_path / "t.csv", [("n", "t"), (1, "x"), ("N/A", "N/A"), ("null", "null")]
    )
    assert_rows(
        read_files(spark, path, schema=schema),
        [(1, "x"), (None, "N/A"), (None, "null")],
    )


def test_explicit_schema_is_matched_by_name_and_enforced(spark, tmp_path):
    path = write_csv(
        tmp_path / "t.csv", [("﻿ID", "n", "bad"), ("007", "8", "x")], delimiter=";"
    )
    assert_rows(
        read_files(spark, path, ["n", "id"], schema="bad int, N int", delimiter=";"),
        [(8, "007")],
    )
    with pytest.raises(Exception, match="column bad holds a value that is no int: x"):
        read_files(spark, path, schema="bad int", delimiter=";").collect()


def test_only_unquoted_empty_fields_are_null_without_null_tokens(spark, tmp_path):
    (tmp_path / "t.csv").write_text('n,t\n1,\n2,""\n3,NA\n')
    assert_rows(
        read_files(spark, str(tmp_path / "t.csv"), null_values=[]),
        [(1, None), (2, ""), (3, "NA")],
    )


def test_csv_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    write_csv(tmp_path / "t.csv" / "a.csv", [("x", "y"), (1, 2)])
    write_csv(tmp_path / "t.csv" / "b.csv", [("y", "x"), (2, 1)])
    with pytest.raises(Exception, match="header"):
        read_files(spark, str(tmp_path / "t.csv")).collect()


@pytest.mark.parametrize(
    "suffix, options",
    [("csv", {}), ("csv", {"multiline": False}), ("parquet", {}), ("feather", {})],
)
def test_file_order_sorts_by_file_name_then_row_position(
    spark, tmp_path, suffix, options
):
    folder = tmp_path / f"t.{suffix}"
    folder.mkdir()
    values = [n * 7919 % 9000 for n in range(9000)]
    for name, file_values in (
        ("b", values[10:8000]),
        ("a", values[:10]),
        ("c", values[8000:]),
    ):
        write_options = {
            "csv": {"index": False},
            "parquet": {"row_group_size": 500},
            "feather": {"chunksize": 500},
        }[suffix]
        getattr(pd.DataFrame({"v": file_values}), f"to_{suffix}")(
            folder / f"{name}.{suffix}", **write_options
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        assert (
            collect_in_file_order(
                read_files(spark, str(folder), file_order=True, **options), "v"
            )
            == values
        )


@pytest.mark.parametrize("suffix", ["feather", "parquet"])
def test_values_written_by_pandas_are_preserved(spark, tmp_path, suffix):
    timestamps = pd.to_datetime(["2021-03-28 02:30:00.123456789", None])
    pandas_df = pd.DataFrame(
        {
            "at": timestamps,
            "kind": pd.Categorical(["a", None]),
            "v": [nan, inf],
            "n": [2**60, 1],
        }
    )
    getattr(pandas_df.assign(utc=timestamps.tz_localize("UTC")), f"to_{suffix}")(
        tmp_path / f"a b%20.{suffix}"
    )
    df = read_files(spark, str(tmp_path / f"a b%20.{suffix}"))
    expected = datetime(2021, 3, 28, 2, 30, 0, 123456)
    assert_rows(df.drop("utc"), [(expected, "a", None, 2**60), (None, None, inf, 1)])
    assert df.toArrow()["utc"].drop_null().to_pylist() == [
        expected.replace(tzinfo=timezone.utc)
    ]


def test_feather_types_unsupported_by_spark_are_widened(spark, tmp_path):
    columns = {
        "small": pa.array([255], pa.uint8()),
        "text": pa.array(["x"], pa.large_string()),
        "stay": pa.array([timedelta(hours=1)], pa.duration("ns")),
        "codes": pa.array([[1]], pa.large_list(pa.uint16())),
    }
    feather.write_feather(pa.table(columns), tmp_path / "t.feather")
    assert tuple(read_files(spark, str(tmp_path / "t.feather")).first()) == (
        255,
        "x",
        timedelta(hours=1),
        [1],
    )


def test_feather_schema_is_merged_across_files(spark, tmp_path):
    (folder := tmp_path / "t.feather").mkdir()
    for name, values in {"a": [None], "b": [2], "c": [1.5]}.items():
        feather.write_feather(pa.table({"v": values}), folder / name)
    assert_rows(read_files(spark, str(folder)), [(None,), (2.0,), (1.5,)])
    feather.write_feather(pa.table({"v": ["x"]}), folder / "d")
    with pytest.raises(SpecError, match="disagree on the type of v"):
        read_files(spark, str(folder))


@pytest.mark.parametrize(
    "writing, tasks", [({"chunksize": 100}, range(4, 99)), ({"version": 1}, [1])]
)
def test_single_feather_file_is_split_across_tasks(spark, tmp_path, writing, tasks):
    feather.write_feather(
        pa.table({"skip": ["x"] * 5000, "v": range(5000)}),
        tmp_path / "t.feather",
        **writing,
    )
    df = read_files(spark, str(tmp_path / "t.feather"), ["V"], split_bytes=8192)
    assert_rows(df, [(n,) for n in range(5000)])
    assert df.select(spark_partition_id()).distinct().count() in tasks


@pytest.mark.parametrize("suffix", ["csv", "feather", "parquet"])
def test_unknown_column_or_missing_file_raises(spark, tmp_path, suffix):
    getattr(pd.DataFrame({"v": [1]}), f"to_{suffix}")(tmp_path / f"t.{suffix}")
    with pytest.raises(UnknownColumnError):
        read_files(spark, str(tmp_path / f"t.{suffix}"), ["w"])
    with pytest.raises(Exception, match="does not exist"):
        read_files(spark, str(tmp_path / f"other.{suffix}"))


def test_reader_is_selected_only_by_suffix_or_explicit_format(spark, tmp_path):
    path = write_csv(tmp_path / "old.parquet.d" / "t.txt", [("v",), (1,)])
    assert_rows(read_files(spark, path, file_format="csv"), [(1,)])
    with pytest.raises(SpecError):
        read_files(spark, path)


def test_write_parquet_overwrites_table_and_backs_up_previous_version(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    write_parquet(spark.range(50), path)
    assert (
        write_parquet(spark.read.parquet(path).where("id < 20"), path, partitions=3)
        == path
    )
    files = list((tmp_path / "t.parquet").glob("part-*"))
    assert [
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    ] == ["SNAPPY"] * 3
    assert_rows(spark.read.parquet(path), [(n,) for n in range(20)])
    assert [
        pq.read_table(backup_path).num_rows
        for backup_path in (tmp_path / "_replaced").iterdir()
    ] == [50]


def test_failed_write_preserves_existing_table(spark, tmp_path):
    path = write_parquet(spark.range(5), str(tmp_path / "t.parquet"))
    with pytest.raises(Exception, match="stop"):
        write_parquet(spark.range(5).where(raise_error("stop").isNull()), path)
    assert spark.read.parquet(path).count() == 5


def test_folder_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("years of work")
    with pytest.raises(SpecError):
        write_parquet(spark.range(1), str(tmp_path))
    assert (tmp_path / "thesis.txt").exists()


def test_warehouse_query_takes_precedence_over_table(spark):
    spark.range(10).createOrReplaceTempView("numbers")
    table_extract = warehouse.extract(
        spark, {"connection": "catalog", "table": "numbers"}
    )
    assert (table_extract.rows, table_extract.table.rdd.getNumPartitions()) == (10, 4)
    config = {
        "connection": "catalog",
        "table": "numbers",
        "query": "SELECT * FROM numbers WHERE id < 3",
    }
    query_extract = warehouse.extract(spark, config | {"npartitions": 2})
    assert (
        query_extract.rows,
        query_extract.table.count(),
        query_extract.table.rdd.getNumPartitions(),
    ) == (3, 3, 2)


@pytest.mark.parametrize(
    "config",
    [
        None,
        {},
        {"connection": "catalog"},
        {"table": "t"},
        {"connection": {}, "table": "t"},
    ],
)
def test_incomplete_warehouse_config_raises(spark, config):
    with pytest.raises(SpecError):
        warehouse.extract(spark, config)


def test_warehouse_extract_propagates_query_errors(spark):
    with pytest.raises(Exception, match="refused"):
        warehouse.extract(
            spark,
            {
                "connection": "catalog",
                "query": "SELECT int(raise_error('refused')) AS n",
            },
        )


def test_jdbc_query_is_wrapped_in_partitionable_subquery():
    # The JDBC URL is a placeholder.
    connection = {
        "url": "jdbc:postgresql://db.example/records",
        "partitionColumn": "id",
        "fetchsize": 5,
    }
    options = warehouse.jdbc_options(connection, "SELECT id FROM t;\n", "ignored")
    assert options == {
        **connection,
        "preferTimestampNTZ": True,
        "dbtable": "(SELECT id FROM t) fetched",
    }
    assert warehouse.jdbc_options(connection, None, "t")["dbtable"] == "t"
