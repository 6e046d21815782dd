"""Test CSV files, CSV line tables, snapshot tables and batch tables."""

import csv
import io
from pathlib import Path
from random import Random

import pytest

from haulscope.plans.refine import batch_refine_job
from haulscope.plans.uploads import csv_ingest, csv_validation
from haulscope.plans.uploads_sql import TYPED_EXPORT_SQL
from haulscope.session import cached, resolve_job_dir, materialize, overridden
from haulscope.sources import csv_export
from haulscope.sources.batches import BatchTable
from haulscope.sources.snapshots import SnapshotTable
from haulscope.sources.tables import load
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.tables import HEADER, make_export_lines, make_df, write_tables


def test_line_numbers_are_correct_across_file_splits(spark, tmp_path):
    files = {"a.csv": [f"line {n} ü" * (n % 4) for n in range(900)], "b.csv": ["only"]}
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    numbered_lines = [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]

    small_splits_conf = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.files.openCostInBytes": "0",
    }
    with overridden(spark, small_splits_conf):
        lines = csv_export.read_export_lines(spark, str(tmp_path))
        assert_rows_equal(
            lines, [(line_id, *row) for line_id, row in enumerate(numbered_lines, 1)]
        )


def test_large_file_round_trips_through_part_files(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_export, "LINES_PER_PART", 100)
    readings = csv_export.read_upload(
        load(spark, awkward_dir, "telemetry_csv"), f"{tmp_path}/raw"
    )
    assert len(list(tmp_path.glob("raw/*@[1-9]"))) >= 3
    assert_matches_sql(readings, TYPED_EXPORT_SQL, awkward_dir)


def test_jobs_handle_malformed_lines_and_long_file_names_consistently(spark, tmp_path):
    name = "выгрузка" * 9
    lines = ["\t", ",Van\r1", HEADER, "  ", ",Van_2\r"]
    data_dir = write_tables(tmp_path, telemetry_csv=make_export_lines(**{name: lines}))
    assert_rows_equal(
        csv_ingest(spark, data_dir).select("file_name", "asset_id"),
        [(f"{name}.csv", asset) for asset in (None, "Van\r1", "Asset_ID", "Van_2\r")],
    )
    assert csv_validation(spark, data_dir).first()[1] == 4
    assert (
        batch_refine_job(spark, data_dir).filter("result = 'ingest'").first().total == 4
    )


def test_special_characters_round_trip_through_files_and_line_tables(spark, tmp_path):
    rng = Random(13)
    rows = [
        [
            "".join(rng.choices("a \t,\"\\#'ü", k=rng.randrange(4)))
            for _ in range(length)
        ]
        for length in rng.choices([2, 6, 10, 10, 12], k=3000)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(rows)
    lines = make_df(
        spark, "telemetry_csv", make_export_lines(odd=buffer.getvalue().splitlines())
    )

    string_columns = {"asset_id": 1, "traffic_status": 5, "logistics_delay_reason": 9}
    expected = [
        tuple("".join(row[n : n + 1]) or None for n in string_columns.values())
        for row in rows
    ]
    restored_df = csv_export.read_export(
        spark, csv_export.restore_files(lines, f"{tmp_path}/raw")
    )
    assert_rows_equal(
        csv_export.parse_typed_rows(lines).select(*string_columns), expected
    )
    assert_rows_equal(restored_df.select(*string_columns), expected)


def test_mismatched_header_is_rejected(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text(
        HEADER.replace("Latitude,Longitude", "Longitude,Latitude")
    )
    with pytest.raises(Exception, match="header does not conform"):
        csv_export.read_export(spark, str(tmp_path)).collect()


def test_schema_inference_accepts_arbitrary_columns(spark, tmp_path):
    (tmp_path / "other.csv").write_text("Humidity,Asset_ID,Pallets\n61.5,Van_1,3\n")
    inferred_df = csv_export.read_export_inferred(spark, str(tmp_path))
    assert inferred_df.dtypes == [
        ("Humidity", "double"),
        ("Asset_ID", "string"),
        ("Pallets", "int"),
    ]


def test_snapshot_updates_incrementally_with_bounded_retention(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    assert table.version() is None and table.read().isEmpty()
    for version in range(5):
        table.write(table.read().union(spark.range(version, version + 1)), version)

    assert (table.read().count(), table.read(before=4).count()) == (5, 4)
    assert len(list(tmp_path.iterdir())) == 3
    with pytest.raises(ValueError, match="already at version 4"):
        table.write(spark.range(1), 3)


def test_failed_write_preserves_last_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    for version in range(3):
        table.write(spark.range(version), version)
    with pytest.raises(Exception, match="stopped"):
        table.write(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stopped')) AS id"), 3
        )
    assert (table.version(), table.read().count()) == (2, 2)


def test_batch_write_is_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    for batch_id in (0, 1, 1):
        table.write(spark.range(2), batch_id)
    assert (table.read().count(), table.read(before=1).count()) == (4, 2)


def test_job_dir_defaults_to_unique_path_under_checkpoint_dir(spark):
    assert Path(resolve_job_dir(spark)).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert resolve_job_dir(spark) != resolve_job_dir(spark)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 1
    assert materialized_df.count() == 3


def test_size_estimate_stays_bounded_across_iterative_joins(spark):
    df = spark.range(3, numPartitions=1)
    for _ in range(6):
        df = materialize(df.join(df, "id").join(df, "id").join(df, "id"))
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**128
    assert_rows_equal(df, [(0,), (1,), (2,)])


def test_small_cached_result_coalesces_shuffle_partitions(spark):
    with cached(
        spark.range(1000).selectExpr("id % 100 AS key").groupBy("key").count()
    ) as counts:
        assert counts.selectExpr("spark_partition_id()").distinct().count() == 1
