"""Check that streams match the batch result regardless of arrival order, batching and crashes."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stockflow.sources.warehouse import (
    StagedVersion,
    Warehouse,
    open_tables,
    read_folders,
)
from stockflow.sql_specs import spec_sql
from stockflow.streaming import extracts, reservations
from stockflow.streaming import tables as stream_tables
from stockflow.streaming.inbox import STREAMS
from stockflow.streaming.tables import Sink, append_batch, stream_table
from tests import building
from tests.building import day
from tests.comparing import assert_matches_spec, assert_rows_equal, query

STREAMED_TABLES = ["extract_lines", "mb51", "mb52", "zmb25"]
NUM_BATCHES = 3


class StreamFeeder:
    """Feeds input tables to a stream in shuffled batches, restarting the query for each batch."""

    def __init__(self, spark, name, data_dir, work_dir):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = work_dir
        self.name, self.stream = name, STREAMS[name]
        self.sink = Sink(spark, str(work_dir / "sink"))

    def arrive(self, batch_id):
        for table in STREAMED_TABLES:
            rows = pq.read_table(f"{self.data_dir}/{table}.parquet")
            indices = random.Random(5).sample(range(len(rows)), len(rows))
            inbox = self.folder / f"{table}.parquet"
            inbox.mkdir(exist_ok=True)
            pq.write_table(
                rows.take(indices[batch_id::NUM_BATCHES]), inbox / f"{batch_id}.parquet"
            )
        self.catch_up()

    def catch_up(self):
        static_tables = open_tables(self.spark, self.data_dir)
        self.stream.follow(
            self.spark, str(self.folder), static_tables, self.sink
        ).awaitTermination()

    def assert_complete(self):
        result_df = self.stream.read(self.sink)
        assert not result_df.isEmpty()
        assert_matches_spec(result_df, f"stream_{self.name}", self.data_dir)


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_independent_of_order_batching_and_restarts(
    spark, awkward_dir, tmp_path, name
):
    feeder = StreamFeeder(spark, name, awkward_dir, tmp_path)
    for batch_id in range(NUM_BATCHES):
        feeder.arrive(batch_id)
    feeder.catch_up()
    feeder.assert_complete()


@pytest.mark.parametrize(
    "published", [False, True], ids=["before_publishing", "after_publishing"]
)
@pytest.mark.parametrize(
    "name", ["last_movement", "missing_materials", "reservation_issues"]
)
def test_batch_is_applied_exactly_once_after_crash(
    spark, awkward_dir, tmp_path, monkeypatch, name, published
):
    original_publish = StagedVersion.publish

    def failing_publish(staged_version):
        if published:
            original_publish(staged_version)
        raise OSError("the cluster went away")

    monkeypatch.setattr(stream_tables, "_MERGE_AT", 2)
    feeder = StreamFeeder(spark, name, awkward_dir, tmp_path)
    feeder.arrive(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="went away"
    ):
        patch.setattr(StagedVersion, "publish", failing_publish)
        feeder.arrive(1)
    feeder.arrive(2)
    feeder.assert_complete()


def test_append_batch_compacts_folders_without_losing_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stream_tables, "_MERGE_AT", 3)
    warehouse = Warehouse(spark, str(tmp_path))
    for batch_id in range(13):
        staged_version = warehouse.draft() if batch_id else warehouse.blank_draft()
        append_batch(staged_version, "rows", spark.range(batch_id, batch_id + 1))
        published_version = staged_version.publish()
    assert len(published_version.folders("rows")) == 3
    assert_rows_equal(published_version.read("rows", "id long"), zip(range(13)))


def test_stream_table_raises_on_missing_input_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="mb51.parquet"):
        stream_table(spark, str(tmp_path), "mb51")


def test_invalid_lines_are_quarantined_with_reason(spark, awkward_dir, tmp_path):
    sink = Sink(spark, str(tmp_path))
    lines_df = stream_table(spark, awkward_dir, "extract_lines")
    extracts.start_movement_ingest(
        lines_df, open_tables(spark, awkward_dir), sink
    ).awaitTermination()
    sql = f"FROM ({spec_sql('quarantine_faulty_lines')}) WHERE file_name = 'mb51.csv'"
    assert_rows_equal(
        extracts.read_quarantine(sink), map(dict.values, query(awkward_dir, sql))
    )


def test_late_issue_reads_only_candidate_reservation_lines(
    spark, tmp_path, monkeypatch
):
    def append_input(name, columns, *rows):
        df = building.table(spark, name, f"reservation_id material_id {columns}", *rows)
        df.write.parquet(f"{tmp_path}/{name}.parquet", mode="append")

    def spy_read_folders(session, paths, schema):
        df = read_folders(session, paths, schema)
        if "creation_date" in df.columns:
            years_read.update(row.creation_date.year for row in df.collect())
        return df

    stream = STREAMS["reservation_issues"]
    sink = Sink(spark, f"{tmp_path}/sink")
    years_read = set()
    lines = [("7", "A", year, day(f"{year}-03-01")) for year in range(2015, 2021)]
    append_input("zmb25", "reservation_item_id creation_date", *lines)
    append_input("mb51", "")
    stream.follow(spark, str(tmp_path), {}, sink).awaitTermination()
    issues = [("7", "A", year, -1.0, day(f"{year}-05-30")) for year in (2016, 2020)]
    append_input("mb51", "movement_id quantity entry_date", *issues)
    monkeypatch.setattr(reservations, "read_folders", spy_read_folders)
    stream.follow(spark, str(tmp_path), {}, sink).awaitTermination()
    assert years_read == {2016, 2020}
    matched_df = (
        stream.read(sink).select("reservation_item_id", "days_to_issue").dropna()
    )
    assert_rows_equal(matched_df, [(2016, 90), (2020, 90)])
