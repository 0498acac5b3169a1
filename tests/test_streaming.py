"""Streaming jobs: restarts from the checkpoint neither lose nor repeat input."""

import os
import tempfile

from tallyflow.plans.visitors import rank_daily_pages
from tallyflow.plans.words import count_words
from tallyflow.sources.visits import parse_visit_lines
from tallyflow.streaming.jobs import (
    TEXT_LINE_SCHEMA,
    VISIT_LINE_SCHEMA,
    ingest_log_stream,
    run_page_visitors,
    run_word_count,
    stream_table,
)
from tallyflow.plans.visitors import rank_daily_uv


def _folders():
    run = tempfile.mkdtemp(prefix="tallyflow-stream-")
    return [os.path.join(run, n) for n in ("landing", "out", "checkpoint")]


def test_word_count_survives_restart(spark):
    landing, out, checkpoint = _folders()
    first = [("f", 1, "orbix Orbix orbix,"), ("f", 2, ""), ("f", 3, "   ")]
    second = [("g", 1, "orbix  a "), ("g", 2, "orbix Orbix orbix,")]
    spark.createDataFrame(first, TEXT_LINE_SCHEMA).write.mode("append").parquet(landing)
    run_word_count(spark, stream_table(spark, landing, TEXT_LINE_SCHEMA), out, checkpoint)
    # A restart with no new files adds nothing.
    run_word_count(spark, stream_table(spark, landing, TEXT_LINE_SCHEMA), out, checkpoint)
    spark.createDataFrame(second, TEXT_LINE_SCHEMA).write.mode("append").parquet(landing)
    got = run_word_count(spark, stream_table(spark, landing, TEXT_LINE_SCHEMA), out, checkpoint)
    want = count_words(spark.createDataFrame(first + second, TEXT_LINE_SCHEMA))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_unique_visitors_count_late_lines_once(spark):
    landing, out, checkpoint = _folders()
    # Log lines made up for the test.
    early = [("p", "1.1.1.1\t2024-03-02\tvideo\tlarkmoor"), ("p", "1.1.1.2\t2024-03-02\tvideo\tlarkmoor")]
    late = [("p", "1.1.1.3\t2024-03-01\tvideo\tlarkmoor"), ("p", "1.1.1.1\t2024-03-02\tvideo\tlarkmoor"),
            ("p", "short\tline")]
    spark.createDataFrame(early, VISIT_LINE_SCHEMA).write.mode("append").parquet(landing)
    run_page_visitors(spark, stream_table(spark, landing, VISIT_LINE_SCHEMA), out, checkpoint)
    spark.createDataFrame(late, VISIT_LINE_SCHEMA).write.mode("append").parquet(landing)
    uv = run_page_visitors(spark, stream_table(spark, landing, VISIT_LINE_SCHEMA), out, checkpoint)
    assert sorted(map(tuple, uv.collect())) == [("2024-03-01", "video", 1), ("2024-03-02", "video", 2)]
    batch = rank_daily_pages(parse_visit_lines(spark.createDataFrame(early + late, VISIT_LINE_SCHEMA)))
    assert sorted(map(tuple, rank_daily_uv(uv).collect())) == sorted(map(tuple, batch.collect()))


def test_log_stream_loads_each_file_once(spark):
    landing, out, checkpoint = _folders()
    wave1 = [("logs/20240301/2024030107_a.log", "x"), ("logs/20240301/2024030107_a.log", "x"),
             ("logs/20240301/bad.log", "y")]
    wave2 = [("logs/20240302/2024030223_b.log", "z")]
    spark.createDataFrame(wave1, VISIT_LINE_SCHEMA).write.mode("append").parquet(landing)
    ingest_log_stream(spark, stream_table(spark, landing, VISIT_LINE_SCHEMA), out, checkpoint)
    spark.createDataFrame(wave2, VISIT_LINE_SCHEMA).write.mode("append").parquet(landing)
    ingest_log_stream(spark, stream_table(spark, landing, VISIT_LINE_SCHEMA), out, checkpoint)
    table = ingest_log_stream(spark, stream_table(spark, landing, VISIT_LINE_SCHEMA), out, checkpoint)
    assert sorted(map(tuple, table.collect())) == [
        ("x", "20240301", "07"), ("x", "20240301", "07"), ("z", "20240302", "23")]


def test_text_files_stream_into_hourly_partitions(spark):
    from tallyflow.streaming.jobs import stream_text_files

    landing, out, checkpoint = _folders()
    day = os.path.join(landing, "20240301")
    os.makedirs(day)
    with open(os.path.join(day, "2024030107_a.log"), "w") as f:
        f.write("1.1.1.1\t2024-03-01\tvideo\tlarkmoor\n\n")
    with open(os.path.join(day, "notes.txt"), "w") as f:
        f.write("ignored\n")
    table = ingest_log_stream(spark, stream_text_files(spark, f"{landing}/*/*"), out, checkpoint)
    assert sorted(map(tuple, table.collect())) == [
        ("", "20240301", "07"), ("1.1.1.1\t2024-03-01\tvideo\tlarkmoor", "20240301", "07")]


def test_changelog_snapshots_give_the_same_counts(spark):
    from tallyflow.streaming.changelog import compact_changelog, latest_values

    landing, out, checkpoint = _folders()
    snapshots = out + "-snapshots"
    schema = "word STRING, count BIGINT"
    lines = [("f", 1, "a b a"), ("g", 1, "b c"), ("h", 1, "a")]
    for i, line in enumerate(lines):
        spark.createDataFrame([line], TEXT_LINE_SCHEMA).write.mode("append").parquet(landing)
        run_word_count(spark, stream_table(spark, landing, TEXT_LINE_SCHEMA), out, checkpoint)
        if i == 1:
            assert compact_changelog(spark, out, ["word"], ["count"], schema, snapshots) is not None
    full = latest_values(spark, out, ["word"], ["count"], schema)
    compacted = latest_values(spark, out, ["word"], ["count"], schema, snapshots)
    assert sorted(map(tuple, compacted.collect())) == sorted(map(tuple, full.collect())) == [
        ("a", 3), ("b", 2), ("c", 1)]


def test_change_log_keeps_the_newest_value_of_null_keys(spark):
    from tallyflow.streaming.changelog import latest_values

    out = _folders()[1]
    rows = {0: [(None, 1), ("a", 1)], 1: [(None, 3)], 2: [("a", 5)]}
    for batch, values in rows.items():
        spark.createDataFrame(values, "word string, count bigint").write.parquet(f"{out}/batch_id={batch}")
    got = sorted(map(tuple, latest_values(spark, out, ["word"], ["count"], "word STRING, count BIGINT").collect()),
                 key=repr)
    assert got == sorted([(None, 3), ("a", 5)], key=repr)


def test_stream_reads_a_table_of_several_files_and_resumes(spark, tmp_path):
    from tallyflow.streaming.jobs import streaming_word_count

    table = str(tmp_path / "text_lines.parquet")
    rows = [("a.txt", i, f"w{i % 3} x") for i in range(30)]
    spark.createDataFrame(rows, TEXT_LINE_SCHEMA).repartition(3).write.parquet(table)
    run_dir = str(tmp_path / "run")
    got = dict(map(tuple, streaming_word_count(spark, str(tmp_path), run_dir, files_per_batch=1).collect()))
    assert got == {"w0": 10, "w1": 10, "w2": 10, "x": 30}
    spark.createDataFrame([("b.txt", 1, "x")], TEXT_LINE_SCHEMA).write.mode("append").parquet(table)
    assert dict(map(tuple, streaming_word_count(spark, str(tmp_path), run_dir).collect()))["x"] == 31
