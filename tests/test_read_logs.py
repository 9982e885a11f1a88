"""Reading raw log files: line order, numbering across splits, run ids from paths."""

import gzip
import os
import tempfile
import zipfile
from logdelta.sources.lines import read_logs


def _rows(df):
    return sorted((r.run_id, r.line_no, r.line) for r in df.collect())


def test_plain_gzip_and_odd_lines(spark):
    folder = tempfile.mkdtemp(prefix="logs-")
    texts = {
        "build-17.log": "first\r\nsecond\tcol\n\nlast without newline",
        "build-18.log": "one line\n",
        "build-19.log": "",
    }
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    with gzip.open(os.path.join(folder, "build-20.log.gz"), "wt", encoding="utf-8", newline="") as f:
        f.write("zipped a\nzipped b\rstill b\n")
    got = _rows(read_logs(spark, folder))
    assert got == [
        (17, 0, "first"),
        (17, 1, "second\tcol"),
        (17, 2, ""),
        (17, 3, "last without newline"),
        (18, 0, "one line"),
        # a bare carriage return does not end a line
        (20, 0, "zipped a"),
        (20, 1, "zipped b\rstill b"),
    ]


def test_numbering_spans_many_splits(spark):
    folder = tempfile.mkdtemp(prefix="logs-split-")
    n = 20000
    with open(os.path.join(folder, "run_id=7.txt"), "w") as f:
        f.write("".join(f"line {i:06d} of the soak run\n" for i in range(n)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        # the scan cuts the one file into several splits
        assert spark.read.text(folder).rdd.getNumPartitions() > 1
        got = _rows(read_logs(spark, folder))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [(7, i, f"line {i:06d} of the soak run") for i in range(n)]


def test_round_trip_of_partitioned_text_output(spark):
    folder = tempfile.mkdtemp(prefix="logs-out-")
    rows = [(1, i, f"a{i}") for i in range(5)] + [(2, i, f"b{i}") for i in range(3)]
    df = spark.createDataFrame(rows, "run_id BIGINT, line_no BIGINT, line STRING")
    out = os.path.join(folder, "written")
    df.repartition(1, "run_id").sortWithinPartitions("run_id", "line_no").select("run_id", "line").write.partitionBy(
        "run_id"
    ).text(out)
    assert _rows(read_logs(spark, out)) == sorted(rows)
