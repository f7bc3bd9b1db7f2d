"""Loading a folder of CSV files in several runs."""

import json

from ledgerlens.schema import LEDGER_COLUMNS
from ledgerlens.sources.sinks import read_batches
from ledgerlens.sources.topics import Topic
from ledgerlens.streaming.csv_load import REJECTED_LINES, load_csv_folder, numbered_lines

HEADER = ",".join(LEDGER_COLUMNS)


def _line(step, who="C1"):
    return f"{step},PAYMENT,5.0,{who},1,2,M1,0,0,0,0"


def test_each_file_is_published_once(spark, tmp_path):
    # Made-up export files: clean and spoiled lines, a repeated header, and headers that can't be used.
    folder = tmp_path / "exports"
    folder.mkdir()
    topic = Topic("raw", folder=str(tmp_path))
    (folder / "a.csv").write_text("\r\n".join([HEADER, _line(1), _line(1), "", HEADER, _line("x"), "1,2"]) + "\r\n")
    (folder / "b.csv").write_text("\n".join([HEADER.replace("isFraud,", ""), _line(2), "", _line(3)]))
    (folder / "c.csv").write_text(HEADER)
    (folder / "d.csv").write_text(f"{HEADER},step\n{_line(4)},4\n")

    def run():
        out = load_csv_folder(spark, str(folder), topic, str(tmp_path / "log"), str(tmp_path / "ck"), max_files_per_trigger=2)
        return {r.file: (r.published, r.rejected) for r in out.collect()}

    want = {"a.csv": (2, 3), "b.csv": (0, 2), "c.csv": (0, 0), "d.csv": (0, 1)}
    steps = lambda: sorted(json.loads(r.value)["payload"]["step"] for r in spark.read.parquet(topic.path).collect())
    assert run() == want and steps() == [1, 1]
    assert run() == want and steps() == [1, 1]
    (folder / "e.csv").write_text(f"{HEADER}\n{_line(7)}\n")
    assert run() == want | {"e.csv": (1, 0)} and steps() == [1, 1, 7]
    rejected = read_batches(spark, str(tmp_path / "log/rejected_lines"), REJECTED_LINES).collect()
    assert sorted(map(tuple, rejected)) == [
        ("a.csv", 5, "bad_number"), ("a.csv", 6, "bad_number"), ("a.csv", 7, "field_count"), ("b.csv", 2, "header"), ("b.csv", 4, "header"), ("d.csv", 2, "header")
    ]


def test_line_numbers_across_pieces_of_a_file(spark, tmp_path):
    (tmp_path / "long.txt").write_text("".join(f"{i}\n" for i in range(1, 5001)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    try:
        read = spark.read.text(str(tmp_path)).selectExpr("_metadata.file_name as file", "_metadata.file_block_start as piece", "value as line")
        assert read.select("piece").distinct().count() > 5
        assert numbered_lines(read).filter("line_no <> cast(line as bigint)").count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
