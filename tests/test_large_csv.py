"""One log file read by many tasks gives what a single task reads."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from studytally.sources.csv_log import read_log_csv, write_log_csv
from studytally.sources.large_csv import _lines, _whole_size, block_starts, read_large_log_csv, read_records

HEADER = "date;activity;time;tag;comment"


@pytest.fixture()
def small_blocks(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    yield lambda size: spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def _file(seed: int, end: str, rows: int = 120) -> str:
    """A made-up log whose comments hold line breaks, separators and doubled quotes."""
    rng, lines = random.Random(seed), [HEADER]
    for k in range(rows):
        comment = "".join(rng.choice(['a', 'é', ';', '""', '\n', '\r\n', ' ', '日']) for _ in range(rng.choice([0, 1, 5, 90])))
        lines.append(f'2024-01-{k % 28 + 1:02d};"read ";{k};NA;' + (f'"{comment}"' if comment else ""))
        if k % 17 == 0:
            lines.append("")
    return end.join(lines) + end * (seed % 2)


@pytest.mark.parametrize("size", [7, 64, 1000])
@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_same_rows_whatever_the_blocks(spark, small_blocks, tmp_path, size, end):
    for k in range(2):
        (tmp_path / f"{k}.csv").write_bytes(_file(k, end, 12 if size == 7 else 120).encode())
    small_blocks("128m")
    wanted = Counter(map(tuple, read_log_csv(spark, str(tmp_path)).collect()))
    small_blocks(size)
    found = read_large_log_csv(spark, str(tmp_path)).collect()
    assert end == "\n" or any("\r\n" in (r.comment or "") for r in found)
    # A single task turns quoted CRLF into LF if the file's lines end in CRLF.
    same = (lambda text: text) if end == "\n" else (lambda text: text and text.replace("\r\n", "\n"))
    assert Counter((*r[:4], same(r.comment)) for r in found) == wanted


def test_stored_log_in_one_file(spark, small_blocks, odd, scratch):
    log = spark.read.parquet(f"{odd}/log_entries.parquet").coalesce(1)
    write_log_csv(log, f"{scratch}/log")
    wanted = Counter(map(tuple, read_log_csv(spark, f"{scratch}/log").collect()))
    small_blocks("4k")
    assert _lines(spark, f"{scratch}/log").rdd.getNumPartitions() > 10
    assert block_starts(_lines(spark, f"{scratch}/log")).where("inside").count() > 0
    assert Counter(map(tuple, read_large_log_csv(spark, f"{scratch}/log").collect())) == wanted


def test_quotes_are_counted_only_in_files_of_several_blocks(spark, small_blocks, tmp_path):
    (tmp_path / "small.csv").write_text(_file(1, "\n", 3))
    (tmp_path / "large.csv").write_text(_file(2, "\n", 400))
    small_blocks("4k")
    assert _whole_size(spark) == 4096
    large = _lines(spark, str(tmp_path)).where(f"size > {_whole_size(spark)}")
    assert {r.file.rsplit("/", 1)[1] for r in block_starts(large).collect()} == {"large.csv"}
    small_blocks("128m")
    assert _lines(spark, str(tmp_path)).where(f"size > {_whole_size(spark)}").rdd.getNumPartitions() == 0


def test_files_without_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER)
    (tmp_path / "b.csv").write_text("")
    (tmp_path / "c.csv").write_text(f"{HEADER}\r\n\r\n\r\n")
    assert read_records(spark, str(tmp_path)).collect() == []
