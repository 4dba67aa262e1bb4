"""Feeds and extracts that come as files, changed headers and second deliveries included."""

from __future__ import annotations

import pytest
from coverhouse.sources.csv_feeds import read_csv_feed


def _write(folder, name, text):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(text.encode())


def test_columns_are_matched_by_name(spark, tmp_path):
    # Made-up files: padded header, other order, a missing and an unknown column, odd texts.
    _write(tmp_path / "a", "1.csv", '﻿ Id ,"Name"  , Zip\n1,"Quill, ""Jr.""\r\nsecond line", 00501\n2,N/A,""\n')
    _write(tmp_path / "b", "2.csv", "Zip,Agent,Id\nnan,x,3\nNULL,,4\n")
    _write(tmp_path / "b", "3.csv", "")
    _write(tmp_path / "b", "4.csv", "Zip,Id\n")
    _write(tmp_path / "b", "notes.txt", "Id\n9\n")
    got = read_csv_feed(spark, str(tmp_path), "Id int, Name string, Zip string, Since date")
    assert got.dtypes == [("Id", "int"), ("Name", "string"), ("Zip", "string"), ("Since", "date")]
    assert sorted(map(tuple, got.collect())) == [
        (1, 'Quill, "Jr."\r\nsecond line', " 00501", None), (2, None, None, None), (3, None, None, None), (4, None, None, None)]


def test_value_of_the_wrong_type_is_an_error(spark, tmp_path):
    _write(tmp_path, "1.csv", "Id\none\n")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        read_csv_feed(spark, str(tmp_path), "Id int").collect()


def _extract(spark, files):
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")
