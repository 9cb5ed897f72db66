import pytest

from levelwatch.sources.csv_directory import ingest_directory
from levelwatch.sources.station_csv import StationCsvError, ingest_station_tables

# Made-up station exports for the test, with awkward names and a quoted note.
FILES = {
    "a b+c.v1.csv": ["level,time,raw_value,value_no_errors,depth_s,man_remove,ffill,stamp,outbound,frozen,outlier,note",
                     '1.5,2024-01-01 00:00:00,1500,1.5,1.4, true ,TRUE,1,FALSE,0,yes,"gull, on mast"',
                     "2.0,2024-01-01T00:05:00Z,1400,2.0,1.3,0,0,0,0,0,0,"],
    "Örnsjö 01.csv": ["time,raw_value,value_no_err,man_remove,ffill,stamp,outbound,frozen,outlier,depth_s,level,frozen_high",
                      "2024-01-01 00:02:00+01:00,10,1.0,0,0,0,0,0,0,1.1,1.0,true",
                      "junk,10,1.0,0,0,0,0,0,0,1.1,1.0,true"],
    "Gauge-Q.CSV": ["time,level,raw_value", "2024-01-01 00:00:00,1,1"],
    "north.csv.bak": ["time,level", "2024-01-01 00:00:00,1"],
}


def test_directory_equals_table_form(spark, tmp_path):
    for name, lines in FILES.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    got = ingest_directory(spark, str(tmp_path))
    files = spark.createDataFrame([(n, ls[0]) for n, ls in FILES.items()], "file_name string, header_line string")
    lines = spark.createDataFrame([(n, i, t) for n, ls in FILES.items() for i, t in enumerate(ls[1:])],
                                  "file_name string, line_no long, line_text string")
    want = ingest_station_tables(files, lines)
    assert got.count() == 3
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert {r.station_id for r in got.collect()} == {"a b+c.v1", "Örnsjö 01"}


def test_headers_of_files_read_in_blocks(spark, tmp_path):
    name, (header, *lines) = next(iter(FILES.items()))
    for i in range(3):
        (tmp_path / f"{i}-{name}").write_text("\n".join([header, *lines * 200]) + "\n", encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        assert ingest_directory(spark, str(tmp_path)).count() == 3 * 400
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    (tmp_path / "empty.csv").write_text("")
    with pytest.raises(StationCsvError, match="empty.csv: missing time"):
        ingest_directory(spark, str(tmp_path))


def test_empty_directory_fails(spark, tmp_path):
    with pytest.raises(StationCsvError):
        ingest_directory(spark, str(tmp_path))
