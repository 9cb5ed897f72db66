import pytest
from levelwatch.sources import station_csv as S

# Made-up export directory for the test: reordered and padded headers, the
# value_no_errors alias, a file without frozen_high, a quoted note with commas,
# and files that are not station CSVs.
FILES = [
    ("a b+c.v1.csv", " level ,time, raw_value ,value_no_errors,depth_s,man_remove,ffill,stamp,outbound,frozen,outlier,note"),
    ("north.csv", "time,raw_value,value_no_err,man_remove,ffill,stamp,outbound,frozen,outlier,depth_s,level,frozen_high"),
    ("README.txt", "station readings exported nightly"),
    ("Gauge-Q.CSV", "time,level,raw_value"),
    ("north.csv.bak", "time,level"),
]
LINES = [
    ("a b+c.v1.csv", 1, '1.5,2024-01-01 00:00:00,1500,1.5,1.4, true ,TRUE,1,FALSE,0,yes,"gull, on mast"'),
    ("a b+c.v1.csv", 2, 'NA,2024-01-01 01:00:00+01:00,abc,NaN,2.0,1.0,,0,0,0,0,'),
    ("a b+c.v1.csv", 3, '2.5,junk,1,1,1,0,0,0,0,0,0,'),
    ("a b+c.v1.csv", 4, '3.0,2024-01-01T00:10:00Z,-,,3.1,0,0,0,0,0,0,'),
    ("north.csv", 1, "2024-01-01 00:02:00,10,1.0,0,0,0,0,0,0,1.1,1.0,true"),
    ("north.csv", 2, "2024-01-01 00:01:00,10,1.0,0,0,0,0,0,0,1.1,1.0,false"),
    ("README.txt", 1, "nothing"),
]


@pytest.fixture()
def export(spark):
    files = spark.createDataFrame(FILES, "file_name string, header_line string")
    lines = spark.createDataFrame(LINES, "file_name string, line_no long, line_text string")
    return files, lines


def test_listing(export):
    rows = {r.file_name: r for r in S.station_file_listing(*export).collect()}
    assert rows["a b+c.v1.csv"].station_id == "a b+c.v1" and rows["a b+c.v1.csv"].data_lines == 4
    assert not rows["Gauge-Q.CSV"].is_station_csv and rows["Gauge-Q.CSV"].station_id is None
    assert not rows["north.csv.bak"].is_station_csv and rows["north.csv.bak"].data_lines == 0


def test_header_contract(export):
    rows = {r.file_name: r for r in S.header_contract(export[0]).collect()}
    assert set(rows) == {"a b+c.v1.csv", "north.csv"}
    assert rows["a b+c.v1.csv"].valid and rows["a b+c.v1.csv"].extra_columns == ["note"]
    assert not rows["a b+c.v1.csv"].has_frozen_high and rows["north.csv"].has_frozen_high


def test_ingest_values(export):
    rows = S.ingest_station_tables(*export).orderBy("station_id", "time").collect()
    abc = [r for r in rows if r.station_id == "a b+c.v1"]
    assert len(abc) == 3  # the 'junk' time is dropped
    first, second, third = abc
    assert (first.level, first.raw_value, first.man_remove, first.ffill, first.stamp, first.outlier) == (
        1.5, 1500.0, 1, 1, 1, 0)
    # '+01:00' is converted to UTC; NA, abc and NaN become NULL; '1.0' and blank flags give 0
    assert second.time == first.time and second.level is None and second.raw_value is None
    assert second.value_no_err is None and second.man_remove == 0 and second.frozen_high == 0
    assert third.raw_value is None and third.value_no_err is None and third.depth_s == 3.1
    north = [r for r in rows if r.station_id == "north"]
    assert [r.frozen_high for r in north] == [0, 1]


def test_missing_required_column_names_file(spark):
    files = spark.createDataFrame([("x.csv", "time,raw_value,value_no_err,man_remove,ffill,stamp,outbound,"
                                              "frozen,outlier,depth_s")], "file_name string, header_line string")
    lines = spark.createDataFrame([("x.csv", 1, "2024-01-01 00:00:00,1,1,0,0,0,0,0,0,1")],
                                  "file_name string, line_no long, line_text string")
    with pytest.raises(S.StationCsvError, match=r"x\.csv: missing level"):
        S.ingest_station_tables(files, lines)


def test_no_station_csv(spark):
    files = spark.createDataFrame([("README.txt", "hello")], "file_name string, header_line string")
    lines = spark.createDataFrame([], "file_name string, line_no long, line_text string")
    with pytest.raises(S.StationCsvError, match="no station CSV"):
        S.ingest_station_tables(files, lines)


def test_dropped_lines_and_flags(export):
    dropped = S.dropped_time_lines(*export).collect()
    assert [(r.file_name, r.line_no, r.time_text) for r in dropped] == [("a b+c.v1.csv", 3, "junk")]
    flags = {(r.flag, r.raw_text): (r.value, r.occurrences) for r in S.normalize_flag_values(*export).collect()}
    assert flags[("man_remove", " true ")] == (1, 1)
    assert flags[("man_remove", "1.0")] == (0, 1)
    assert flags[("outlier", "yes")] == (0, 1)
    assert flags[("ffill", "")] == (0, 1)
    assert ("frozen_high", "true") in flags and ("frozen_high", "") not in flags


def test_parse_failures_and_late_lines(export):
    fails = {(r.station_id, r.measurement): (r.blank_fields, r.bad_fields)
             for r in S.measurement_parse_failures(*export).collect()}
    assert fails[("a b+c.v1", "raw_value")] == (0, 2)
    assert fails[("a b+c.v1", "value_no_err")] == (1, 1)
    assert fails[("a b+c.v1", "level")] == (0, 1)
    late = S.out_of_order_lines(*export).collect()
    assert [(r.file_name, r.line_no, r.lag_seconds) for r in late] == [("north.csv", 2, 60.0)]


def test_generated_code_is_short_enough_to_be_compiled(spark, export):
    """Java runs methods of more than 8,000 bytes of code uncompiled, many times slower."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # only then the whole plan is known before it runs
    try:
        plan = S.ingest_station_tables(*export)._jdf.queryExecution().executedPlan()
        debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
        stages = debug.codegenStringSeq(plan)
        sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sizes and max(sizes) < 8000
