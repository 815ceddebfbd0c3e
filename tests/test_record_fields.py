"""The receiver's record as a table: one line per entry, read off the reading by number."""
from gridframes.operators.measurements import record_fields

SCHEMA = ("source_id string, pos long, ts timestamp, framesize int, idcode int, soc long, fraction int, time_quality int, "
          "pmu_pos int, format int, stat int, freq double, dfreq double, phasors array<struct<a:double,b:double>>, "
          "analogs array<double>, digitals array<int>")


def lines(spark, pmu_pos, phasors, analogs, digitals):
    # Made up for the test; format 0 means 16-bit numbers, which the receiver gives unsigned.
    reading = ("s", 0, None, 40, 7, 100, 513, 128, pmu_pos, 0, 0, -1.0, 2.0, phasors, analogs, digitals)
    return record_fields(spark.createDataFrame([reading], SCHEMA))


def test_every_entry_has_its_line(spark):
    rows = lines(spark, 1, [(1.0, -2.0), (3.0, 4.0)], [-5.0], [6, 7]).collect()
    assert [(r.key, r.item, r.part, r.num) for r in rows if r.text is None] == [
        ("FRAMESIZE", None, None, 40), ("IDCODE", None, None, 7), ("SOC", None, None, 100),
        ("FRACSEC", None, "last_byte", 1), ("FRACSEC", None, "first_bytes", (128 << 16) + 2 - (1 << 24)),
        ("1-FREQ", None, None, 65535), ("1-DFREQ", None, None, 2),
        ("1-PHASORS", 1, "a", 1), ("1-PHASORS", 1, "b", 65534), ("1-PHASORS", 2, "a", 3), ("1-PHASORS", 2, "b", 4),
        ("1-ANALOG", 1, None, 65531), ("1-DIGITAL", 1, None, 6), ("1-DIGITAL", 2, None, 7)]
    assert [(r.key, r.item, r.num) for r in rows if r.text is not None] == [("1-STAT", i, 0) for i in range(1, 7)]


def test_later_pmus_repeat_no_header_and_empty_lists_give_no_line(spark):
    keys = [r.key for r in lines(spark, 2, [], [], []).collect()]
    assert keys == ["2-STAT"] * 6 + ["2-FREQ", "2-DFREQ"]


def test_no_list_of_whole_entries_is_built(spark):
    plan = lines(spark, 1, [(1.0, 2.0)], [], [])._jdf.queryExecution().optimizedPlan().toString()
    assert "inline(" not in plan and "lambdafunction" not in plan
