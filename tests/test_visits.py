"""The visit register on hand-made rows: repeats, resends and spelling variants."""

from __future__ import annotations

from datetime import datetime

from cohortlens.plans.visits import merge_delivery, read_register, stored_visits, visits_of

COLUMNS = "record_id long, ingested_at timestamp, site_id long, recorded_at timestamp, gender string, bmi double"
SEEN = datetime(2024, 1, 1)


def day(n: int) -> datetime:
    return datetime(2024, 1, n)


# Made up for the test: visit 1 is repeated and sent again as record 7; visit 2 differs in spelling only.
ROWS = [
    (1, day(3), 5, SEEN, " Female ", float("nan")),
    (1, day(3), 5, SEEN, " Female ", None),
    (7, day(9), 5, SEEN, " Female ", None),
    (2, day(4), 5, SEEN, "female", None),
    (3, day(5), 6, SEEN, " ", 20.5),
]
WANT = {
    (1, day(3), day(9), 2, "female", None),
    (2, day(4), day(4), 1, "female", None),
    (3, day(5), day(5), 1, None, 20.5),
}


def found(df) -> set[tuple]:
    rows = df.select("record_id", "first_ingested_at", "last_ingested_at", "n_records", "gender", "bmi").collect()
    assert len(rows) == len(set(rows))
    return {tuple(r) for r in rows}


def test_resent_visits_are_merged(spark):
    rows = visits_of(spark.createDataFrame(ROWS, COLUMNS), "record_id", "first_ingested_at", "gender", "bmi").collect()
    assert len(rows) == 3 and {tuple(r) for r in rows} == {(i, first, gender, bmi) for i, first, _, _, gender, bmi in WANT}


def test_nulls_in_different_columns_are_different_visits(spark):
    rows = [(1, day(1), 5, None, None, None), (2, day(1), None, None, None, 5.0), (3, day(1), None, None, "5", None)]
    assert visits_of(spark.createDataFrame(rows, COLUMNS), "site_id").count() == 3


def test_deliveries_in_any_order_give_the_same_register(spark, tmp_path):
    register = str(tmp_path / "register")
    for rows in (ROWS[2:4], ROWS[3:], ROWS[:2], ROWS[2:3]):
        merge_delivery(spark.createDataFrame(rows, COLUMNS), register)
        known = stored_visits(spark, register)
        assert known.count() == known.select("_visit0").distinct().count()
    assert found(read_register(spark, register)) == WANT


def test_an_incomplete_update_changes_nothing(spark, tmp_path):
    register = tmp_path / "register"
    merge_delivery(spark.createDataFrame(ROWS[:4], COLUMNS), str(register))
    merge_delivery(spark.createDataFrame(ROWS[4:], COLUMNS), str(register))
    # As if the second update had stopped before its end.
    (register / "update=1" / "_SUCCESS").unlink()
    assert {r[0] for r in found(read_register(spark, str(register)))} == {1, 2}
    merge_delivery(spark.createDataFrame(ROWS[4:], COLUMNS), str(register))
    assert found(read_register(spark, str(register))) == WANT


def test_stored_visits_are_read_without_a_shuffle(spark, tmp_path):
    register = str(tmp_path / "register")
    for rows in (ROWS[:4], ROWS[3:]):
        merge_delivery(spark.createDataFrame(rows, COLUMNS), register)
    plan = read_register(spark, register)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
    assert stored_visits(spark, register, {"1999_01"}) is None
