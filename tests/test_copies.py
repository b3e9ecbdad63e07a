import pytest

from cadenza.operators.copies import distinct_rows, part_copies


@pytest.mark.parametrize("most_hashes", [100, 0])
def test_each_distinct_row_comes_once(spark, most_hashes):
    # Both rows with one null have the same hash, yet they differ.
    rows = [("a", None), (None, "a"), ("b", "c"), ("b", "c"), (None, None), (None, None), ("d", "e")]
    found = distinct_rows(spark.createDataFrame(rows, "x string, y string"), most_hashes)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(set(rows), key=str)


def test_rows_without_a_copy_are_not_shuffled(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, "c")], "x int, y string")
    single, others = part_copies(rows)
    assert sorted(row.x for row in single.collect()) == [2, 3]
    assert sorted(row.x for row in others.collect()) == [1, 1]
    assert "Exchange hashpartitioning" not in single._jdf.queryExecution().executedPlan().toString()
