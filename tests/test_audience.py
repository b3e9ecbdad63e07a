from cadenza.plans import audience
from oracle import assert_same_rows, duck_rows


def test_account_sharing_matches_sql(spark, source_dir):
    assert_same_rows(audience.account_sharing_job(spark, source_dir), source_dir, audience.ACCOUNT_SHARING_SQL)


def test_sessions_that_overlap_over_days(spark):
    """Made-up sessions in minutes: one lasts for days and overlaps later ones, others only touch."""
    spans = [(1, 1, 0, 5000), (1, 2, 10, 20), (1, 3, 4000, 4100), (1, 4, 5000, 5100), (1, 5, 4050, 4060), (2, 1, 0, 10), (2, 2, 10, 20), (2, 3, 15, 15), (3, 1, 0, 5), (3, 2, 0, 5)]
    rows = [(user, session, minute * 60_000, f"town {session % 2}") for user, session, start, end in spans for minute in (start, end)]
    found = audience.account_sharing(spark.createDataFrame(rows, "user_id long, session_id int, ts long, location string"))
    assert sorted(tuple(row) for row in found.collect()) == [(1, 4, 3, 110 * 60_000, 2), (3, 2, 2, 5 * 60_000, 2)]


def test_estimates_of_distinct_listeners(spark, source_dir):
    found = {(row["last_date"], row["days"]): row["listeners_estimate"] for row in audience.distinct_listeners_any_range_job(spark, source_dir).collect()}
    exact = {(day, days): n for day, days, n in duck_rows(source_dir, audience.DISTINCT_LISTENERS_SQL)[1]}
    assert found.keys() == exact.keys()
    assert all(abs(found[key] - n) <= (2 if n < 40 else 0.05 * n) for key, n in exact.items())


def test_plays_cube_matches_sql(spark, source_dir):
    assert_same_rows(audience.plays_cube_job(spark, source_dir), source_dir, audience.PLAYS_CUBE_SQL)
