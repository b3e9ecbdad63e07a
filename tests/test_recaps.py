import math

from pyspark.sql import functions as F

from cadenza.plans import recaps
from cadenza.storage import read_source
from oracle import assert_same_rows


def test_listener_recap_matches_sql(spark, source_dir):
    assert_same_rows(recaps.listener_recap_job(spark, source_dir), source_dir, recaps.LISTENER_RECAP_SQL)


def test_artist_payout_shares_match_sql(spark, source_dir):
    assert_same_rows(recaps.artist_payout_shares_job(spark, source_dir), source_dir, recaps.ARTIST_PAYOUT_SHARES_SQL)


def test_shares_of_a_month_add_up_to_one(spark, source_dir):
    months = recaps.artist_payout_shares_job(spark, source_dir).groupBy("month").agg(F.sum("payout_share").alias("whole")).collect()
    assert months and all(math.isclose(row["whole"], 1) for row in months)


def test_without_plays_there_is_nothing_to_review_or_pay(spark, source_dir):
    none, catalog = read_source(spark, source_dir, "play_log").limit(0), read_source(spark, source_dir, "song_catalog")
    assert recaps.listener_recap(none).count() == recaps.artist_payout_shares(none, catalog).count() == 0
