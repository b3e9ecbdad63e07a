import pytest

from cadenza.plans import quality
from oracle import assert_same_rows

JOBS = [
    (quality.audit_constraints_job, quality.AUDIT_CONSTRAINTS_SQL),
    (quality.audit_primary_keys_job, quality.AUDIT_PRIMARY_KEYS_SQL),
    (quality.audit_foreign_keys_job, quality.AUDIT_FOREIGN_KEYS_SQL),
    (quality.unmatched_plays_job, quality.UNMATCHED_PLAYS_SQL),
    (quality.duplicate_log_records_job, quality.DUPLICATE_LOG_RECORDS_SQL),
    (quality.dedupe_play_log_job, quality.DEDUPE_PLAY_LOG_SQL),
    (quality.late_arrivals_job, quality.LATE_ARRIVALS_SQL),
    (quality.artist_name_variants_job, quality.ARTIST_NAME_VARIANTS_SQL),
    (quality.ambiguous_song_matches_job, quality.AMBIGUOUS_SONG_MATCHES_SQL),
    (quality.match_rate_by_day_job, quality.MATCH_RATE_BY_DAY_SQL),
    (quality.reject_summary_job, quality.REJECT_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_quality_job_matches_sql(spark, source_dir, job, sql):
    assert_same_rows(job(spark, source_dir), source_dir, sql)


def test_dedupe_count_law(spark, source_dir):
    from cadenza.storage import read_source

    pl = read_source(spark, source_dir, "play_log")
    dups = quality.duplicate_log_records(pl).agg({"copies": "sum", "*": "count"}).first()
    extra = (dups[0] or 0) - dups[1]
    assert quality.dedupe_play_log_job(spark, source_dir).count() == pl.count() - extra
