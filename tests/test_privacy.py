import glob
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from cadenza.plans import privacy, warehouse
from cadenza.storage import read_source, table_path, write_parquet
from oracle import normalize, duck_rows


def test_erased_listeners_are_in_no_file(spark, source_dir):
    base = tempfile.mkdtemp(prefix="cadenza-erase-")
    plays = read_source(spark, source_dir, "play_log")
    write_parquet(plays, table_path(base, "staging_events"))
    write_parquet(read_source(spark, source_dir, "user_snapshot"), table_path(base, "user_snapshot"))
    warehouse.build_star_schema(plays, read_source(spark, source_dir, "song_catalog"), base)
    gone = privacy.cancelled_listeners(plays)
    found = privacy.erase_listeners(spark, base, gone).collect()
    assert normalize(map(tuple, found)) == normalize(duck_rows(source_dir, privacy.ERASE_LISTENERS_SQL)[1])
    names = {row[0] for row in gone.collect()}
    assert names and any(row["removed"] for row in found)
    for path in glob.glob(os.path.join(base, "**", "*.parquet"), recursive=True):
        if "user_id" in pq.read_schema(path).names:
            assert not names & set(pq.read_table(path, columns=["user_id"])["user_id"].to_pylist())
    again = privacy.erase_listeners(spark, base, gone).collect()
    assert all(row["removed"] == 0 for row in again) and [row["kept"] for row in again] == [row["kept"] for row in found]
    assert not glob.glob(os.path.join(base, "erasing-*"))
    # A run that stopped while it replaced the table: only the copy is whole.
    copies = os.path.join(base, "erasing-stopped")
    write_parquet(spark.read.parquet(os.path.join(base, "dim_users")), os.path.join(copies, "dim_users"))
    shutil.move(os.path.join(base, "dim_users", "_SUCCESS"), os.path.join(base, "stopped"))
    with pytest.raises(ValueError):
        privacy.erase_listeners(spark, base, gone)
    assert privacy.erase_listeners(spark, base, gone, resume=copies).collect() == again
    assert os.path.exists(copies)


def test_tables_are_not_shuffled_to_find_the_erased(spark):
    table = spark.range(100).withColumnRenamed("id", "user_id")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plan = table.join(privacy._ids(table.where("user_id < 9")), "user_id", "left_anti")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert "BroadcastHashJoin" in plan
