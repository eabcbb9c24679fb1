"""Tests for the files written to shared storage when the overview dashboard is refreshed from stored sales."""

import csv
import gzip

from balcao.plans import upkeep
from balcao.sources.folders import make_unique_name
from balcao.sources.tables import read_table
from tests.support import assert_same_table, collect_sorted_rows, run_sql


def test_dashboard_refresh_writes_complete_gzip_export(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        upkeep, "scratch_path", lambda _, label: str(tmp_path / make_unique_name(label))
    )
    panels_df = upkeep.dashboard_refresh(spark, str(awkward_dir))
    assert_same_table(panels_df, run_sql(upkeep.DASHBOARD_REFRESH_SQL, awkward_dir))
    exported_ids = []
    for part_path in tmp_path.glob("curated-*/_runs/run-*/part-*"):
        with gzip.open(part_path, "rt", encoding="utf-8", newline="") as csv_file:
            exported_ids += [
                (int(sale["row_id"]),) for sale in csv.DictReader(csv_file)
            ]
    assert sorted(exported_ids) == collect_sorted_rows(
        read_table(spark, str(awkward_dir), "raw_sales"), "row_id"
    )
