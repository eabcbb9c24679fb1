"""Tests for batch job outputs, including failure recovery and idempotent reruns."""

from datetime import date, datetime
from functools import partial

import pytest

from balcao.jobs import dashboard, etl, monthly_table
from balcao.jobs.dashboard_input import CURATED_FORMATS, DashboardSales
from balcao.jobs.incremental import IncrementalLoader, Load, plan_loads
from balcao.jobs.revision_merge import RevisableSales, run_revision_merge
from balcao.operators.filters import Selection
from balcao.plans.upkeep import INCREMENTAL_LOAD_SQL, LOAD_CUTOFFS
from balcao.schema import (
    CURATED_SALES,
    INDEXED_SALES,
    RAW_SALES,
    SALE_REVISIONS,
    STORE_MONTHS,
    SchemaError,
)
from balcao.sources.folders import Folder
from balcao.sources.versions import resolve_current_path
from tests import awkward
from tests.awkward import make_sale
from tests.support import (
    assert_same_table,
    create_df,
    collect_sorted_rows,
    run_sql,
    stages_run,
    write_parquet,
)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def source_of(tmp_path):
    """Return a function that overwrites the raw sales file and returns its path."""
    return lambda *sales: write_parquet(tmp_path / "raw.parquet", sales, RAW_SALES)


def get_file_mtimes(folder, pattern="part-*"):
    return {path: path.stat().st_mtime_ns for path in folder.rglob(pattern)}


def stop(*_):
    raise OSError("power cut")


def test_etl_fails_before_writing_on_missing_column(spark, tmp_path, output):
    with pytest.raises(SchemaError, match="data_venda"):
        etl.run_sales_etl(
            spark, write_parquet(tmp_path / "other.parquet", [], STORE_MONTHS), output
        )
    assert not (tmp_path / "out").exists()


def test_strict_load_accepts_valid_delivery_and_rejects_invalid_dates(
    spark, tmp_path, source_of, output
):
    next_day = datetime(2024, 3, 6)
    source = source_of(
        make_sale(1),
        make_sale(2, data_venda=""),
        make_sale(3, data_venda="ontem", received_at=next_day),
    )
    assert collect_sorted_rows(
        etl.run_strict_load(spark, source, output, date(2024, 3, 5)), "row_id"
    ) == [(1,), (2,)]
    with pytest.raises(etl.DeliveryRejectedError, match="'ontem' in row 3"):
        etl.run_strict_load(spark, source, output, next_day.date())
    assert [path.name for path in (tmp_path / "out").iterdir()] == [
        "received_date=2024-03-05"
    ]


def test_reloading_a_day_overwrites_only_its_partition(spark, source_of, output):
    first_day = date(2024, 3, 5)
    second_day = date(2024, 3, 6)
    etl.run_strict_load(spark, source_of(make_sale(1)), output, first_day)
    for day in (second_day, first_day):
        etl.run_strict_load(
            spark,
            source_of(make_sale(2), make_sale(3, received_at=datetime(2024, 3, 6))),
            output,
            day,
        )
    assert collect_sorted_rows(
        etl.read_strict_loads(spark, output), "row_id", "received_date"
    ) == [(2, first_day), (3, second_day)]


def test_export_replaces_previous_output_and_keeps_duplicates(spark, source_of, output):
    source = source_of(make_sale(1), make_sale(2), make_sale(3, loja="Loja Sul"))
    assert etl.run_selection_export(spark, source, output).count() == 3
    exported_df = etl.run_selection_export(
        spark, source, output, Selection(store="Loja Orvalume")
    )
    assert exported_df.columns == CURATED_SALES.names[1:]
    assert collect_sorted_rows(exported_df, "loja") == [("Loja Orvalume",)] * 2


def test_overview_refresh_replaces_every_panel(spark, source_of, output):
    dashboard.refresh_overview(spark, source_of(make_sale(1, produto="Old")), output)
    panels_df = dashboard.refresh_overview(
        spark, source_of(make_sale(1, produto="New")), output, category="Móveis"
    )
    assert collect_sorted_rows(
        panels_df.where("item IN ('Old', 'New')"), "panel", "item"
    ) == [
        ("revenue_by_product", "New"),
        ("top_products_gross", "New"),
    ]


@pytest.mark.parametrize("source_format", CURATED_FORMATS)
def test_dashboard_reads_day_first_sales_from_every_curated_format(
    spark, tmp_path, source_of, output, source_format
):
    with pytest.raises(FileNotFoundError):
        DashboardSales(spark, output, source_format)
    source = source_of(
        make_sale(1, data_venda="03/04/2024 10:30:00", loja=" Loja Sul"),
        make_sale(2, data_venda="2024-04-03"),
    )
    empty_revisions = write_parquet(tmp_path / "none.parquet", [], SALE_REVISIONS)
    date_options = {"date_format": "dd/MM/yyyy"}
    writers = {
        "curated-csv": lambda: etl.run_sales_etl(spark, source, output, **date_options),
        "monthly": lambda: monthly_table.publish_monthly_table(
            spark, source, output, **date_options
        ),
        "incremental": lambda: IncrementalLoader(
            spark, source, output, **date_options
        ).load_until(datetime(2025, 1, 1)),
        "revised": lambda: run_revision_merge(
            spark, source, empty_revisions, output, **date_options
        ),
    }
    writers[source_format]()
    assert collect_sorted_rows(
        DashboardSales(spark, output, source_format).select(),
        "data_venda",
        "loja",
        "lucro_venda",
    ) == [
        (datetime(2024, 4, 3, 10, 30), "Loja Sul", 27.5),
        (None, "Loja Orvalume", 27.5),
    ]


def test_merged_correction_updates_panels_and_rerun_writes_nothing(
    spark, tmp_path, source_of, output
):
    correction = make_sale(
        1, quantidade=5, revision_id=1, revised_at=datetime(2025, 1, 1), cancelled=False
    )
    input_paths = source_of(make_sale(1), make_sale(2)), write_parquet(
        tmp_path / "revisions.parquet", [correction], SALE_REVISIONS
    )
    run_revision_merge(spark, *input_paths, output)
    paths_before_rerun = set((tmp_path / "out").rglob("*"))
    run_revision_merge(spark, *input_paths, output)
    panels_df = dashboard.refresh_overview(
        spark, output, str(tmp_path / "page"), source_format="revised"
    )
    assert collect_sorted_rows(
        panels_df.where("panel = 'monthly_revenue'"), "item", "metric_value"
    ) == [("2024-03-31", 250 + 100)]
    assert set((tmp_path / "out").rglob("*")) == paths_before_rerun


def test_data_page_is_complete_and_replaces_previous_version(
    spark, tmp_path, source_of, output
):
    sales = [
        *(make_sale(row_id) for row_id in range(30)),
        make_sale(30, loja="Loja Sul", data_venda=None),
    ]
    monthly_table.publish_monthly_table(
        spark, source_of(*sales), str(tmp_path / "table")
    )
    assert len(get_file_mtimes(tmp_path / "table")) == 2
    for store, expected_count in (("Loja Orvalume", 30), ("Todos", 0)):
        detail_df = dashboard.publish_data_page(
            spark, str(tmp_path / "table"), output, Selection(store=store)
        )
        assert (
            collect_sorted_rows(detail_df, "total_venda")
            == [("R$ 100.00",)] * expected_count
        )
        page_path = resolve_current_path(spark, output)
        assert (
            spark.read.csv(f"{page_path}/download", header=True).count()
            == expected_count
        )
        assert collect_sorted_rows(
            spark.read.parquet(f"{page_path}/figures"), "selected_rows", "total_rows"
        ) == [(expected_count, 31)]
        assert ("Loja Sul",) in collect_sorted_rows(
            spark.read.parquet(f"{page_path}/menus"), "option_value"
        )


def test_partially_failed_data_page_publish_keeps_previous_version(
    spark, source_of, output, monkeypatch
):
    publish = partial(
        dashboard.publish_data_page, spark, output=output, source_format="parquet"
    )
    publish(source_of(make_sale(1)))
    monkeypatch.setattr(dashboard, "write_csv", stop)
    with pytest.raises(OSError, match="power cut"):
        publish(source_of(make_sale(1), make_sale(2)))
    assert collect_sorted_rows(
        spark.read.parquet(resolve_current_path(spark, f"{output}/figures")),
        "selected_rows",
    ) == [(1,)]


def test_rebuilding_a_month_rewrites_only_its_partition(
    spark, tmp_path, source_of, output
):
    january_sale = make_sale(1, data_venda="2024-01-10")
    undated_sale = make_sale(2, data_venda="2024-03-99")
    monthly_table.publish_monthly_table(
        spark, source_of(january_sale, undated_sale, make_sale(3)), output
    )
    january_mtimes = get_file_mtimes(tmp_path / "out", "sale_month=2024-01/**/part-*")

    updated_source = source_of(
        january_sale | {"quantidade": 9}, make_sale(3), make_sale(4)
    )
    for month in ("2024-03", "undated"):
        monthly_table.rebuild_month(spark, updated_source, output, month)
    totals_df = monthly_table.compute_control_totals(
        monthly_table.read_monthly_table(spark, output)
    )
    assert collect_sorted_rows(
        totals_df, "sale_month", "row_count", "gross_revenue"
    ) == [("2024-01", 1, 100), ("2024-03", 2, 200)]
    assert (
        january_mtimes
        and get_file_mtimes(tmp_path / "out", "sale_month=2024-01/**/part-*")
        == january_mtimes
    )
    with pytest.raises(ValueError, match="not a month"):
        monthly_table.rebuild_month(spark, updated_source, output, "../2024-01")

    monthly_table.publish_monthly_table(
        spark, source_of(undated_sale, make_sale(5)), output
    )
    assert collect_sorted_rows(
        monthly_table.read_monthly_table(spark, output), "row_id"
    ) == [(2,), (5,)]


def test_incremental_load_resumes_from_failed_load(
    spark, awkward_dir, tmp_path, output, monkeypatch
):
    def make_loader():
        return IncrementalLoader(spark, str(awkward_dir / "raw_sales.parquet"), output)

    def fail_on_commit(folder, name, text, original_write=Folder.write_note):
        (stop if name.startswith("load-") else original_write)(folder, name, text)

    loads = plan_loads(LOAD_CUTOFFS, take_rest=True)
    make_loader().run(loads[:1])
    initial_mtimes = get_file_mtimes(tmp_path / "out")
    initial_count = make_loader().sales().count()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Folder, "write_note", fail_on_commit)
        make_loader().run(loads)
    assert make_loader().sales().count() == initial_count

    assert make_loader().run(loads) == loads[1:]
    assert make_loader().run(loads) == []
    assert initial_mtimes.items() <= get_file_mtimes(tmp_path / "out").items()
    assert collect_sorted_rows(make_loader().sales(), "row_id") == sorted(
        (row["row_id"],) for row in awkward.raw_sales()
    )
    assert_same_table(
        make_loader().history(), run_sql(INCREMENTAL_LOAD_SQL, awkward_dir)
    )


def test_failed_load_completes_before_load_with_later_cutoff(
    spark, source_of, output, monkeypatch
):
    loader = IncrementalLoader(
        spark,
        source_of(make_sale(1), make_sale(2, received_at=datetime(2024, 9, 1))),
        output,
    )
    april_cutoff = datetime(2024, 4, 1)
    october_cutoff = datetime(2024, 10, 1)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr("balcao.jobs.incremental.monthly_totals", stop)
        loader.load_until(april_cutoff)
    with pytest.raises(ValueError, match="must be finished first"):
        loader.run([Load(1, None, october_cutoff)])
    assert loader.load_until(october_cutoff) == plan_loads(
        [april_cutoff, october_cutoff]
    )
    assert collect_sorted_rows(loader.sales(), "row_id", "load_number") == [
        (1, 1),
        (2, 2),
    ]
    assert collect_sorted_rows(loader.monthly_revenue()) == [
        (date(2024, 3, 31), 2, 200)
    ]


def test_incremental_load_adds_late_arriving_sale_to_its_month_and_rejects_overlap(
    spark, source_of, output
):
    late_sale = make_sale(3, received_at=datetime(2024, 9, 1))
    loader = IncrementalLoader(
        spark,
        source_of(make_sale(1), make_sale(2, data_venda="2024-02-01"), late_sale),
        output,
    )
    for cutoff in (datetime(2024, 4, 1), datetime(2024, 4, 1), datetime(2024, 10, 1)):
        loader.load_until(cutoff)
    assert collect_sorted_rows(loader.monthly_revenue()) == [
        (date(2024, 2, 29), 1, 100),
        (date(2024, 3, 31), 2, 200),
    ]
    with pytest.raises(ValueError, match="doesn't continue"):
        loader.run([Load(3, datetime(2024, 9, 1), None)])


def test_revision_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path, output
):
    input_paths = (
        str(awkward_dir / f"{name}.parquet") for name in ("raw_sales", "sale_revisions")
    )
    single_batch_rows = collect_sorted_rows(
        run_revision_merge(spark, *input_paths, output)
    )

    table = RevisableSales(Folder(spark, str(tmp_path / "stepwise")))
    revisions = awkward.sale_revisions()
    table.create(create_df(spark, awkward.raw_sales(), INDEXED_SALES))
    table.merge(create_df(spark, revisions[100:], SALE_REVISIONS))
    for batch in (revisions[:100], revisions[50:]):
        table.merge(create_df(spark, batch, SALE_REVISIONS))
    assert collect_sorted_rows(table.read()) == single_batch_rows


def test_failed_merge_loses_no_data(spark, output):
    table = RevisableSales(Folder(spark, output))
    table.create(create_df(spark, [make_sale(1), make_sale(2)], INDEXED_SALES))
    revision_df = create_df(
        spark,
        [make_sale(1, revision_id=1, revised_at=datetime(2025, 1, 1), cancelled=True)],
        SALE_REVISIONS,
    )
    failing_df = revision_df.repartition(2).selectExpr(
        "* EXCEPT (loja)", "string(raise_error('power cut')) AS loja"
    )
    with pytest.raises(Exception, match="power cut"):
        table.merge(failing_df)
    assert collect_sorted_rows(table.read(), "row_id") == [(1,), (2,)]
    table.merge(revision_df)
    assert collect_sorted_rows(table.read(), "row_id") == [(2,)]


def test_create_and_merge_avoid_full_table_shuffle(spark, output):
    raw_df = (
        spark.range(1_000_000)
        .toDF("row_id")
        .crossJoin(create_df(spark, [make_sale(0)], INDEXED_SALES).drop("row_id"))
    )
    revision_fields = {"revised_at": datetime(2025, 1, 1), "cancelled": True}
    revisions = [
        make_sale(row_id, revision_id=row_id, **revision_fields)
        for row_id in range(0, 1_000_000, 1_000)
    ]
    table = RevisableSales(Folder(spark, output))
    with stages_run(spark) as stages:
        table.create(raw_df)
        table.merge(create_df(spark, revisions, SALE_REVISIONS))
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 10_000
    assert collect_sorted_rows(
        table.read().selectExpr("count(*)", "count_if(row_id % 1000 = 0)")
    ) == [(999_000, 0)]
