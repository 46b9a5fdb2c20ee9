"""Tests for the stored output of batch jobs, including after failures and reruns."""

from datetime import date
from pathlib import Path

import pandas as pd
import pytest

from patronage.cli import main
from patronage.columns import CUSTOMER_UNIQUE_ID, PURCHASED_AT, INGEST_SEQ
from patronage.jobs import dashboard, erasure, ingest, marketing, monthly, publishing
from patronage.jobs.refresh import ScoringReport, refresh, score_stored_fact
from patronage.jobs.store import Store
from patronage.plans import history, rfm
from patronage.queries import etl
from patronage.queries.inputs import load_fact, load_filters
from patronage.sources.feeds import FEEDS, ORDERS, read_feed
from patronage.sources.filters import ReportFilter, SavedFilters
from patronage.sources.scratch import materialize
from patronage.sources.tables import RFM, MissingTableError, store_all
from tests import samples
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
)

SHOP_COUNTS = {
    "customers_clean": 8,
    "payments_agg": 11,
    "items_agg": 3,
    "orders_rfm": 10,
    "rfm": 6,
}
RFM_HEADER = f"{CUSTOMER_UNIQUE_ID},Recency,Frequency,Monetary,R_Score,F_Score,M_Score,RFM_Score,Segment"


@pytest.fixture(scope="module")
def fact(spark, shop_dir):
    return materialize(load_fact(spark, str(shop_dir), with_items=True))


@pytest.fixture
def csv_dir(tmp_path) -> Path:
    """Write the small shop feeds as CSV files in reverse column order and return the directory."""
    data_dir = tmp_path / "csv"
    data_dir.mkdir()
    for feed in FEEDS:
        feed_pdf = pd.DataFrame(samples.build_small_shop()[feed.table])
        feed_pdf[feed_pdf.columns[::-1]].to_csv(
            data_dir / f"{feed.table}.csv", index=False
        )
    return data_dir


def list_subfolders(path: Path) -> list[str]:
    return sorted(child.name for child in path.iterdir() if child.is_dir())


def list_files_by_folder(path: Path) -> dict[str, set[str]]:
    return {
        name: {file.name for file in (path / name).iterdir()}
        for name in list_subfolders(path)
    }


def read_csv_header(folder: Path) -> str:
    return next(folder.glob("*.csv")).read_text(encoding="utf-8").splitlines()[0]


def test_refresh_from_csv_files_equals_refresh_from_tables(
    spark, shop_dir, csv_dir, tmp_path
):
    result = etl.full_refresh(spark, str(csv_dir), str(tmp_path / "out"))
    assert_matches_sql(result, "full_refresh", shop_dir)
    assert read_csv_header(tmp_path / "out" / "rfm") == RFM_HEADER


def test_stage_failure_fails_refresh_and_rerun_recovers(spark, shop_dir, tmp_path):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(rfm, "score", lambda df: 1 / 0)
        refresh(spark, str(shop_dir), str(tmp_path))
    assert "rfm" not in list_subfolders(tmp_path)
    assert refresh(spark, str(shop_dir), str(tmp_path)) == SHOP_COUNTS
    stored_counts = {
        name: spark.read.parquet(str(tmp_path / name)).count() for name in SHOP_COUNTS
    }
    assert stored_counts == SHOP_COUNTS


def test_refresh_does_not_score_stale_fact_table(spark, shop_dir, empty_dir, tmp_path):
    assert "rfm" not in refresh(spark, str(empty_dir), str(tmp_path), score=False)
    counts = refresh(spark, str(shop_dir), str(tmp_path), save_fact=False)
    assert counts["rfm"] == 6 and "orders_rfm" not in counts


def test_scores_stored_fact_table(spark, shop_dir, tmp_path):
    fact_path = str(tmp_path / "orders_rfm")
    rfm_path = str(tmp_path / "new" / "folder" / "rfm")
    with pytest.raises(MissingTableError, match="orders_rfm"):
        score_stored_fact(spark, fact_path, rfm_path)
    refresh(spark, str(shop_dir), str(tmp_path), score=False, file_format="csv")
    assert score_stored_fact(spark, fact_path, rfm_path, "csv") == ScoringReport(10, 6)
    assert dict(RFM.read(spark, rfm_path).dtypes)["rfm_score"] == "string"


def test_dashboard_fails_without_rfm_table(spark, shop_dir, tmp_path):
    saved_filters = load_filters(spark, str(shop_dir))
    refresh(spark, str(shop_dir), str(tmp_path), score=False)
    with pytest.raises(MissingTableError, match="No complete rfm table"):
        dashboard.refresh_panels(
            spark, str(tmp_path), saved_filters, str(tmp_path / "panels")
        )


def test_exports_skip_empty_partitions_and_overwrite_previous_output(
    spark, shop_dir, fact, tmp_path
):
    dashboard.export_orders(fact, load_filters(spark, str(shop_dir)), str(tmp_path))
    assert list_subfolders(tmp_path) == [
        f"filter_id={filter_id}" for filter_id in (1, 2, 3, 5, 6)
    ]
    assert read_csv_header(tmp_path / "filter_id=3").endswith(
        "total_freight,order_date"
    )
    dashboard.export_orders(
        fact, SavedFilters.of(spark, ReportFilter(9)), str(tmp_path)
    )
    assert list_subfolders(tmp_path) == ["filter_id=9"]


def test_quarantine_routes_each_order_row_to_exactly_one_table(
    spark, rough_dir, tmp_path
):
    orders_df = read_feed(spark, str(rough_dir), ORDERS)
    valid_df, quarantined_df = ingest.quarantine_orders(
        orders_df, str(tmp_path)
    ).values()
    assert_same_rows(
        valid_df.select(INGEST_SEQ).union(quarantined_df.select(INGEST_SEQ)),
        orders_df.select(INGEST_SEQ),
    )
    assert dict(valid_df.dtypes)[PURCHASED_AT] == "timestamp_ntz"
    assert quarantined_df.drop("reasons").exceptAll(orders_df).isEmpty()


def test_contact_lists_exclude_control_groups(spark, rough_dir, tmp_path):
    scores_df = rfm.rfm_table(load_fact(spark, str(rough_dir)))
    audiences_df = marketing.export_campaigns(scores_df, str(tmp_path / "a"))
    assert list_subfolders(tmp_path / "a" / "contacts") == [
        "campaign=vip_reward",
        "campaign=win_back",
    ]
    contact_files = tmp_path.glob("a/contacts/*/*.csv")
    contacts_pdf = pd.concat(pd.read_csv(file, dtype=str) for file in contact_files)
    controls_pdf = pd.read_parquet(tmp_path / "a" / "control_groups")
    assert len(controls_pdf) and not set(controls_pdf[CUSTOMER_UNIQUE_ID]) & set(
        contacts_pdf[CUSTOMER_UNIQUE_ID]
    )
    repartitioned_audiences_df = marketing.export_campaigns(
        scores_df.repartition(5), str(tmp_path / "b")
    )
    assert_same_rows(repartitioned_audiences_df, audiences_df)


def test_overwriting_month_leaves_other_partitions_unchanged(spark, fact, tmp_path):
    path = str(tmp_path)
    monthly.write_fact_by_month(fact, path)
    files_before = list_files_by_folder(tmp_path)
    assert (
        monthly.overwrite_month(fact.where("order_id != 'o05'"), path, "2024-02") == 2
    )
    assert monthly.compact_month(spark, path, "2024-03") == 4
    changed_partitions = [
        name
        for name, files in list_files_by_folder(tmp_path).items()
        if files != files_before[name]
    ]
    assert changed_partitions == ["order_month=2024-02", "order_month=2024-03"]
    assert monthly.read_fact_by_month(spark, path).count() == 9


def test_date_range_prunes_month_partitions(spark, fact, tmp_path):
    monthly.write_fact_by_month(fact, str(tmp_path))
    for pruned_month in ("2024-01", "unknown"):
        # Add a corrupt file so the read fails unless this partition is pruned.
        (tmp_path / f"order_month={pruned_month}" / "damaged.parquet").write_text(
            "not parquet"
        )
    filtered_df = monthly.read_fact_by_month(
        spark, str(tmp_path), date(2024, 2, 29), date(2024, 3, 15)
    )
    assert collect_sorted_rows(filtered_df.select("order_id")) == [("o06",), ("o07",)]
    assert (
        monthly.read_fact_by_month(
            spark, str(tmp_path), start=date(2024, 3, 31)
        ).count()
        == 2
    )
    assert "PartitionFilters: [isnotnull(order_month" in get_physical_plan(filtered_df)


def test_backfill_writes_only_missing_and_requested_months(
    spark, shop_dir, fact, tmp_path
):
    january = date(2024, 1, 31)
    february = date(2024, 2, 29)
    march = date(2024, 3, 31)
    path = str(tmp_path)
    assert monthly.backfill_scores(fact.where(f"month({PURCHASED_AT}) = 1"), path) == [
        january
    ]
    assert monthly.backfill_scores(fact, path) == [february, march]
    files_before = list_files_by_folder(tmp_path)
    assert monthly.backfill_scores(fact, path) == []
    assert monthly.backfill_scores(fact, path, redo=[february]) == [february]
    changed_partitions = [
        name
        for name, files in list_files_by_folder(tmp_path).items()
        if files != files_before[name]
    ]
    assert changed_partitions == ["as_of_date=2024-02-29"]
    assert_same_rows(
        monthly.read_backfill(spark, path), history.MonthlyScores(fact).at()
    )


def test_segment_history_updates_incrementally_by_month(
    spark, shop_dir, fact, tmp_path
):
    monthly.update_history(
        Store(spark, str(tmp_path)), fact.where(f"month({PURCHASED_AT}) = 1")
    )
    store = Store(spark, str(tmp_path))
    assert_matches_sql(monthly.update_history(store, fact), "segment_history", shop_dir)
    assert not monthly.merge_month(
        store, history.MonthlyScores(fact).at(), date(2024, 3, 31)
    )
    assert_matches_sql(monthly.update_history(store, fact), "segment_history", shop_dir)


def test_recomputes_months_affected_by_late_rows(spark, rough_dir, tmp_path):
    full_fact_df = materialize(
        load_fact(spark, str(rough_dir)).where(f"{PURCHASED_AT} >= '2024-04-01'")
    )
    is_late = f"{PURCHASED_AT} >= '2024-08-15' OR ({PURCHASED_AT} >= '2024-07-01' AND {INGEST_SEQ} % 2 = 0)"
    path = str(tmp_path / "scores")
    store = Store(spark, str(tmp_path / "history"))
    monthly.backfill_scores(full_fact_df.where(f"NOT ({is_late})"), path)
    monthly.update_history(store, full_fact_df.where(f"NOT ({is_late})"))

    expected_scores_df = materialize(history.MonthlyScores(full_fact_df).at())
    assert monthly.backfill_scores(full_fact_df, path) == [
        date(2024, 7, 31),
        date(2024, 8, 31),
    ]
    assert_same_rows(monthly.read_backfill(spark, path), expected_scores_df)
    assert_same_rows(
        monthly.update_history(store, full_fact_df),
        history.build_segment_intervals(expected_scores_df),
    )
    commit_number = store.number
    monthly.update_history(store, full_fact_df)
    assert (
        monthly.backfill_scores(full_fact_df, path) == []
        and store.number == commit_number
    )


def test_backfill_clears_month_with_no_remaining_customers(spark, fact, tmp_path):
    monthly.backfill_scores(fact, str(tmp_path))
    after_january_df = fact.where(f"month({PURCHASED_AT}) > 1")
    monthly.backfill_scores(after_january_df, str(tmp_path))
    assert_same_rows(
        monthly.read_backfill(spark, str(tmp_path)),
        history.MonthlyScores(after_january_df).at(),
    )


def test_rejected_candidate_is_stored_but_not_published(spark, fact, tmp_path):
    store = Store(spark, str(tmp_path))
    scores_df = materialize(rfm.rfm_table(fact).where("recency IS NOT NULL"))
    publishing.publish_unchecked(store, scores_df)
    assert not publishing.publish_if_stable(
        store, scores_df.where(f"{CUSTOMER_UNIQUE_ID} != 'u3'")
    )
    assert collect_sorted_rows(
        store.read(publishing.AUDIT).where("NOT passed").select("check_name")
    ) == [("revenue",)]
    assert (
        store.read(publishing.LIVE).count(),
        store.read(publishing.CANDIDATE).count(),
    ) == (5, 4)
    # Dropping one low-spend customer out of five puts the drift exactly at the threshold.
    assert publishing.publish_if_stable(
        store, scores_df.where(f"{CUSTOMER_UNIQUE_ID} != 'u5'")
    )
    assert Store(spark, str(tmp_path)).read(publishing.LIVE).count() == 4


def test_interrupted_erasure_completes_on_rerun_and_preserves_orders(
    spark, shop_dir, tmp_path
):
    personal_data = erasure.PersonalData(spark, str(tmp_path))
    personal_data.copy_from(str(shop_dir))
    orders_before = collect_sorted_rows(
        personal_data.read("orders_rfm").drop(CUSTOMER_UNIQUE_ID)
    )
    metrics_before = collect_sorted_rows(
        personal_data.read("rfm").select(
            CUSTOMER_UNIQUE_ID, "recency", "frequency", "monetary"
        )
    )

    def fail_after_partial_write(tables, folder):
        if folder != str(tmp_path):
            return store_all(tables, folder)
        store_all({"orders_rfm": tables["orders_rfm"].limit(1)}, folder)
        raise KeyboardInterrupt

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(erasure, "store_all", fail_after_partial_write)
        personal_data.erase_inactive(max_recency=60)
    personal_data.copy_from(str(shop_dir))
    personal_data.erase_inactive(max_recency=60)

    assert (
        collect_sorted_rows(personal_data.read("orders_rfm").drop(CUSTOMER_UNIQUE_ID))
        == orders_before
    )
    assert [row[:4] for row in collect_sorted_rows(personal_data.read("rfm"))] == [
        row for row in metrics_before if row[0] != "u3"
    ]
    files = set(tmp_path.rglob("*.parquet"))
    assert not any(
        "u3" in pd.read_parquet(file)[CUSTOMER_UNIQUE_ID].values for file in files
    )
    personal_data.erase_inactive(max_recency=60)
    assert set(tmp_path.rglob("*.parquet")) == files


def test_feed_path_overrides_input_directory(
    spark, shop_dir, empty_dir, tmp_path, capsys
):
    override = f"--orders {empty_dir}/raw_orders.parquet"
    assert not main(
        f"refresh --input {shop_dir} {override} --output {tmp_path} --no-score".split()
    )
    stdout = capsys.readouterr().out
    assert "orders_rfm: 0 rows" in stdout and "customers_clean: 8 rows" in stdout


def test_cli_end_to_end_from_raw_files_to_exports(spark, csv_dir, tmp_path, capsys):
    def run_cli(command: str) -> str:
        assert main(command.split()) == 0
        return capsys.readouterr().out

    feed_args = " ".join(
        f"--{feed.name.replace('_', '-')} {csv_dir}/{feed.table}.csv" for feed in FEEDS
    )
    assert "orders_rfm: 10 rows" in run_cli(
        f"refresh {feed_args} --output {tmp_path} --no-score"
    )
    assert "wrote 6 people" in run_cli(
        f"score --input {tmp_path}/orders_rfm --output {tmp_path}/rfm"
    )
    report_args = f"--tables {tmp_path} --states SP --start 2024-01-01 --end 2024-01-31"
    assert "400.00" in run_cli(f"dashboard {report_args} --output {tmp_path}/panels")
    run_cli(f"export {report_args} --output {tmp_path}/exports")
    assert (
        read_csv_header(tmp_path / "exports" / "customers" / "filter_id=0")
        == RFM_HEADER
    )
    assert "voucher" in run_cli(
        f"query payment_mix --input {csv_dir} --output {tmp_path}"
    )
    assert "rfm_scoring:" in run_cli("list")


def test_cli_reports_missing_feed(spark, tmp_path, capsys):
    assert (
        main(["refresh", "--input", str(tmp_path), "--output", str(tmp_path / "out")])
        == 1
    )
    assert "customers feed was not found" in capsys.readouterr().err
