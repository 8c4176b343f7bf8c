"""Tests for file-based shop jobs and reports with no SQL equivalent. All email addresses are synthetic."""

import math
from collections import Counter
from datetime import date

import pandas as pd
import pytest

from millrace.errors import RuleViolation
from millrace.plans.shop import (
    clicks,
    event_tables,
    order_tables,
    propensity,
    sales_files,
    users,
)
from millrace.plans.shop.expected_sql import DATED_ORDERS
from millrace.plans.shop.messages import load_raw_messages, compute_message_digests
from millrace.plans.shop.orders import write_product_flags
from millrace.plans.shop.refresh import refresh_shop
from millrace.sources.catalog import describe_table, create_scratch_database
from millrace.sources.datasets import load
from millrace.tables import Table
from tests.awkward_data import SALES_HEADER
from tests.support import (
    assert_matches_sql,
    to_sorted_rows,
    create_df,
    write_landing_file,
    rows,
    run_duckdb_query,
)

SALES_LINES = ["1| a@example.test |5|1|2.5|1|\"[{'item_id':'A|B'}]\"", "x||||3"]


@pytest.fixture
def name(spark) -> str:
    return f"{create_scratch_database(spark, 'test')}.files"


def test_load_raw_messages_preserves_bytes(spark, awkward_dir, tmp_path, table, name):
    messages_df = load(spark, awkward_dir, "click_messages")
    messages_df.write.json(str(tmp_path / "in"))
    load_raw_messages(str(tmp_path / "in"), name, table)
    assert rows(table.read()) == rows(messages_df)
    assert rows(
        compute_message_digests(table.read())
        .where("msg_offset = 6")
        .select("key_hex", "value_bytes")
    ) == [("", 0)]


def test_sales_files_load_with_schema_and_support_append(spark, tmp_path, table, name):
    input_dir = write_landing_file(
        tmp_path / "in put", "a.csv", SALES_HEADER, *SALES_LINES
    )
    sales_files.load_sales(input_dir, table)
    sales_files.register_sales(spark, name, input_dir)
    expected = [
        (1, " a@example.test ", 5, 1, 2.5, 1, "[{'item_id':'A|B'}]"),
        (None, None, None, None, 3.0, None, None),
    ]
    assert rows(table.read()) == expected
    assert rows(sales_files.append_and_compare(table.read(), name)) == [
        (1, 1, 2, 5.0),
        (None, 1, 2, 6.0),
    ]
    assert rows(spark.table(name)) == to_sorted_rows(expected * 2)


def test_registered_sales_return_null_for_invalid_numbers(spark, tmp_path, name):
    revenues = ["12d", "0x1p3", "NaN", "1e999", "", " 2.5 ", "-1e2"]
    lines = (
        f"{order_id}|a@example.test|5|1|{revenue}|1|[]"
        for order_id, revenue in enumerate(revenues)
    )
    sales_files.register_sales(
        spark, name, write_landing_file(tmp_path / "in", "a.csv", SALES_HEADER, *lines)
    )
    actual = spark.table(name).orderBy("order_id").collect()
    assert [row.purchase_revenue_in_usd for row in actual] == [None] * 5 + [2.5, -100.0]


def test_load_new_sales_skips_already_loaded_file_names(tmp_path, table):
    for file in ("a.csv", "b.csv", "a.csv"):
        sales_files.load_new_sales(
            write_landing_file(tmp_path / "in", file, SALES_HEADER, *SALES_LINES),
            table,
            str(tmp_path / "progress"),
        )
    assert rows(sales_files.summarize_loaded_files(table.read())) == [
        ("a.csv", 2, 5.5),
        ("b.csv", 2, 5.5),
    ]


def test_refresh_shop_is_idempotent(spark, awkward_dir, tmp_path):
    orders_dir = write_landing_file(
        tmp_path / "in", "a.csv", SALES_HEADER, *SALES_LINES
    )
    storage_dir = str(tmp_path / "shop")
    results = []
    for _ in range(2):
        report = rows(refresh_shop(spark, awkward_dir, orders_dir, storage_dir))
        results.append(
            [
                report,
                *(
                    rows(Table(spark, f"{storage_dir}/{row[0]}").read())
                    for row in report
                ),
            ]
        )
    assert results[0] == results[1]
    assert report == [
        ("events", 11, 4, 0, 15),
        ("orders", 7, 2, 0, 9),
        ("users", 7, 1, 1, 8),
    ]
    assert [len(table_rows) for table_rows in results[0][1:]] == [15, 9, 8]


def test_merge_user_feed_is_idempotent(spark, awkward_dir, table):
    users.overwrite_users(load(spark, awkward_dir, "shop_users"), table)
    first, second = (
        users.merge_user_feed(load(spark, awkward_dir, "users_dirty"), table)
        for _ in range(2)
    )
    assert (
        first.rows_inserted,
        first.rows_updated,
        second.rows_inserted,
        second.rows_updated,
    ) == (1, 1, 0, 0)
    assert first.paths == second.paths


def test_personal_data_is_tagged_and_overwritten_with_lineage(
    spark, awkward_dir, table, name
):
    for _ in range(2):
        published_df = users.publish_personal_data(
            load(spark, awkward_dir, "shop_users"), table, name
        )
    assert (
        rows(published_df.where("receipt_time IS NOT NULL").select("source_file"))
        == [("shop_users.parquet",)] * 7
    )
    assert "personal data" in describe_table(spark, name).comment
    assert all("/first_touch_date=" in file for file in published_df.inputFiles())


def test_merge_purchases_rejects_incorrect_purchase_date(spark, table):
    purchase_df = create_df(
        spark, [("1", "0", 1.0, date(2020, 6, 1))], order_tables.DATED_PURCHASE_SCHEMA
    )
    with pytest.raises(RuleViolation, match="purchase_date"):
        order_tables.merge_purchases(purchase_df, table)


def test_flagged_orders_are_counted(spark, awkward_dir, table):
    assert write_product_flags(load(spark, awkward_dir, "shop_orders"), table) == {
        "mattress": 2,
        "pillow": 5,
    }


def test_drop_table_retains_data_only_for_external_table(spark, any_dir):
    orders_df = load(spark, any_dir, "shop_orders")
    count = orders_df.count()
    assert rows(order_tables.managed_external_tables(spark, any_dir)) == [
        ("EXTERNAL", orders_df.columns, count, False, count),
        ("MANAGED", orders_df.columns, count, False, 0),
    ]


def test_contract_check_reports_name_and_type_mismatches(spark, awkward_dir):
    report_df = sales_files.table_contract_check(spark, awkward_dir)
    assert rows(report_df.where("NOT name_ok").select("column_no", "row_count")) == [
        (3, 7)
    ]
    assert rows(report_df.where("NOT type_ok").select("column_no")) == [
        (4,),
        (6,),
        (7,),
    ]


def test_file_stats_cover_every_order_date(spark, any_dir):
    stats_df = order_tables.table_file_stats(spark, any_dir)
    expected_sql = f"WITH {DATED_ORDERS} SELECT order_date, count(*) AS row_count FROM dated GROUP BY order_date"
    assert_matches_sql(
        stats_df.select("order_date", "row_count"), expected_sql, any_dir
    )
    assert stats_df.where(
        "file_count NOT BETWEEN 1 AND row_count OR total_bytes <= 0"
    ).isEmpty()


def test_compaction_preserves_row_and_user_counts(spark, any_dir, table):
    table.replace(load(spark, any_dir, "web_events").repartition(6))
    report_df = event_tables.compact_and_count(table)
    expected_sql = """SELECT make_timestamp(event_timestamp)::DATE AS event_date, count(*) AS row_count,
                     count(DISTINCT user_id) AS user_count FROM web_events GROUP BY 1"""
    assert_matches_sql(
        report_df.drop("files_before", "files_after"), expected_sql, any_dir
    )
    assert report_df.where("files_before != 6 OR files_after != 1").isEmpty()


def test_clustering_events_enables_data_skipping(spark, any_dir):
    _, events = run_duckdb_query(
        "SELECT user_id, event_timestamp FROM web_events", any_dir
    )
    file_stats = rows(event_tables.cluster_files_two_columns(spark, any_dir))
    assert (
        len({stats[0] for stats in file_stats})
        == len(file_stats)
        >= (32 if len(events) >= 1000 else 0)
    )
    assert sum(stats[1] for stats in file_stats) == len(events)
    for col_index in (0, 1):
        values = [event[col_index] for event in events if event[col_index] is not None]
        ranges = [stats[2 + 2 * col_index : 4 + 2 * col_index] for stats in file_stats]
        range_hits = sum(
            low < value < high
            for low, high in ranges
            if low is not None
            for value in values
        )
        assert range_hits <= 0.5 * len(file_stats) * len(events)


def test_table_preview_returns_subset_of_source_rows(spark, any_dir):
    _, events = run_duckdb_query(
        "SELECT user_id, event_timestamp, event_name, count(*) OVER () FROM web_events",
        any_dir,
    )
    preview_rows = rows(clicks.table_preview(spark, any_dir))
    assert len(preview_rows) == min(10, len(events))
    assert not Counter(preview_rows) - Counter(events)


def test_approx_distinct_counts_are_within_five_percent(spark, any_dir):
    profile = rows(clicks.profile_distinct_approx(spark, any_dir))
    assert len(profile) == 7
    for column, non_null_count, estimate in profile:
        _, [exact] = run_duckdb_query(
            f"SELECT count({column}), count(DISTINCT {column}) FROM web_events", any_dir
        )
        assert (non_null_count, estimate) == (
            exact[0],
            pytest.approx(exact[1], rel=0.05),
        )


def test_random_sample_returns_about_75_percent_of_rows(spark, data_dir):
    _, all_users = run_duckdb_query("SELECT user_id, email FROM shop_users", data_dir)
    sampled_users = rows(users.random_row_sample(spark, data_dir))
    assert not Counter(sampled_users) - Counter(all_users)
    assert abs(len(sampled_users) - 0.75 * len(all_users)) <= 3 * math.sqrt(
        len(all_users)
    )


def test_propensity_model_meets_holdout_auc_threshold(spark, larger_dir):
    scores = rows(propensity.purchase_propensity(spark, larger_dir))
    scored_pdf = pd.DataFrame(scores, columns=["id", "bought", "held", "score"])
    holdout_pdf = scored_pdf[scored_pdf.held]
    n_pos = holdout_pdf.bought.sum()
    n_neg = (~holdout_pdf.bought).sum()
    auc = (
        holdout_pdf.score.rank()[holdout_pdf.bought].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert len(holdout_pdf) >= 1000
    assert auc >= 0.75


def test_every_visitor_has_valid_propensity_score(spark, any_dir):
    scored_df = propensity.purchase_propensity(spark, any_dir)
    expected_sql = """SELECT user_id, count(*) FILTER (event_name = 'finalize') > 0 AS bought,
                         user_id[-1] IN ('0', '1') AS held_out
                  FROM web_events WHERE user_id IS NOT NULL GROUP BY user_id"""
    assert_matches_sql(
        scored_df.where("score BETWEEN 0 AND 1").drop("score"), expected_sql, any_dir
    )


def test_holdout_visitors_do_not_leak_into_training(spark):
    base_events = [("a2", "foam"), ("a2", "finalize"), ("b2", "press"), ("c0", "foam")]
    conflicting_holdout_events = [
        (f"{n}1", page) for n in range(20) for page in ("press", "finalize")
    ]
    schema = "user_id string, event_name string"
    scores = [
        {
            row[0]: row[-1]
            for row in rows(propensity.score_visitors(create_df(spark, events, schema)))
        }
        for events in (base_events, base_events + conflicting_holdout_events)
    ]
    assert scores[0] == pytest.approx({user: scores[1][user] for user in scores[0]})
    assert scores[1]["a2"] == scores[1]["c0"] > scores[1]["b2"]
