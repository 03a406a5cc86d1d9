"""Each feed job equals the DuckDB SQL that states its result, on whole test tables.

The jobs run over the sf0.01 tables and over the odd tables (nulls, repeated rows and keys).
Jobs built on running scans run a second time with tiny order ranges, so the range-split path
(local windows, per-range totals, carries joined back) is checked on real data as well.
"""

from __future__ import annotations

import os

import pytest
from conftest import assert_same_rows, data_root

from tidemark.plans import cab, clicks, keyed, numbers, people, profit, ticks, words
from tidemark.streaming import jobs as streams

CASES = {
    "cab_top_destination": (cab.cab_top_destination, cab.CAB_TOP_DESTINATION_SQL),
    "cab_avg_passengers_by_pickup": (cab.cab_avg_passengers_by_pickup, cab.CAB_AVG_PASSENGERS_BY_PICKUP_SQL),
    "cab_avg_passengers_by_driver": (cab.cab_avg_passengers_by_driver, cab.CAB_AVG_PASSENGERS_BY_DRIVER_SQL),
    "cab_typed_trips": (cab.cab_typed_trips, cab.CAB_TYPED_TRIPS_SQL),
    "cab_driver_spellings": (cab.cab_driver_spellings, cab.CAB_DRIVER_SPELLINGS_SQL),
    "click_country_spellings": (clicks.click_country_spellings, clicks.CLICK_COUNTRY_SPELLINGS_SQL),
    "person_place_inner_join": (people.person_place_inner_join, people.PERSON_PLACE_INNER_JOIN_SQL),
    "person_place_left_join": (people.person_place_left_join, people.PERSON_PLACE_LEFT_JOIN_SQL),
    "person_place_right_join": (people.person_place_right_join, people.PERSON_PLACE_RIGHT_JOIN_SQL),
    "person_place_full_join": (people.person_place_full_join, people.PERSON_PLACE_FULL_JOIN_SQL),
    "person_typed_records": (people.person_typed_records, people.PERSON_TYPED_RECORDS_SQL),
    "place_typed_records": (people.place_typed_records, people.PLACE_TYPED_RECORDS_SQL),
    "person_duplicate_ids": (people.person_duplicate_ids, people.PERSON_DUPLICATE_IDS_SQL),
    "click_site_window_counts": (clicks.click_site_window_counts, clicks.CLICK_SITE_WINDOW_COUNTS_SQL),
    "click_site_window_avg_time": (clicks.click_site_window_avg_time, clicks.CLICK_SITE_WINDOW_AVG_TIME_SQL),
    "click_site_window_max_count": (clicks.click_site_window_max_count, clicks.CLICK_SITE_WINDOW_MAX_COUNT_SQL),
    "click_site_window_min_count": (clicks.click_site_window_min_count, clicks.CLICK_SITE_WINDOW_MIN_COUNT_SQL),
    "click_busiest_site_per_window": (clicks.click_busiest_site_per_window,
                                      clicks.CLICK_BUSIEST_SITE_PER_WINDOW_SQL),
    "click_late_windows": (clicks.click_late_windows, clicks.CLICK_LATE_WINDOWS_SQL),
    "click_running_distinct_lines": (clicks.click_running_distinct_lines, clicks.CLICK_RUNNING_DISTINCT_LINES_SQL),
    "click_running_distinct_users": (clicks.click_running_distinct_users, clicks.CLICK_RUNNING_DISTINCT_USERS_SQL),
    "click_report": (clicks.click_report, clicks.CLICK_REPORT_SQL),
    "click_landing_ingest": (clicks.click_landing_ingest, clicks.CLICK_LANDING_INGEST_SQL),
    "click_daily_site_summary": (clicks.click_daily_site_summary, clicks.CLICK_DAILY_SITE_SUMMARY_SQL),
    "click_user_sessions": (clicks.click_user_sessions, clicks.CLICK_USER_SESSIONS_SQL),
    "click_top_sites_per_day": (clicks.click_top_sites_per_day, clicks.CLICK_TOP_SITES_PER_DAY_SQL),
    "click_line_quality_report": (clicks.click_line_quality_report, clicks.CLICK_LINE_QUALITY_REPORT_SQL),
    "word_count": (words.word_count, words.WORD_COUNT_SQL),
    "word_running_count_batch": (words.word_running_count_batch, words.WORD_RUNNING_COUNT_SQL),
    "number_typed_values": (numbers.number_typed_values, numbers.NUMBER_TYPED_VALUES_SQL),
    "number_parity_routes": (numbers.number_parity_routes, numbers.NUMBER_PARITY_ROUTES_SQL),
    "iterate_to_target": (numbers.iterate_to_target, numbers.ITERATE_TO_TARGET_SQL),
    "iterate_trace": (numbers.iterate_trace, numbers.ITERATE_TRACE_SQL),
    "keyed_typed_values": (keyed.keyed_typed_values, keyed.KEYED_TYPED_VALUES_SQL),
    "keyed_block_sum": (keyed.keyed_block_sum, keyed.KEYED_BLOCK_SUM_SQL),
    "keyed_block_reduce": (keyed.keyed_block_reduce, keyed.KEYED_BLOCK_REDUCE_SQL),
    "keyed_block_list": (keyed.keyed_block_list, keyed.KEYED_BLOCK_LIST_SQL),
    "keyed_running_distinct_values": (keyed.keyed_running_distinct_values, keyed.KEYED_RUNNING_DISTINCT_VALUES_SQL),
    "keyed_user_reduce": (keyed.keyed_user_reduce, keyed.KEYED_USER_REDUCE_SQL),
    "keyed_stateful_emit": (keyed.keyed_stateful_emit, keyed.KEYED_STATEFUL_EMIT_SQL),
    "profit_typed_records": (profit.profit_typed_records, profit.PROFIT_TYPED_RECORDS_SQL),
    "profit_running_sum": (profit.profit_running_sum, profit.PROFIT_RUNNING_SUM_SQL),
    "profit_running_min": (profit.profit_running_min, profit.PROFIT_RUNNING_MIN_SQL),
    "profit_running_max": (profit.profit_running_max, profit.PROFIT_RUNNING_MAX_SQL),
    "profit_running_min_by": (profit.profit_running_min_by, profit.PROFIT_RUNNING_MIN_BY_SQL),
    "profit_running_max_by": (profit.profit_running_max_by, profit.PROFIT_RUNNING_MAX_BY_SQL),
    "profit_running_avg": (profit.profit_running_avg, profit.PROFIT_RUNNING_AVG_SQL),
    "profit_running_aggregates": (profit.profit_running_aggregates, profit.PROFIT_RUNNING_AGGREGATES_SQL),
    "profit_count_trigger": (profit.profit_count_trigger, profit.PROFIT_COUNT_TRIGGER_SQL),
    "profit_tumbling_totals": (profit.profit_tumbling_totals, profit.PROFIT_TUMBLING_TOTALS_SQL),
    "profit_monthly_totals": (profit.profit_monthly_totals, profit.PROFIT_MONTHLY_TOTALS_SQL),
    "tick_typed_records": (ticks.tick_typed_records, ticks.TICK_TYPED_RECORDS_SQL),
    "tick_sliding_sum": (ticks.tick_sliding_sum, ticks.TICK_SLIDING_SUM_SQL),
    "tick_session_sum": (ticks.tick_session_sum, ticks.TICK_SESSION_SUM_SQL),
    "tick_late_rows": (ticks.tick_late_rows, ticks.TICK_LATE_ROWS_SQL),
    "tick_tumbling_on_time_sum": (ticks.tick_tumbling_on_time_sum, ticks.TICK_TUMBLING_ON_TIME_SUM_SQL),
    "tick_sliding_sum_on_time": (ticks.tick_sliding_sum_on_time, ticks.TICK_SLIDING_SUM_ON_TIME_SQL),
    "word_running_count": (streams.word_running_count, words.WORD_RUNNING_COUNT_SQL),
    "click_stream_ingest": (streams.click_stream_ingest, streams.CLICK_STREAM_INGEST_SQL),
    "click_site_window_counts_stream": (streams.click_site_window_counts_stream,
                                        clicks.CLICK_SITE_WINDOW_COUNTS_SQL),
    "tick_tumbling_on_time_sum_stream": (streams.tick_tumbling_on_time_sum_stream,
                                         ticks.TICK_TUMBLING_ON_TIME_SUM_SQL),
    "tick_sliding_sum_stream": (streams.tick_sliding_sum_stream, ticks.TICK_SLIDING_SUM_ON_TIME_SQL),
}

# Jobs whose work runs through the range-split running scan.
SCANNED = [
    "click_running_distinct_lines", "click_running_distinct_users", "click_report", "click_user_sessions",
    "word_running_count_batch", "keyed_block_sum", "keyed_block_list", "keyed_running_distinct_values",
    "profit_running_sum", "profit_running_min_by", "profit_running_max_by", "profit_running_avg",
    "profit_running_aggregates", "profit_count_trigger", "tick_session_sum", "tick_late_rows",
    "tick_tumbling_on_time_sum", "tick_sliding_sum_on_time", "word_running_count", "tick_tumbling_on_time_sum_stream",
]


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_sf001(spark, sf001, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_odd(spark, odd, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd), odd, sql)


@pytest.fixture
def tiny_ranges(spark):
    spark.conf.set("tidemark.scan.rowsPerRange", "300")
    yield
    spark.conf.unset("tidemark.scan.rowsPerRange")


@pytest.mark.parametrize("name", SCANNED)
def test_range_split_matches_sql(spark, tiny_ranges, name):
    data_dir = os.path.join(data_root(), "sf0.01")
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir), data_dir, sql)


@pytest.fixture
def salted_joins(spark):
    spark.conf.set("tidemark.join.hotKeyRows", "50")
    spark.conf.set("tidemark.join.hotKeySample", "1.0")
    yield
    spark.conf.unset("tidemark.join.hotKeyRows")
    spark.conf.unset("tidemark.join.hotKeySample")


@pytest.mark.parametrize("name", ["person_place_inner_join", "person_place_left_join", "person_place_right_join",
                                  "person_place_full_join"])
def test_salted_joins_match_sql(spark, salted_joins, name):
    data_dir = os.path.join(data_root(), "sf0.01")
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir), data_dir, sql)
