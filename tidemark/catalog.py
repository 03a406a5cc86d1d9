"""Every feed job by name, for the command line and for schedulers that launch jobs by name."""

from __future__ import annotations

from tidemark.plans import cab, clicks, keyed, numbers, people, profit, ticks, words
from tidemark.streaming import jobs as streams

QUERIES = {
    "cab_top_destination": cab.cab_top_destination,
    "cab_avg_passengers_by_pickup": cab.cab_avg_passengers_by_pickup,
    "cab_avg_passengers_by_driver": cab.cab_avg_passengers_by_driver,
    "cab_typed_trips": cab.cab_typed_trips,
    "cab_driver_spellings": cab.cab_driver_spellings,
    "click_country_spellings": clicks.click_country_spellings,
    "person_place_inner_join": people.person_place_inner_join,
    "person_place_left_join": people.person_place_left_join,
    "person_place_right_join": people.person_place_right_join,
    "person_place_full_join": people.person_place_full_join,
    "person_typed_records": people.person_typed_records,
    "place_typed_records": people.place_typed_records,
    "person_duplicate_ids": people.person_duplicate_ids,
    "click_site_window_counts": clicks.click_site_window_counts,
    "click_site_window_avg_time": clicks.click_site_window_avg_time,
    "click_site_window_max_count": clicks.click_site_window_max_count,
    "click_site_window_min_count": clicks.click_site_window_min_count,
    "click_busiest_site_per_window": clicks.click_busiest_site_per_window,
    "click_late_windows": clicks.click_late_windows,
    "click_running_distinct_lines": clicks.click_running_distinct_lines,
    "click_running_distinct_users": clicks.click_running_distinct_users,
    "click_report": clicks.click_report,
    "click_landing_ingest": clicks.click_landing_ingest,
    "click_stream_ingest": streams.click_stream_ingest,
    "click_site_window_counts_stream": streams.click_site_window_counts_stream,
    "click_daily_site_summary": clicks.click_daily_site_summary,
    "click_approx_distinct_users": clicks.click_approx_distinct_users,
    "click_time_quantiles": clicks.click_time_quantiles,
    "click_user_sessions": clicks.click_user_sessions,
    "click_top_sites_per_day": clicks.click_top_sites_per_day,
    "click_line_quality_report": clicks.click_line_quality_report,
    "word_count": words.word_count,
    "word_running_count": streams.word_running_count,
    "number_typed_values": numbers.number_typed_values,
    "number_parity_routes": numbers.number_parity_routes,
    "iterate_to_target": numbers.iterate_to_target,
    "iterate_trace": numbers.iterate_trace,
    "keyed_typed_values": keyed.keyed_typed_values,
    "keyed_block_sum": keyed.keyed_block_sum,
    "keyed_block_reduce": keyed.keyed_block_reduce,
    "keyed_block_list": keyed.keyed_block_list,
    "keyed_running_distinct_values": keyed.keyed_running_distinct_values,
    "keyed_user_reduce": keyed.keyed_user_reduce,
    "keyed_stateful_emit": keyed.keyed_stateful_emit,
    "profit_typed_records": profit.profit_typed_records,
    "profit_running_sum": profit.profit_running_sum,
    "profit_running_min": profit.profit_running_min,
    "profit_running_max": profit.profit_running_max,
    "profit_running_min_by": profit.profit_running_min_by,
    "profit_running_max_by": profit.profit_running_max_by,
    "profit_running_avg": profit.profit_running_avg,
    "profit_running_aggregates": profit.profit_running_aggregates,
    "profit_count_trigger": profit.profit_count_trigger,
    "profit_tumbling_totals": profit.profit_tumbling_totals,
    "profit_monthly_totals": profit.profit_monthly_totals,
    "tick_typed_records": ticks.tick_typed_records,
    "tick_sliding_sum": ticks.tick_sliding_sum,
    "tick_session_sum": ticks.tick_session_sum,
    "tick_late_rows": ticks.tick_late_rows,
    "tick_tumbling_on_time_sum": streams.tick_tumbling_on_time_sum_stream,
    "tick_sliding_sum_on_time": ticks.tick_sliding_sum_on_time,
    "tick_session_sum_stream": streams.tick_session_sum_stream,
    "tick_tumbling_on_time_sum_batch": ticks.tick_tumbling_on_time_sum,
    "tick_sliding_sum_stream": streams.tick_sliding_sum_stream,
}

JOB_SETS = {
    "cab": cab.run_cab_jobs,
    "people": people.run_people_jobs,
    "words": words.run_word_count,
    "numbers": numbers.run_number_jobs,
    "keyed": keyed.run_keyed_jobs,
    "profit": profit.run_profit_jobs,
    "ticks": ticks.run_tick_jobs,
    "clicks": clicks.run_click_report,
    "click_ingest": clicks.run_click_ingest,
}
