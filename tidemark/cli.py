"""Run a job by name and write its result as a Parquet table.

    python -m tidemark <job> --tables <folder> --out <folder> [--master local[*]]

``--tables`` holds ``<table>.parquet`` inputs.  The result goes to
``<out>/<job>``; jobs with side outputs (quarantined lines, set-aside rows,
dropped rows, routed tokens) write them beside it.  Stream jobs keep their
checkpoints below ``spark.checkpoint.dir``, or in the folder given as ``--work``,
where a later run resumes them.
"""

from __future__ import annotations

import argparse
from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import (approx, clickstream, custom, event_time, firing, hot_items, ingest,
                            late_data, models, pairs, users, words)
from tidemark.session import build_session
from tidemark.sources.tables import behavior_feed, text_lines, user_behavior
from tidemark.streaming import feed as stream_feed
from tidemark.streaming import running, watermarked
from tidemark.streaming import text as stream_text
from tidemark.streaming import accumulate, keyed, native, revised

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "csv_scan": ingest.csv_scan,
    "filter_behavior": hot_items.views,
    "event_times": event_time.event_times,
    "line_stream": stream_text.line_stream_stamped,
    "hot_items_hourly": hot_items.hot_items_hourly,
    "hot_items_top3": hot_items.hot_items_top3,
    "hot_items_report": hot_items.hot_items_report,
    "hot_items_sliding": hot_items.hot_items_sliding,
    "hot_items_daily_top10": hot_items.hot_items_daily_top10,
    "hot_categories_hourly_top3": hot_items.hot_categories_hourly_top3,
    "category_top_items_daily": hot_items.category_top_items_daily,
    "conversion_funnel_daily": clickstream.conversion_funnel_daily,
    "item_conversion_rate": clickstream.item_conversion_rate,
    "user_daily_activity": clickstream.user_daily_activity,
    "trending_items_hourly": clickstream.trending_items_hourly,
    "item_distinct_users_hourly": clickstream.item_distinct_users_hourly,
    "user_burst_peaks": clickstream.user_burst_peaks,
    "repeat_buyers": clickstream.repeat_buyers,
    "hourly_view_anomalies": clickstream.hourly_view_anomalies,
    "user_sessions": clickstream.user_sessions,
    "session_funnel": clickstream.session_funnel,
    "active_users_daily": users.active_users_daily,
    "user_retention_cohorts": users.user_retention_cohorts,
    "purchase_journeys": users.purchase_journeys,
    "next_items_viewed": users.next_items_viewed,
    "user_segments_kmeans": models.user_segments_kmeans,
    "buy_propensity_model": models.buy_propensity_model,
    "view_forecast_hourly": models.view_forecast_hourly,
    "channel_keywords": words.channel_keywords,
    "on_time_accuracy_hourly": late_data.on_time_accuracy_hourly,
    "format_event_time": event_time.format_event_time,
    "event_time_alignment": event_time.event_time_alignment,
    "keyed_map": pairs.keyed_map,
    "rolling_sum": pairs.rolling_sum,
    "rolling_reduce": pairs.rolling_reduce,
    "rolling_min_by": pairs.rolling_min_by,
    "rolling_ewma": pairs.rolling_ewma,
    "pair_key_totals": pairs.pair_key_totals,
    "line_tokens": words.line_tokens,
    "route_word_lengths": words.route_word_lengths,
    "word_count_batch": words.word_count_batch,
    "word_count_by_channel": words.word_count_by_channel,
    "top_words_hourly": words.top_words_hourly,
    "window_word_map": words.window_word_map,
    "text_line_stats": words.text_line_stats,
    "short_word_running_count": words.short_word_running_count,
    "behavior_csv_ingest": ingest.behavior_csv_ingest,
    "feed_file_audit": ingest.feed_file_audit,
    "hot_items_from_feed": ingest.hot_items_from_feed,
    "behavior_clean": ingest.behavior_clean,
    "behavior_dedup": ingest.behavior_dedup,
    "late_row_audit": late_data.late_row_audit,
    "hot_items_bounded_watermark": late_data.hot_items_bounded_watermark,
    "hot_items_late_updates": late_data.hot_items_late_updates,
    "late_arrival_stats": late_data.late_arrival_stats,
    "behavior_every_n": firing.behavior_every_n,
    "behavior_every_n_purge": firing.behavior_every_n_purge,
    "hot_items_feed": firing.hot_items_feed,
    "hot_items_feed_purge": firing.hot_items_feed_purge,
    "item_count_delay_fire": firing.item_count_delay_fire,
    "hot_items_early_results": firing.hot_items_early_results,
    "word_count_windowed": stream_text.word_count_windowed_stream,
    "hot_items_hourly_stream": watermarked.hot_items_hourly_stream,
    "hot_items_bounded_watermark_stream": watermarked.hot_items_bounded_watermark_stream,
    "behavior_feed_ingest_stream": stream_feed.behavior_feed_ingest_stream,
    "hot_items_top3_stream": watermarked.hot_items_top3_stream,
    "behavior_stream_dedup": watermarked.behavior_stream_dedup,
    "user_sessions_stream": watermarked.user_sessions_stream,
    "rolling_sum_stream": running.rolling_sum_stream,
    "rolling_reduce_stream": running.rolling_reduce_stream,
    "rolling_min_by_stream": running.rolling_min_by_stream,
    "hot_items_feed_stream": running.hot_items_feed_stream,
    "hot_items_feed_purge_stream": running.hot_items_feed_purge_stream,
    "hot_items_late_updates_stream": revised.hot_items_late_updates_stream,
    "item_count_delay_fire_stream": revised.item_count_delay_fire_stream,
    "abandoned_carts": revised.abandoned_carts,
    "short_word_running_count_stream": running.short_word_running_count_stream,
    "text_stream_ingest": stream_text.text_stream_ingest,
    "keyed_state_timers": keyed.keyed_state_timers,
    "user_active_minutes_stream": accumulate.user_active_minutes_stream,
    "hot_items_hourly_native": native.hot_items_hourly_native,
    "item_distinct_users_approx": approx.item_distinct_users_approx,
    "heavy_hitter_items_approx": approx.heavy_hitter_items_approx,
    "item_view_quantiles_approx": approx.item_view_quantiles_approx,
    "vocabulary_size_approx": approx.vocabulary_size_approx,
    "top_words_approx": approx.top_words_approx,
    "custom_row_function": custom.custom_row_function,
    "custom_flat_map": custom.custom_flat_map,
    "custom_window_accumulator": custom.custom_window_accumulator,
    "user_item_state_merge": custom.user_item_state_merge,
    "user_profile_upsert": custom.user_profile_upsert,
    "view_count_upsert": custom.view_count_upsert,
    "view_counts_top_n": custom.view_counts_top_n,
}


def _side_outputs(spark: SparkSession, job: str, tables: str, out: str) -> None:
    """Write the side outputs of the jobs that have them."""
    if job == "late_row_audit":
        late_data.write_row_audit(late_data.late_row_audit(spark, tables), f"{out}/{job}_sides")
    elif job == "behavior_clean":
        ingest.write_clean(user_behavior(spark, tables), f"{out}/{job}_sides")
    elif job in ("behavior_csv_ingest", "hot_items_from_feed"):
        ingest.write_feed_results(spark, behavior_feed(spark, tables), f"{out}/{job}_sides")
    elif job == "route_word_lengths":
        words.write_routes(words.route_word_lengths(spark, tables), f"{out}/{job}_routes")
    elif job == "short_word_running_count":
        words.write_routes(words.long_word_routes(text_lines(spark, tables)),
                           f"{out}/{job}_routes")


def run(spark: SparkSession, job: str, tables: str, out: str, work: str | None = None) -> str:
    """Run ``job`` over ``tables`` and write its result below ``out``; returns the path.

    ``work`` is the folder that a stream job keeps its progress in.
    """
    result = JOBS[job](spark, tables, work) if work else JOBS[job](spark, tables)
    path = f"{out.rstrip('/')}/{job}"
    result.write.mode("overwrite").parquet(path)
    _side_outputs(spark, job, tables, out.rstrip("/"))
    return path


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS), metavar="JOB",
                        help="the job to run, one of: " + ", ".join(sorted(JOBS)))
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--out", required=True, help="folder for result tables")
    parser.add_argument("--work", default=None,
                        help="stream jobs only: shared folder of their progress; the same one resumes them")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    args = parser.parse_args(argv)
    if args.work and not JOBS[args.job].__module__.startswith("tidemark.streaming"):
        parser.error(f"{args.job} is not a stream job; it takes no --work")
    spark = build_session(args.master)
    print(run(spark, args.job, args.tables, args.out, args.work))


if __name__ == "__main__":
    main()
