"""Physical-plan properties the pipeline relies on to scale."""

from __future__ import annotations

import re

from moodline.plans import dashboard, extractor, loader, processor


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_processor_is_one_narrow_jvm_stage(spark, small):
    plan = plan_text(processor.score_raw_topic(spark, small))
    # The only exchange spreads a one-task scan over the cores; nothing else shuffles.
    assert plan.count("Exchange") == plan.count("RoundRobinPartitioning")
    assert "EvalPython" not in plan
    # The message is parsed once per row, not once per use of its fields.
    assert len(re.findall(r"from_json\(", plan)) <= 2


def test_feed_lines_are_parsed_once(spark, small):
    plan = plan_text(extractor.extract_feed_posts(spark, small))
    assert plan.count("parseJson") == 1
    assert "EvalPython" not in plan


def test_time_filters_reach_the_scan(spark, small):
    plan = plan_text(dashboard.recent_points(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "GreaterThanOrEqual(point_time" in scan and "LessThan(point_time" in scan


def test_series_filter_and_pruning_reach_the_scan(spark, small):
    plan = plan_text(dashboard.category_counts(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "EqualTo(measurement,feed_post)" in scan
    assert "ReadSchema: struct<measurement:string,polarity_cat:string>" in scan


def test_message_bodies_are_not_shuffled_to_count_them(spark, small):
    plan = plan_text(loader.load_stats(spark, small))
    assert "hashpartitioning(msg_partition" in plan
    assert "first(msg_value" not in plan


def test_lexicon_hits_are_shuffled_by_word_alone(spark, small):
    plan = plan_text(dashboard.lexicon_hit_counts(spark, small))
    assert plan.count("hashpartitioning") == 1 and "hashpartitioning(word" in plan


def test_command_line_writes_a_job_result(spark, small, scratch):
    import os

    from moodline.__main__ import available_jobs, main

    assert {"sentiment_per_minute", "late_arrivals", "run_loader", "feed_scan"} <= set(available_jobs())
    out = os.path.join(scratch, "counts")
    main(["category_counts", "--tables", small, "--out", out])
    assert spark.read.parquet(out).count() == dashboard.category_counts(spark, small).count()
