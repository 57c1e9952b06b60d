"""Physical plans: Python only where a job calls Python on purpose, filters and column pruning
reach the parquet scan, and top-k per group is limited before the shuffle."""

import contextlib
import io

import pytest

from tallyflow.plans import counters, folds, frequency, messages, videos, words

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "PythonUDF",
                "FlatMapGroupsInPandas")

JVM_ONLY = [
    frequency.number_tokens, frequency.number_line_rejects, frequency.most_frequent_doubled,
    frequency.distinct_doubled_values_approx, frequency.doubled_value_quantiles_approx,
    words.word_line_rejects, words.top_words_per_hour, words.word_totals,
    words.duplicate_word_lines, words.distinct_words_per_hour_approx,
    counters.counter_entries, counters.counter_string_rejects, counters.counter_merge,
    counters.counter_format, counters.counter_get, counters.counter_set,
    counters.tagged_labels, counters.label_counter_totals, counters.counter_key_spellings,
    folds.keyed_count_and_sum, folds.value_sum_total, folds.keyed_count_and_sum_by_key,
    folds.broadcast_scalar_add,
    messages.message_decode_rejects, messages.duplicate_deliveries, messages.producer_restarts,
    messages.producer_throughput_per_minute,
    videos.video_metrics, videos.video_type_summary, videos.top_liked_videos_per_type,
    videos.video_uploads_per_day, videos.video_like_growth, videos.video_file_audit,
    videos.video_view_quantiles_approx,
]


def _plan(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize("job", JVM_ONLY, ids=lambda f: f.__name__)
def test_no_python_in_plan(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not [node for node in PYTHON_NODES if node in plan]


def test_heavy_hitters_read_their_table_once_without_python(spark, sf001):
    plan = _plan(frequency.doubled_value_heavy_hitters_approx(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)
    assert plan.count("Scan parquet") == 2  # the node and its details


def test_topic_filter_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(messages.message_decode_rejects(spark, sf001))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,demo-messages)]" in plan
    assert "timestampType" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_pruned_scan_for_a_two_column_query(spark, sf001):
    plan = _plan(messages.duplicate_deliveries(spark, sf001))
    schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "value" not in schema and "key" not in schema


@pytest.mark.parametrize("job", [words.top_words_per_hour, videos.top_liked_videos_per_type],
                         ids=lambda f: f.__name__)
def test_top_k_is_limited_before_the_shuffle(spark, sf001, job):
    plan = _plan(job(spark, sf001), "simple")
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_hot_keys_are_combined_map_side(spark, sf001):
    plan = _plan(counters.counter_string_totals(spark, sf001), "simple")
    assert "partial_sum" in plan
    plan = _plan(videos.video_type_summary(spark, sf001), "simple")
    assert "partial_max_by" in plan


def test_a_plain_sum_reads_its_table_without_a_round_robin_shuffle(spark, sf001):
    from tallyflow.plans.folds import value_sum_total

    plan = value_sum_total(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "RoundRobin" not in plan and "REPARTITION" not in plan
