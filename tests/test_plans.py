"""Physical-plan properties the reports rely on at scale: partial work before
shuffles, pruned and filtered scans, no single-task windows over data rows."""

from __future__ import annotations

from tablewright.plans import flowers, games, prices, visits


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_bars_limit_each_key_before_the_shuffle(spark, small_dir):
    plan = _plan(prices.monthly_mean_close(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "partial_avg" in plan


def test_valid_bar_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(prices.quote_load(spark, small_dir))
    assert "PushedFilters: [IsNotNull(open)" in plan


def test_visit_scan_reads_only_used_columns(spark, small_dir):
    plan = _plan(visits.click_rate_by_country_hour(spark, small_dir))
    scan = [ln for ln in plan.splitlines() if "ReadSchema" in ln][0]
    assert "ad_topic_line" not in scan and "area_income" not in scan
    assert "partial_count" in plan


def test_record_breaks_never_use_one_task(spark, small_dir):
    plan = _plan(games.record_breaks(spark, small_dir))
    assert "SinglePartition" not in plan
    assert "hashpartitioning(player_id" in plan


def test_top_k_limits_before_the_shuffle(spark, small_dir):
    plan = _plan(prices.top_volume_days(spark, small_dir))
    assert plan.count("WindowGroupLimit") >= 4


def test_hot_species_are_broadcast(spark, small_dir):
    plan = _plan(flowers.flower_vectors(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "LeftAnti" not in plan
    assert "xxhash64" in plan


def test_record_highs_share_the_current_bars_shuffle(spark, small_dir):
    df = prices.price_record_highs(spark, small_dir)
    df.collect()
    final = _plan(df).split("Initial Plan")[0]
    assert "ReusedExchange" in final and final.count("FileScan parquet") == 1


def test_yearly_report_combines_before_the_shuffle(spark, small_dir):
    plan = _plan(prices.price_yearly_report(spark, small_dir))
    assert "partial_max" in plan and "partial_avg" in plan and "partial_count" in plan
    scan = [ln for ln in plan.splitlines() if "ReadSchema" in ln][0]
    assert "volume" not in scan and "adj_close" not in scan
