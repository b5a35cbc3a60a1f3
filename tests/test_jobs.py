"""Jobs whose output is judged by purpose: the click model, custom rules, the daily batch."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from adpulse.functions.tags import tag, tag_list
from adpulse.operators import kpi, tagging
from adpulse.operators.propensity import impressions
from adpulse.plans import audience, daily
from adpulse.sources import tables
from adpulse.sources.raw_log import parse_ad_log


def test_click_model_ranks_and_calibrates_on_held_out_days(spark, medium_dir):
    scores = audience.click_propensity_model(spark, medium_dir)
    labels = impressions(tables.ad_events(spark, medium_dir)).select("sessionid", "label")
    scored = scores.join(labels, "sessionid").cache()
    assert scored.count() == scores.count() > 0
    assert scored.where((F.col("p_click") < 0) | (F.col("p_click") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_click", labelCol="label").evaluate(scored)
    mean_p, rate = scored.agg(F.avg("p_click"), F.avg("label")).first()
    assert auc >= 0.60
    assert abs(mean_p - rate) <= 0.25 * rate


def test_custom_rules_sit_beside_built_in_tags(spark, small_dir):
    events = tables.ad_events(spark, small_dir)
    dict_lines = tables.app_dict_lines(spark, small_dir)
    extra = {
        "device": lambda: tag_list(F.concat(F.lit("DT:"), F.col("devicetype").cast("string"))),
        "spend": lambda: F.array(tag(F.lit("SPEND"), F.floor(F.coalesce(F.col("winprice"), F.lit(0.0)) / 1000))),
    }
    custom = tagging.event_tags(events, dict_lines, keep=("sessionid",), extra_rules=extra)
    plain = tagging.event_tags(events, dict_lines, keep=("sessionid",))
    assert custom.columns == plain.columns + ["device", "spend"]
    assert custom.select(*plain.columns).exceptAll(plain).count() == 0
    first = custom.select("device", "spend").first()
    assert first.device[0].tag.startswith("DT:") and first.spend[0].weight >= 0
    registered = audience.custom_tag_rules(spark, small_dir)
    assert {"device", "spend"} <= set(registered.columns) and registered.count() == events.count()


def test_daily_batch_outputs_equal_the_single_jobs(spark, small_dir, scratch):
    summary = daily.run_daily_batch(spark, daily.DailyConfig(data_dir=small_dir, output_dir=scratch))
    rows = {r.step: r.rows for r in summary.collect()}
    events = parse_ad_log(tables.ad_log_lines(spark, small_dir))
    assert rows["ingest"] == events.count() == rows["tags"]
    for dim in kpi.DIMENSIONS:
        assert rows[dim] == kpi.dimension_report(events, dim).count()
    assert rows["row_counts"] == kpi.location_row_counts(events).count()
    assert rows["area_cache"] >= tables.area_cache(spark, small_dir).count()


def test_command_line_runs_a_job_by_name(spark, small_dir, scratch):
    from adpulse.__main__ import main

    main(["job", "carrier_kpis", "--data-dir", small_dir, "--output", f"{scratch}/carrier"])
    written = spark.read.parquet(f"{scratch}/carrier")
    assert written.count() == kpi.dimension_report(tables.ad_events(spark, small_dir), "carrier").count()
