"""Plan shape and invariants of the main jobs."""

from shelfscope.operators import catalog, cleaning, price_history, quarantine
from shelfscope.plans import valid_days
from shelfscope.sources.silver_layer import write_silver
from shelfscope.sources.tables import read_table
from tests.helpers import rows_of


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_is_one_exchange_without_join_or_python(spark, sf001):
    silver = read_table(spark, sf001, "silver_history")
    fact = price_history.fact_price_history(silver)
    plan = _plan(fact)
    assert plan.count("Exchange") == 1
    assert "Join" not in plan and "Python" not in plan and "ArrowEval" not in plan
    assert fact.count() == silver.count()


def test_scans_prune_columns(spark, sf001):
    silver = read_table(spark, sf001, "silver_history")
    plan = _plan(catalog.product_price_stats(silver))
    assert "ReadSchema: struct<product_id:string,price:double>" in plan


def test_results_do_not_depend_on_partitioning(spark, sf001):
    silver = read_table(spark, sf001, "silver_history")
    a = price_history.good_deals(silver).collect()
    b = price_history.good_deals(silver.repartition(13)).collect()
    assert sorted(map(repr, a)) == sorted(map(repr, b))


def test_silver_sorts_whole_rows_only_behind_the_shuffle(spark, sf001):
    plan = _plan(cleaning.raw_to_silver(read_table(spark, sf001, "raw_products")))
    assert plan.count("Exchange") == 1
    assert plan.rindex("Exchange") > plan.rindex("Sort")


def test_newest_rows_are_looked_up_only_for_rows_without_other_faults(spark, sf001):
    tagged = quarantine.tag_failed_rules(read_table(spark, sf001, "raw_products"))
    plan = _plan(valid_days.keep_newest_of_each(tagged))
    assert plan.index("Union") < plan.index("Join")


def test_gathered_rows_are_judged_behind_one_shuffle(spark, data_root):
    raw = read_table(spark, f"{data_root}/odd", "raw_products")
    tagged = quarantine.tag_gathered(cleaning.gather_products(raw))
    plan = _plan(tagged)
    assert plan.count("Exchange") == 1 and "Join" not in plan
    assert rows_of(tagged) == rows_of(quarantine.tag_failed_rules(raw))


def test_silver_is_stored_by_day_where_the_first_shuffle_put_it(spark, sf001, scratch):
    silver = cleaning.raw_to_silver(read_table(spark, sf001, "raw_products"), as_of="2025-06-29T00:00:00Z")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        write_silver(silver, scratch, gathered=True)
    finally:
        spark.conf.set(coalesce, before)
    stored = spark.read.schema(silver.schema).parquet(scratch)
    assert rows_of(stored) == rows_of(silver)
    # Each of the 8 partitions holds neighbouring days, so few days are cut in two.
    assert len(stored.inputFiles()) <= silver.select("dt").distinct().count() + 7
