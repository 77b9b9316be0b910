"""Jobs compared with their reference SQL (DuckDB) on the stored sf0.01 tables."""

import pytest

from shelfscope import jobs
from shelfscope.operators import catalog, cleaning, insights, rules
from tests.helpers import assert_same_rows, duck_rows, rows_of

TABLES = ["raw_products", "silver_history"]
DIM = f"WITH dim_product AS ({catalog.DIM_PRODUCT_SQL}) "

CASES = [
    (jobs.raw_to_silver, cleaning.RAW_TO_SILVER_SQL),
    (jobs.stage_row_counts, cleaning.STAGE_ROW_COUNTS_SQL),
    (jobs.check_unique, rules.RAW_UNIQUE_SQL),
    (jobs.check_between, rules.RAW_BETWEEN_SQL),
    (jobs.check_row_count, rules.RAW_ROW_COUNT_SQL),
    (jobs.critical_null_counts, rules.CRITICAL_NULL_COUNTS_SQL),
    (jobs.check_regex, rules.CHECK_REGEX_SQL),
    (jobs.check_not_regex, rules.CHECK_NOT_REGEX_SQL),
    (jobs.check_time_format, rules.CHECK_TIME_FORMAT_SQL),
    (jobs.check_in_set, rules.CHECK_IN_SET_SQL),
    (jobs.check_not_null, rules.CHECK_NOT_NULL_SQL),
    (jobs.check_compound_unique, rules.CHECK_COMPOUND_UNIQUE_SQL),
    (jobs.distinct_brands, DIM + insights.DISTINCT_BRANDS_SQL),
    (jobs.price_bounds, DIM + insights.PRICE_BOUNDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    df = job(spark, sf001)
    assert_same_rows(rows_of(df), duck_rows(sql, sf001, TABLES, df.columns))
