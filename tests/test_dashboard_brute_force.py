"""Dashboard queries against pandas over the dimension and fact built by the reference SQL."""

import datetime as dt
import math
import os
import re

import duckdb
import numpy as np
import pandas as pd
import pytest

from shelfscope import jobs
from shelfscope.operators import catalog, price_history


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def frames(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW silver_history AS SELECT * FROM read_parquet('{folder}/silver_history.parquet')")
    dim = con.execute(catalog.DIM_PRODUCT_SQL).df()
    fact = con.execute(price_history.FACT_PRICE_HISTORY_SQL).df()
    return folder, dim, fact


def _filtered(dim):
    brands = sorted(dim["brand"].dropna().unique(), key=lambda b: b.encode("utf-8"))[:3]
    lo, hi = dim["latest_price"].min(), dim["latest_price"].max() / 2
    keep = dim["brand"].isin(brands) & dim["rating"].between(3, 5) & dim["latest_price"].between(lo, hi)
    return dim[keep]


def _ranked(df):
    key = df.assign(_r=-df["rating"]).sort_values(["_r", "product_id", "product_name", "brand"],
                                                   na_position="first", kind="mergesort")
    return key


def test_filters_counts_and_bins(spark, frames):
    folder, dim, _ = frames
    f = _filtered(dim)
    got = {(r.product_id, r.product_name, r.brand) for r in jobs.filter_products(spark, folder).collect()}
    assert got == set(map(tuple, f[["product_id", "product_name", "brand"]].itertuples(index=False)))
    c = jobs.filter_match_count(spark, folder).first()
    assert (c.shown, c.total) == (len(f), len(dim))
    cats = [tuple(r) for r in jobs.price_category_counts(spark, folder).collect()]
    want = f.groupby("price_category").size().reset_index(name="n")
    want = sorted(map(tuple, want.itertuples(index=False)), key=lambda t: (-t[1], t[0]))
    assert cats == want
    bins = {r.bin_start: r.products for r in jobs.rating_histogram(spark, folder).collect()}
    starts = [4.5 if r >= 4.5 else math.floor(r * 2) / 2 for r in f["rating"].dropna()]
    assert bins == {s: starts.count(s) for s in set(starts)}
    stock = {(r.brand, r.is_in_stock): r.products for r in jobs.stock_by_brand(spark, folder).collect()}
    assert stock == {k: int(v) for k, v in f.groupby(["brand", "is_in_stock"]).size().items()}


def test_boxplot_and_quartiles(spark, frames):
    folder, dim, _ = frames
    f = _filtered(dim)
    for r in jobs.brand_price_boxplot(spark, folder).collect():
        vals = f.loc[f["brand"] == r.brand, "latest_price"].dropna().to_numpy()
        q1, med, q3 = np.quantile(vals, [0.25, 0.5, 0.75])
        assert r.n == len(vals) and max(abs(r.q1 - q1), abs(r.median - med), abs(r.q3 - q3)) < 1e-9
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert r.lower_whisker == vals[vals >= lo].min() and r.upper_whisker == vals[vals <= hi].max()
        assert r.outlier_count == int(((vals < lo) | (vals > hi)).sum())
    for r in jobs.approx_brand_price_quartiles(spark, folder).collect():
        vals = np.sort(dim.loc[dim["brand"] == r.brand, "latest_price"].dropna().to_numpy())
        n = len(vals)
        assert r.n == n
        for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert v in vals and abs((vals <= v).sum() - p * n) <= 0.001 * n + 1


def test_rankings_and_trends(spark, frames):
    folder, dim, fact = frames
    top = _ranked(_filtered(dim)).head(10)
    got = [(r.position, r.product_id, r.product_name, r.brand) for r in jobs.top_rated_products(spark, folder).collect()]
    assert sorted(got, key=lambda t: t[0]) == [(i + 1, *t) for i, t in enumerate(
        top[["product_id", "product_name", "brand"]].itertuples(index=False))]
    names = dim["product_name"].fillna("")
    hits = _ranked(dim[dim["product_name"].notna() & names.str.contains("earbuds|webcam", flags=re.I, regex=True)])
    got = [(r.position, r.product_id, r.product_name, r.brand) for r in jobs.search_products(spark, folder).collect()]
    assert sorted(got, key=lambda t: t[0]) == [(i + 1, *t) for i, t in enumerate(
        hits[["product_id", "product_name", "brand"]].itertuples(index=False))]
    top5 = top.head(5)
    start, end = dt.date(2025, 5, 30), dt.date(2025, 6, 28)
    fact = fact.assign(scrape_date=pd.to_datetime(fact["scrape_date"]).dt.date)
    days = fact[fact["scrape_date"].map(lambda d: pd.notna(d) and start <= d <= end)]
    want = set()
    for pid, name in top5[["product_id", "product_name"]].itertuples(index=False):
        for day, g in days[days["product_id"] == pid].groupby("scrape_date"):
            want.add((pid, name, day, round(g["current_price"].mean(), 9)))
    got = {(r.product_id, r.product_name, r.scrape_date, round(r.price, 9))
           for r in jobs.top_product_price_trends(spark, folder).collect()}
    assert got == want
