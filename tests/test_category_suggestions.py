import os
import re
from collections import Counter, defaultdict

import pytest

from shelfscope import jobs
from shelfscope.operators.category_suggestions import suggest_categories


def plain_suggestions(rows):
    """{product: (own categories, suggestion)} from (product, title, categories)."""
    own, words = defaultdict(set), defaultdict(set)
    for product, title, categories in rows:
        if product is not None:
            own[product] |= {c.strip().lower() for c in categories or [] if c is not None} - {"", "uncategorized"}
            words[product] |= {*re.findall(r"[^\W\d_]+", (title or "").upper().lower())}
    having, both, total = Counter(), Counter(), Counter()
    for p, categories in own.items():
        total.update(categories)
        having.update(words[p] if categories else ())
        both.update((w, c) for w in words[p] for c in categories)
    pairs = defaultdict(list)
    for (w, c), n in both.items():
        pairs[w].append((c, n))
    found = {}
    for p, categories in own.items():
        votes = Counter()
        for w in words[p]:
            for c, n in pairs[w]:
                if n > (c in categories):
                    votes[c] += 1_000_000 * (n - (c in categories)) ** 2 // (having[w] - bool(categories)) ** 2
        votes = votes or Counter({c: n - (c in categories) for c, n in total.items() if n > (c in categories)} if words[p] else {})
        found[p] = sorted(categories), min(votes, key=lambda c: (-votes[c], c), default=None)
    return found


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_suggestions_for_stored_products(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    raw = spark.read.parquet(f"{tables}/raw_products.parquet").select("product_id", "title", "categories").collect()
    found = {r.product_id: (r.known_categories, r.suggested_category) for r in jobs.suggest_categories(spark, tables).collect()}
    assert found == plain_suggestions(raw)
    judged = [suggestion in known for known, suggestion in found.values() if known and suggestion]
    assert len(judged) < 500 or sum(judged) >= 0.9 * len(judged)


def test_odd_products(spark):
    # Made up for the test: no letters, unknown words, own categories only, nulls and repeated rows.
    rows = [("a", "Red shoe", [" Shoes", None]), ("a", "Red shoe", [" Shoes", None]), ("b", "RED hat", ["hats", "Uncategorized"]), ("c", "red SHOE", None),
            ("d", "12 - 7", ["hats"]), ("e", "zzz", []), ("f", None, None), (None, "red shoe", ["x"]), ("g", "Straße", ["roads"]), ("h", "STRASSE", [])]
    table = lambda r: spark.createDataFrame(r, "product_id string, title string, categories array<string>")
    found = {r.product_id: (r.known_categories, r.suggested_category) for r in suggest_categories(table(rows)).collect()}
    assert found == plain_suggestions(rows)
    assert [found[p][1] for p in "abcdefgh"] == ["hats", "shoes", "shoes", None, "hats", None, "hats", "roads"]
    assert [r.suggested_category for r in suggest_categories(table([("a", "Red", ["x"])])).collect()] == [None]
