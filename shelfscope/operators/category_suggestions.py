"""Categories suggested for products from the words of their titles, learned from all other products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Shares are summed as whole numbers of millionths, so the order of rows never changes a sum.
MILLION = 1_000_000
NO_CATEGORY = ["", "uncategorized"]


def suggest_categories(raw: DataFrame) -> DataFrame:
    """Each product's own categories and the one that its titles point to.

    Every word of a product's titles speaks for the categories of the other products that have it, each with the
    square of its share of them; the largest sum wins (ties: the first by code point).  Words that no other
    product has say nothing; a product with such words alone gets the commonest category of the others.  Products
    without a letter in their titles get none.  Rows without a ``product_id`` are left out.
    """
    rows = raw.where("product_id is not null")
    name = F.lower(F.regexp_replace("category", r"(?U)^\s+|\s+\z", ""))
    own = (rows.select("product_id", F.explode("categories").alias("category")).select("product_id", name.alias("category"))
           .where(F.col("category").isNotNull() & ~F.col("category").isin(NO_CATEGORY)).distinct())
    # Upper case first: some small letters share a capital; that of "ß" is "SS".
    letters = F.regexp_extract_all(F.replace(F.lower(F.upper("title")), F.lit("ß"), F.lit("ss")), F.lit(r"\p{L}+"), F.lit(0))
    words = rows.select("product_id", F.explode(letters).alias("word")).distinct()
    known = own.groupBy("product_id").agg(F.sort_array(F.collect_set("category")).alias("known_categories"))
    products = rows.select("product_id").distinct().join(known, "product_id", "left").withColumn(
        "known_categories", F.coalesce("known_categories", F.array().cast("array<string>")))

    having = words.join(known, "product_id").groupBy("word").agg(F.count("*").alias("n_word"))
    together = words.join(own, "product_id").groupBy("word", "category").agg(F.count("*").alias("n_both")).join(having, "word")
    is_own = F.array_contains("known_categories", F.col("category")).cast("long")
    others, both = F.col("n_word") - (F.size("known_categories") > 0).cast("long"), F.col("n_both") - is_own
    votes = (words.join(products, "product_id").join(together, "word").where(both > 0)
             .groupBy("product_id", "category").agg(F.sum(F.floor(MILLION * both * both / (others * others))).alias("votes")))
    best = votes.groupBy("product_id").agg(F.min(F.struct((-F.col("votes")).alias("less"), "category")).alias("best"))

    # The commonest category of the others is among one more than a product has itself.
    most = (known.agg(F.max(F.size("known_categories"))).first()[0] or 0) + 1
    common = own.groupBy("category").count().orderBy(F.desc("count"), "category").limit(most).collect()
    left = F.array(*(F.struct((F.array_contains("known_categories", F.lit(r.category)).cast("long") - r["count"]).alias("less"),
                              F.lit(r.category).alias("category")) for r in common)) if common else None
    fallback = F.lit(None).cast("string") if left is None else F.array_min(F.filter(left, lambda c: c.less < 0)).category
    titled = words.select("product_id").distinct().withColumn("titled", F.lit(True))
    return products.join(best, "product_id", "left").join(titled, "product_id", "left").select(
        "product_id", "known_categories", F.coalesce("best.category", F.when(F.col("titled"), fallback)).alias("suggested_category"))
