"""Business labels.  Threshold tests on means are done on exact decimals.

A mean is compared as ``sum`` and ``count`` (``price < k * sum / n`` becomes
``price * n < k * sum``), so a price that sits exactly on a threshold is labelled the
same way however the rows were summed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscope.functions.text import col_of

# Prices carry cents; six decimal places keep every stored price exact.
PRICE_DECIMAL = "decimal(24,6)"

RATING_LABELS = ("Excellent", "Very Good", "Good", "Fair", "Poor")
PRICE_CATEGORY_LABELS = ("Discount", "Premium", "Regular")
PRICE_TREND_LABELS = ("Rising", "Falling", "Stable")
PRICE_STATUS_LABELS = ("Good Deal", "Premium Pricing", "Normal Pricing")


def exact_price(c) -> Column:
    """The price as an exact decimal; NaN and infinities become null instead of failing."""
    return col_of(c).try_cast(PRICE_DECIMAL)


def rating_category(rating) -> Column:
    """>= 4.5 Excellent, >= 4 Very Good, >= 3 Good, >= 2 Fair, otherwise (or null) Poor."""
    r = col_of(rating)
    return (F.when(r >= 4.5, "Excellent").when(r >= 4.0, "Very Good")
            .when(r >= 3.0, "Good").when(r >= 2.0, "Fair").otherwise("Poor"))


def price_category(latest_price, price_sum, price_count) -> Column:
    """Latest price under 90% of the mean is a Discount, over 110% a Premium."""
    p = exact_price(latest_price) * col_of(price_count) * 10
    s = col_of(price_sum)
    return F.when(p < s * 9, "Discount").when(p > s * 11, "Premium").otherwise("Regular")


def price_change(price, previous) -> Column:
    """(price - previous) / previous; 0 without a previous price, null after a zero price."""
    p, q = col_of(price), col_of(previous)
    return (F.when(q.isNull(), F.lit(0.0))
            .when(q == 0, F.lit(None).cast("double"))
            .otherwise((p - q) / q))


def price_trend(price, previous) -> Column:
    """A change above 5% is Rising, below -5% Falling, anything else Stable.

    Evaluated as ``20 * (price - previous)`` against ``previous`` so no division rounds.
    """
    p, q = exact_price(price), exact_price(previous)
    d20 = (p - q) * 20
    rising = F.when(q > 0, d20 > q).when(q < 0, d20 < q)
    falling = F.when(q > 0, d20 < -q).when(q < 0, d20 > -q)
    return (F.when(F.coalesce(rising, F.lit(False)), "Rising")
            .when(F.coalesce(falling, F.lit(False)), "Falling").otherwise("Stable"))


def price_status(price, window_sum, window_count) -> Column:
    """Under 95% of the moving mean is a Good Deal, over 105% Premium Pricing."""
    p = exact_price(price) * col_of(window_count) * 100
    s = col_of(window_sum)
    return (F.when(p < s * 95, "Good Deal").when(p > s * 105, "Premium Pricing")
            .otherwise("Normal Pricing"))


def at_window_low(price, window_min) -> Column:
    """Price within 1% above the window minimum; never null."""
    return F.coalesce(exact_price(price) * 100 <= exact_price(window_min) * 101, F.lit(False))


def at_window_high(price, window_max) -> Column:
    """Price within 1% below the window maximum; never null."""
    return F.coalesce(exact_price(price) * 100 >= exact_price(window_max) * 99, F.lit(False))
