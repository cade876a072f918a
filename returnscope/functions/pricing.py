"""Features derived from an order line's price and discount."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def msrp(price: Column, discount: Column) -> Column:
    """Return the retailer's MSRP estimate, which reapplies the discount instead of reversing it."""
    return price * (1 - discount)


def price_sensitivity(price: Column, discount: Column) -> Column:
    """Return the discount per dollar of ``msrp``, or null if ``msrp`` is 0."""
    return F.try_divide(discount, msrp(price, discount))
