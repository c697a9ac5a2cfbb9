"""Sales measure repair."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cairn.functions.guards import int_or_fail


def round_half_away(numerator: Column, denominator: Column) -> Column:
    """Integer quotient rounded half away from zero, exactly, in 64-bit arithmetic.

    NULL when either side is NULL or the denominator is 0.
    """
    n = numerator.cast("long")
    d = F.nullif(denominator.cast("long"), F.lit(0))
    magnitude = F.floor((F.abs(n) * 2 + F.abs(d)) / (F.abs(d) * 2)).cast("long")
    negative = (n < 0) != (d < 0)
    return F.when(negative, -magnitude).otherwise(magnitude)


def repair_sales_measures(sales: Column, quantity: Column, price: Column,
                          label: str = "sales") -> tuple[Column, Column, Column]:
    """Repaired (sales, quantity, price); every rule reads the original values.

    * sales becomes ``|price| * quantity`` when price is NULL, price <= 0 or
      sales differs from that product; otherwise it is kept (a NULL sales with
      a positive price stays NULL);
    * quantity 0 becomes NULL;
    * a NULL or negative price becomes ``sales / quantity`` rounded half away
      from zero (NULL when quantity is 0 or NULL, or sales is NULL).
    """
    s, q, p = sales.cast("long"), quantity.cast("long"), price.cast("long")
    product = F.abs(p) * q
    fix_sales = p.isNull() | (p <= 0) | (s != product)
    new_sales = F.when(fix_sales, product).otherwise(s)
    new_quantity = F.nullif(q, F.lit(0))
    new_price = F.when(p.isNull() | (p < 0), round_half_away(s, q)).otherwise(p)
    return (int_or_fail(new_sales, f"{label}.sls_sales"),
            new_quantity.cast("int"),
            int_or_fail(new_price, f"{label}.sls_price"))
