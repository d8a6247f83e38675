"""Product code rules: coffee type, roast, size, default price and line sales."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Character 1 of a product code: coffee type.
COFFEE_TYPES = {"R": "Regular", "E": "Espresso", "L": "Latte", "A": "Americano", "M": "Mocha"}
# Character 2 of a product code: roast. Light is 'S'.
ROAST_TYPES = {"S": "Light", "M": "Medium", "D": "Dark"}
UNKNOWN = "Unknown"
# Unit price used when the raw price is missing, by coffee type letter.
DEFAULT_PRICES = {"R": 5.0, "E": 3.0, "L": 6.0, "A": 4.5, "M": 6.5}
FALLBACK_PRICE = 5.0
# A plain decimal: optional spaces and sign, digits with an optional point,
# optional exponent. Anything else (units, hyphens, hex, letters) is no size.
PLAIN_DECIMAL = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$"


def _lookup(code: Column, table: dict, default) -> Column:
    """Exact-match lookup as one CASE expression; NULL codes take the default."""
    items = iter(table.items())
    key, value = next(items)
    expr = F.when(code == F.lit(key), F.lit(value))
    for key, value in items:
        expr = expr.when(code == F.lit(key), F.lit(value))
    return expr.otherwise(F.lit(default))


def type_code(product_id: Column) -> Column:
    return F.substring(product_id, 1, 1)


def coffee_type(product_id: Column) -> Column:
    return _lookup(type_code(product_id), COFFEE_TYPES, UNKNOWN)


def roast_type(product_id: Column) -> Column:
    return _lookup(F.substring(product_id, 2, 1), ROAST_TYPES, UNKNOWN)


def plain_decimal(text: Column) -> Column:
    """The number a plain decimal text spells, else NULL."""
    return F.when(text.rlike(PLAIN_DECIMAL), F.trim(text).try_cast("double"))


def product_size(product_id: Column) -> Column:
    """Characters 3 onward as a number, else NULL."""
    return plain_decimal(F.substr(product_id, F.lit(3)))


def delimited_roast_type(product_id: Column) -> Column:
    """Roast from the second '-'-separated part of a code such as 'R-M-1'."""
    return _lookup(F.split_part(product_id, F.lit("-"), F.lit(2)), ROAST_TYPES, UNKNOWN)


def delimited_size(product_id: Column) -> Column:
    """Size from the third '-'-separated part of a code such as 'R-M-1'."""
    return plain_decimal(F.split_part(product_id, F.lit("-"), F.lit(3)))


def default_price(product_id: Column) -> Column:
    return _lookup(type_code(product_id), DEFAULT_PRICES, FALLBACK_PRICE).cast("double")


def impute_price(unit_price: Column, product_id: Column) -> Column:
    """Keep a present price (zero and negative included), else the type's default."""
    return F.coalesce(unit_price, default_price(product_id))


def line_sales(price: Column, quantity: Column) -> Column:
    """Price times quantity; NULL quantity gives NULL sales."""
    return price * quantity
