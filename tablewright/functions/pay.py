"""Pay as people type it, read as yearly amounts that can be compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CURRENCIES = {"$": "usd", "€": "eur", "£": "gbp"}
HOURS_A_YEAR = 2080

# Digits, plain or in groups of three after ',' or '.', then one or two decimals.
_NUMBER = r"([0-9]{1,3}(?:[,.][0-9]{3})+|[0-9]+)(\.[0-9]{1,2})?"
_AMOUNT = r"([$€£]?)" + _NUMBER + r"(k?)"
TYPED_PAY = (r"\A\s*(?:approx\.)?\s*" + _AMOUNT + r"(?:\s*-\s*" + _AMOUNT + r")?\s*(usd|eur|gbp)?\s*(/hr)?\s*\z")
_PARTS = ("symbol", "whole", "cents", "k", "symbol2", "whole2", "cents2", "k2", "code", "hourly")


def with_comparable_pay(df: DataFrame, typed: str = "salary") -> DataFrame:
    """``df`` with ``currency``, ``low``, ``high`` and ``yearly_pay`` read from the
    text in ``typed``; all four are null where it cannot be read.

    Readable are one amount or a range, with 'approx.' before it and a currency
    and '/hr' after it, in any case: ``'$15.50/hr'`` gives 32240 a year,
    ``'40-45k'`` 42500, ``'45.000 EUR'`` 45000. A 'k' on the second amount alone
    counts for both. Signs and two different currencies make a text unreadable.
    """
    text = F.lower(typed)
    # One pass over the text gives all parts; a part that is absent is empty.
    parts = F.split(F.regexp_replace(text, TYPED_PAY, ";".join(f"${i + 1}" for i in range(len(_PARTS)))), ";", -1)
    split = df.select("*", F.when(text.rlike(TYPED_PAY), parts).alias("_tw_parts"))
    part = {name: F.col("_tw_parts")[i] for i, name in enumerate(_PARTS)}

    def code(symbol: Column) -> Column:
        named = F.lit("")
        for sign, name in CURRENCIES.items():
            named = F.when(symbol == sign, name).otherwise(named)
        return named

    named = F.array_distinct(F.array_remove(F.array(code(part["symbol"]), code(part["symbol2"]), F.coalesce(part["code"], F.lit(""))), ""))
    read = split.select("*", named.alias("_tw_named")).withColumn(
        "_tw_parts", F.when(F.size("_tw_named") < 2, F.col("_tw_parts")))

    def amount(whole: str, cents: str, thousands: Column) -> Column:
        number = F.concat(F.regexp_replace(part[whole], "[,.]", ""), part[cents]).try_cast("double")
        return number * F.when(thousands, 1000).otherwise(1)

    first = amount("whole", "cents", (part["k"] != "") | (part["k2"] != ""))
    second = F.when(part["whole2"] != "", amount("whole2", "cents2", part["k2"] != ""))
    amounts = read.select("*", F.least(first, second).alias("low"), F.greatest(first, second).alias("high"))
    yearly = (F.col("low") + F.col("high")) / 2 * F.when(part["hourly"] != "", HOURS_A_YEAR).otherwise(1)
    currency = F.when(F.col("_tw_parts").isNotNull(), F.upper(F.get("_tw_named", 0)))
    return amounts.select(*[F.col(f"`{c}`") for c in df.columns], currency.alias("currency"), "low", "high", yearly.alias("yearly_pay"))
