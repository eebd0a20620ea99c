"""Release numbers and version conditions as column expressions.

A number of any length is compared by its length, then by its digits, both without leading zeros.
Versions are lists of such numbers, so Spark's own comparison of arrays orders them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RELEASE = r"[0-9]+(?:\.[0-9]+)*"
CONDITION = rf"^(?:(==|!=)({RELEASE})(\.\*)|(~=)({RELEASE}\.[0-9]+)|(==|!=|<=|>=|<|>)({RELEASE}))\z"


def numbers(version: Column) -> Column:
    """The numbers of a dotted version, as ``array<struct<length, digits>>``."""
    def number(part: Column) -> Column:
        digits = F.regexp_replace(part, "^0+", "")
        return F.struct(F.length(digits).alias("length"), digits.alias("digits"))
    return F.transform(F.split(version, r"\."), number)


def order(version: Column) -> Column:
    """What versions are compared by; ``1``, ``1.0`` and ``1.0.0`` are equal."""
    return numbers(F.regexp_replace(version, r"(?:\.0+)+\z", ""))


def releases(versions: Column) -> Column:
    """The dotted ones among version texts, as ``array<struct<order, text, numbers>>``."""
    return F.transform(F.filter(versions, lambda v: v.rlike(rf"^{RELEASE}\z")),
                       lambda v: F.struct(order(v).alias("order"), v.alias("text"), numbers(v).alias("numbers")))


def conditions_of(specifier: Column) -> Column:
    """The conditions in a comma-separated specifier such as ``>=1.0,<2``; all else is dropped."""
    bare = F.regexp_replace(F.regexp_replace(specifier, r"(?s)(?:;|\s--|\s#).*", ""), r"\s", "")
    return F.filter(F.split(bare, ","), lambda c: c.rlike(CONDITION))


def parsed(conditions: Column) -> Column:
    """Condition texts as ``array<struct<sign, order, prefix>>``, ``prefix`` being the numbers that must lead."""
    def parse(condition: Column) -> Column:
        sign = F.regexp_extract(condition, "^[^0-9]+", 0)
        version = F.regexp_extract(condition, RELEASE, 0)
        prefix = (F.when(condition.endswith("*"), numbers(version))
                  .when(sign == "~=", numbers(F.regexp_replace(version, r"\.[0-9]+\z", ""))))
        return F.struct(sign.alias("sign"), order(version).alias("order"), prefix.alias("prefix"))
    return F.transform(conditions, parse)


def meets(release: Column, condition: Column) -> Column:
    """Whether one of :func:`releases` meets one of the :func:`parsed` conditions."""
    sign, own, other, prefix = condition["sign"], release["order"], condition["order"], condition["prefix"]
    zero = F.struct(F.lit(0).alias("length"), F.lit("").alias("digits"))
    leads = F.slice(F.concat(release["numbers"], F.array_repeat(zero, F.size(prefix))), F.lit(1), F.size(prefix)) == prefix
    return (F.when(sign == "~=", (own >= other) & leads)
            .when(prefix.isNotNull(), leads == (sign == "=="))
            .when(sign == "==", own == other).when(sign == "!=", own != other)
            .when(sign == "<", own < other).when(sign == "<=", own <= other)
            .when(sign == ">", own > other).otherwise(own >= other))


def newest(versions: Column, conditions: Column) -> Column:
    """The highest of the version texts that meets all condition texts, or null."""
    wanted = parsed(conditions)
    fitting = F.filter(releases(versions), lambda r: F.forall(wanted, lambda c: meets(r, c)))
    return F.array_max(fitting)["text"]
