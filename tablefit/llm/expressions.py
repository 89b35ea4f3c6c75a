"""Column expressions over texts and their words."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space, as a regular expression.
BLANKS = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Runs without ASCII white space; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), BLANKS), lambda w: w != "")


def running(values: Column, combine: Callable[[Column, Column], Column], width: int = 256) -> Column:
    """For every integer of an array, all those before it combined, starting from 0.

    Adding to an array copies it, so runs of ``width`` values are folded on their own and their
    results then passed on: the work grows with the length of the array, not with its square.
    """
    none = F.array().cast("array<int>")

    def fold(items: Column) -> Column:
        return F.aggregate(items, F.struct(F.lit(0).alias("all"), none.alias("before")), lambda state, value: F.struct(
            combine(state["all"], value).alias("all"), F.concat(state["before"], F.array(state["all"])).alias("before")))

    def join(runs: Column) -> Column:
        return F.flatten(F.zip_with(runs, fold(runs["all"])["before"], lambda run, earlier: F.transform(
            run["before"], lambda value: combine(earlier, value))))
    return let(values, lambda v: let(F.transform(F.sequence(F.lit(1), F.greatest(F.size(v), F.lit(1)), F.lit(width)),
                                                 lambda i: fold(F.slice(v, i, F.lit(width)))), join))


def located(text: Column, pattern: str) -> Column:
    """Leftmost matches that do not overlap: start and end in code points, the match, and what precedes it.

    The text is the alternation of what lies between matches and the matches, so adding up lengths
    gives the places.
    """
    matches = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(0))
    empty = F.expr("cast(array() as array<struct<start:int,end:int,value:string,before:string>>)")

    def place(found: Column) -> Column:
        pairs = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(found)), found, lambda gap, value: F.struct(
            F.length(gap).alias("skip"), F.length(value).alias("length"), value.alias("value"),
            F.right(gap, F.lit(24)).alias("before")))
        place_one = lambda pair, at: F.struct(
            (at + pair["skip"]).alias("start"), (at + pair["skip"] + pair["length"]).alias("end"), pair["value"].alias("value"),
            pair["before"].alias("before"))
        placed = let(pairs, lambda p: F.zip_with(
            p, running(F.transform(p, lambda one: one["skip"] + one["length"]), lambda a, b: a + b), place_one))
        return F.when(F.size(found) > 0, placed).otherwise(empty)
    return let(matches, place)
