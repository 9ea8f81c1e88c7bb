"""Cart option labels: normalization and alloy classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from facetflow.functions.text import col_of, nullif_empty, utrim


def option_label(c: Column | str, repair_sapphire: bool) -> Column:
    """Trim, lower-case, optionally repair 'saphire', then '-' and '_' to spaces.

    With the repair, any label containing 'saphire' becomes exactly
    'sapphire'.  There is no second trim; NULL stays NULL.
    """
    t = F.lower(utrim(col_of(c)))
    if repair_sapphire:
        t = F.when(t.contains("saphire"), F.lit("sapphire")).otherwise(t)
    return F.translate(t, "-_", "  ")


def _any(c: Column, words: tuple[str, ...]) -> Column:
    cond = c.contains(words[0])
    for w in words[1:]:
        cond = cond | c.contains(w)
    return cond


def alloy_fineness(name: Column) -> Column:
    """First run of three or four digits, as text; NULL when there is none."""
    return nullif_empty(F.regexp_extract(name, r"([0-9]{3,4})", 1))


# Alloy colour keywords (English and German) in match order: the first
# matching group names the colour.
ALLOY_COLOURS: list[tuple[tuple[str, ...], str]] = [
    (("platin", "palladium", "silber", "silver"), "White"),
    (("weiß gelb", "white / yellow"), "White Yellow"),
    (("gelb weiß", "yellow / white"), "Yellow White"),
    (("weiß rot", "white / rose", "white / red"), "White Rose"),
    (("rot weiß", "rose / white", "red / white"), "Rose White"),
    (("weiß", "white"), "White"),
    (("rot", "rose"), "Rose"),
    (("gelb", "yellow"), "Yellow"),
]

# Alloy material keywords after the two composite materials, in match order.
ALLOY_MATERIALS: list[tuple[tuple[str, ...], str]] = [
    (("gold",), "Gold"),
    (("silber", "silver"), "Silver"),
    (("platin",), "Platinum"),
    (("palladium",), "Palladium"),
]


def alloy_material(name: Column, fineness: Column) -> Column:
    """Material of a normalized alloy label; NULL when nothing matches.

    Stainless steel and ceramic name the gold fineness and give NULL when
    the label has none, without falling through to plain 'Gold'.
    """
    expr = F.when(name.contains("stainless"), F.concat(F.lit("Stainless Steel /"), fineness, F.lit(" Gold"))).when(
        name.contains("ceramic"), F.concat(F.lit("Ceramic / "), fineness, F.lit(" Gold"))
    )
    for words, result in ALLOY_MATERIALS:
        expr = expr.when(_any(name, words), F.lit(result))
    return expr


def alloy_colour(name: Column) -> Column:
    """Colour of a normalized alloy label; NULL when nothing matches."""
    expr = None
    for words, result in ALLOY_COLOURS:
        cond = _any(name, words)
        expr = F.when(cond, F.lit(result)) if expr is None else expr.when(cond, F.lit(result))
    return expr
