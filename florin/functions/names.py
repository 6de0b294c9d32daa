"""Trade-name splitting for name-based classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from florin.functions.text import col_


def name_words(c) -> Column:
    """Maximal runs of non-white-space characters (Unicode white space)."""
    return F.regexp_extract_all(col_(c), F.lit(r"(?U)\S+"), 0)


def genus_and_species(c) -> tuple[Column, Column]:
    """(genus, genus_species) of a trade name.

    genus is word 1. genus_species is words 1 and 2 joined by a space, or
    word 1 alone when word 2 is absent or ends in ``grp`` in any case (a
    cultivar group, not a species). Blank names give two nulls.
    """
    return genus_and_species_of_words(name_words(c))


def genus_and_species_of_words(words) -> tuple[Column, Column]:
    """(genus, genus_species) from the word array of a trade name.

    Select the word array as a column of its own first: Catalyst then keeps
    the regular-expression split in its own projection and evaluates it once
    per row instead of once per use.
    """
    words = col_(words)
    w1 = F.get(words, 0)
    w2 = F.get(words, 1)
    genus_species = (
        F.when(w1.isNull(), F.lit(None).cast("string"))
        .when(w2.isNull() | F.lower(w2).endswith("grp"), w1)
        .otherwise(F.concat(w1, F.lit(" "), w2))
    )
    return w1, genus_species
