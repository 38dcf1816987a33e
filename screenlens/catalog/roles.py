"""Filters that distinguish crew credits from acting credits by role name."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, ifnull, lit, when

# Role terms that identify crew credits and crew-or-guest credits, respectively.
CREW_TERMS = (
    "Director",
    "Music Performer",
    "Screenwriter",
    "Producer",
    "Cinematographer",
    "Production",
    "Writer",
)
CREW_OR_GUEST_TERMS = (
    "Director",
    "Guest",
    "Music Performer",
    "Screenwriter",
    "Producer",
)


def role_matches(terms: Sequence[str], exact: bool) -> Column:
    """Return a case-sensitive predicate for an exact or substring match on any term. Null roles never match."""
    role = col("role_name")
    matches = role.isin(*terms) if exact else reduce(or_, map(role.contains, terms))
    return ifnull(matches, lit(False))


def filter_roles(
    credits: DataFrame, terms: Sequence[str], exact: bool, keep: bool
) -> DataFrame:
    """Return the credits whose role matches a term if ``keep`` is true, otherwise those whose role does not."""
    return credits.filter(role_matches(terms, exact) == keep)


def apply_standard_filters(credits: DataFrame) -> DataFrame:
    """Apply all standard filters in a single pass, returning one row per credit and ``filter_name`` it passes."""
    filters = {
        "drop_exact": ~role_matches(CREW_TERMS, exact=True),
        "drop_containing": ~role_matches(CREW_TERMS, exact=False),
        "keep_containing": role_matches(CREW_OR_GUEST_TERMS, exact=False),
    }
    filter_names = explode(
        array(*(when(predicate, name) for name, predicate in filters.items()))
    )
    return credits.select(filter_names.alias("filter_name"), "*").filter(
        "filter_name IS NOT NULL"
    )
