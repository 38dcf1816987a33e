"""Normalize credits and profiles into three tables: works, persons and a roles bridge table.

The catalog's delimited lists cannot represent this relationship, because a name or role may contain the delimiter.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from screenlens.catalog.works import (
    WORK_KEY,
    truncate_to_single_values,
    deduplicate_credits,
)
from screenlens.collection.profiles import deduplicate_profiles
from screenlens.operators.groups import keep_first
from screenlens.operators.joins import skew_safe_join
from screenlens.operators.ordering import number_rows
from screenlens.sources.tables import write_table

_PROFILE_VALUE_COLUMNS = ["n_profiles", "picture", "birth_date", "birthplace"]


class LinkedTables(NamedTuple):
    """Normalized tables in which ``roles`` references ``works`` by ``work_id`` and ``persons`` by ``person_id``."""

    works: DataFrame
    persons: DataFrame
    roles: DataFrame

    def write(self, folder: str) -> "LinkedTables":
        """Write each table to ``<folder>/<name>`` and return the written tables."""
        return LinkedTables(
            *(
                write_table(df, f"{folder}/{name}")
                for name, df in self._asdict().items()
            )
        )

    def faults(self) -> DataFrame:
        """Return ``id_column``, ``id`` and ``n_rows`` for duplicate primary keys, null ids and orphaned foreign keys."""

        def find_key_violations(table: DataFrame, id_column: str) -> DataFrame:
            primary_keys = table.selectExpr(f"{id_column} AS id", "1 AS n")
            foreign_keys = self.roles.selectExpr(id_column, "0")
            counts = (
                primary_keys.union(foreign_keys)
                .groupBy("id")
                .agg(expr("sum(n) AS n_rows"))
            )
            return counts.filter("n_rows != 1 OR id IS NULL").selectExpr(
                f"'{id_column}' AS id_column", "*"
            )

        return find_key_violations(self.works, "work_id").union(
            find_key_violations(self.persons, "person_id")
        )

    def joined(self) -> DataFrame:
        """Return one denormalized row per role, with the work's title and the person's name and profile."""
        roles_with_titles = skew_safe_join(
            self.roles, self.works.select("work_id", "title"), ["work_id"]
        )
        return skew_safe_join(roles_with_titles, self.persons, ["person_id"]).select(
            "work_id",
            "cast_pos",
            "title",
            "person_id",
            "person",
            "role_name",
            *_PROFILE_VALUE_COLUMNS,
        )


def build_linked_tables(credits: DataFrame, profiles: DataFrame) -> LinkedTables:
    """Build the tables, numbering works in catalog order, persons by name and each work's roles by ``seq``.

    ``cast_pos`` is a credit's global row number minus that of its work's first credit, which avoids sorting an entire
    work in a single task. Credits without a person produce no role, but their works are kept.
    """
    numbered_credits = number_rows(
        deduplicate_credits(credits), [*WORK_KEY, expr("person = ''"), "seq"], "place"
    )
    first_value_exprs = [
        expr(f"min_by({name}, seq) AS {name}")
        for name in ("audience_score", "release_year")
    ]
    works = number_rows(
        numbered_credits.groupBy(*WORK_KEY).agg(
            *first_value_exprs, expr("min(place) AS first_place")
        ),
        WORK_KEY,
        "work_id",
    )
    persons = _build_persons_table(credits, profiles)
    cast = skew_safe_join(
        numbered_credits.filter("person != ''"),
        works.select(*WORK_KEY, "work_id", "first_place"),
        WORK_KEY,
    )
    roles = skew_safe_join(
        cast, persons.select("person", "person_id"), ["person"]
    ).selectExpr("work_id", "place - first_place AS cast_pos", "person_id", "role_name")
    return LinkedTables(
        truncate_to_single_values(works.drop("first_place")), persons, roles
    )


def _build_persons_table(credits: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build one row per distinct name, using its first profile and preferring profiles with a birth date."""
    person_profiles = deduplicate_profiles(profiles).withColumnRenamed("name", "person")
    preferred_profiles = keep_first(
        person_profiles,
        ["person"],
        ["birth_date IS NULL", "first_seq"],
        count_as="n_profiles",
    )
    persons = (
        credits.filter("person != ''")
        .select("person")
        .distinct()
        .join(preferred_profiles, "person", "full")
    )
    return number_rows(
        persons.fillna({"n_profiles": 0}).select("person", *_PROFILE_VALUE_COLUMNS),
        ["person"],
        "person_id",
    )
