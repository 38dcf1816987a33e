"""Extract profiles and credits for the people worklist."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from screenlens.collection.credits import (
    CREDIT_COLUMNS,
    TOO_MANY_CELLS,
    credits_from_cells,
)
from screenlens.functions.dates import parse_stored_birth_date
from screenlens.functions.urls import PROFILE_BASE_URL, profile_url
from screenlens.operators.joins import skew_safe_join
from screenlens.operators.ordering import number_rows
from screenlens.pages.captures import Captures, attach_pages, get_candidate_pages
from screenlens.pages.extraction import PROFILE_FIELDS, extract_profiles
from screenlens.session import limit_arrow_batch_size
from screenlens.sources import layouts
from screenlens.sources.csv_files import write_csv
from screenlens.sources.tables import write_table
from screenlens.sources.workspace import checkpoint

_REJECT_REASON = """
    CASE WHEN outcome != 'ok' THEN outcome
         WHEN name IS NULL THEN 'no_name'
         WHEN picture IS NULL THEN 'no_picture'
         WHEN birthday_raw IS NULL THEN 'no_birthday'
         WHEN birthplace IS NULL THEN 'no_birthplace' END
"""


def build_profile_worklist(
    people: DataFrame, captures: Captures, base_url: str = PROFILE_BASE_URL
) -> DataFrame:
    """Return each person's profile URL, current page ID (if any) and fetch outcome."""
    with_pages = attach_pages(
        people.withColumn("url", profile_url("slug", base_url)), captures
    )
    return with_pages.selectExpr(
        "seq",
        "slug",
        "url",
        "page_id",
        "if(slug IS NULL, 'no_slug', outcome) AS outcome",
    )


def find_pending_profiles(
    people: DataFrame, captures: Captures, base_url: str = PROFILE_BASE_URL
) -> DataFrame:
    """Return the URLs with neither a captured page nor a 404, queued in worklist order."""
    by_url = people.dropna(subset=["slug"]).groupBy(
        profile_url("slug", base_url).alias("url")
    )
    with_pages = attach_pages(by_url.agg(expr("min(seq) AS first_seq")), captures)
    queue = number_rows(
        with_pages.filter("outcome IN ('failed', 'uncaptured')"),
        ["first_seq"],
        "queue_pos",
    )
    return queue.select(
        "url", "queue_pos", "first_seq", "attempts", "last_tried_at", "last_status"
    )


class ProfileRun:
    """A single extraction pass over the people worklist.

    Each required page is parsed once, even if several people reference it. Profiles, credits and rejects are all
    derived from the checkpointed result. An invalid page is rejected without failing the run. With
    ``with_credits=False``, filmography tables are skipped and only profiles and rejected people are available.
    """

    def __init__(
        self,
        people: DataFrame,
        captures: Captures,
        base_url: str = PROFILE_BASE_URL,
        with_credits: bool = True,
    ):
        worklist = build_profile_worklist(people, captures, base_url)
        worklist = checkpoint(
            worklist.selectExpr("seq AS person_seq", "url", "page_id", "outcome")
        )
        pages = get_candidate_pages(captures, worklist.select("page_id"), "profile")
        with limit_arrow_batch_size(people.sparkSession):
            visits = skew_safe_join(
                worklist,
                extract_profiles(pages, ["page_id"], with_credits),
                ["page_id"],
                "left",
            )
            self._visits = checkpoint(
                visits.selectExpr(
                    "* EXCEPT (page_id, outcome)", f"{_REJECT_REASON} AS reason"
                )
            )
        self._accepted = self._visits.filter("reason IS NULL")

    def profiles(self) -> DataFrame:
        """Return one row per person whose page has all four fields, even if the birthday cannot be parsed."""
        return self._accepted.select("person_seq", *PROFILE_FIELDS, "birth_date")

    @cached_property
    def numbered_profiles(self) -> DataFrame:
        """The profiles with a ``row_index`` in worklist order."""
        return number_rows(self.profiles(), ["person_seq"])

    def credits(self) -> DataFrame:
        """Return the credits of accepted people, each with its section and position in the table."""
        return credits_from_cells(
            self._accepted.select("person_seq", "name", inline("filmography"))
        )

    def rejected_people(self) -> DataFrame:
        """Return one row per person without an accepted profile, with the rejection reason."""
        rejected = self._visits.filter("reason IS NOT NULL")
        return rejected.selectExpr(
            "person_seq", "'page' AS section", "0 AS pos", "url", "reason"
        )

    def rejects(self) -> DataFrame:
        """Return rejected people, plus accepted people's filmography rows that have too many cells."""
        rows = self._accepted.select("person_seq", "url", inline("filmography")).filter(
            TOO_MANY_CELLS
        )
        rejected_rows = rows.selectExpr(
            "* EXCEPT (cells)", "'too_many_cells' AS reason"
        )
        return self.rejected_people().unionByName(rejected_rows)

    def credit_counts(self) -> DataFrame:
        """Count the credits of each accepted person."""
        return self._accepted.select(
            "person_seq",
            expr(
                f"bigint(size(filter(filmography.cells, cells -> NOT {TOO_MANY_CELLS}))) AS n_credits"
            ),
        )

    def export_profiles(
        self, folder: str, layout: layouts.Layout = layouts.PROFILES
    ) -> DataFrame:
        """Write the numbered profiles as CSV and return them."""
        write_csv(self.numbered_profiles, folder, layout)
        return self.numbered_profiles

    def export(
        self, folder: str, profile_layout: layouts.Layout = layouts.PROFILES
    ) -> DataFrame:
        """Write ``profiles`` and ``credits`` as CSV and ``rejects`` as a table, and return the numbered credits."""
        credits = number_rows(self.credits(), ["person_seq", "section", "pos"])
        write_csv(credits, f"{folder}/credits", layouts.CREDITS)
        self.export_profiles(f"{folder}/profiles", profile_layout)
        write_table(self.rejects(), f"{folder}/rejects")
        return credits.select("row_index", "person_seq", *CREDIT_COLUMNS)


def deduplicate_profiles(profiles: DataFrame) -> DataFrame:
    """Deduplicate profiles by name and birth date, keeping the latest non-missing picture and birthplace."""

    def build_latest_value_sql(column: str) -> str:
        return f"max_by({column}, seq) FILTER (WHERE {column} NOT IN ('', 'Not Available')) AS {column}"

    return (
        profiles.filter("name != ''")
        .groupBy("name", parse_stored_birth_date("birthday_raw").alias("birth_date"))
        .agg(
            expr("min(seq) AS first_seq"),
            expr(build_latest_value_sql("picture")),
            expr(build_latest_value_sql("birthplace")),
            expr("count(*) AS n_rows"),
        )
        .select("first_seq", "name", "birth_date", "picture", "birthplace", "n_rows")
    )
