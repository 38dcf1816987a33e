"""Jobs over the credits table: the title catalog, data quality checks and reports."""

from pyspark.sql import DataFrame, SparkSession

from screenlens.catalog import linked, merging, quality, repair, reports, roles, works
from screenlens.operators import ordering
from screenlens.sources import layouts
from screenlens.sources.csv_files import write_csv
from screenlens.sources.tables import read_table, read_tables, write_table
from screenlens.sources.workspace import checkpoint, resolve_output_folder

SAMPLE_SIZE, SAMPLE_SEED = 50, 42


def title_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per work, with its ordered cast and role lists. Writes ``titles`` as CSV."""
    catalog = works.title_catalog(read_table(spark, data_dir, "credits"))
    write_csv(
        catalog, f"{resolve_output_folder(spark, output_dir)}/titles", layouts.TITLES
    )
    return catalog


def catalog_without_crew(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the title catalog excluding crew credits. Writes ``titles`` as CSV."""
    cast_credits = roles.filter_roles(
        read_table(spark, data_dir, "credits"),
        roles.CREW_TERMS,
        exact=False,
        keep=False,
    )
    catalog = works.title_catalog(cast_credits)
    write_csv(
        catalog, f"{resolve_output_folder(spark, output_dir)}/titles", layouts.TITLES
    )
    return catalog


def cast_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group credited people by title text, regardless of score or box office."""
    return works.cast_by_title(read_table(spark, data_dir, "credits"))


def typed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work's scores, box office and year as numeric columns, with its cast size."""
    numeric_columns = [
        "critic_pct",
        "audience_pct",
        "box_office_usd",
        "title_year",
        "cast_size",
    ]
    typed_works = works.build_typed_works(read_table(spark, data_dir, "credits"))
    return works.number_works(typed_works, *numeric_columns).select(
        "row_index", "title", *numeric_columns
    )


def count_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null values in every credit column at each stage of the catalog build."""
    return works.counts_by_stage(read_table(spark, data_dir, "credits"))


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five credits, ordered by ``seq``."""
    return ordering.head_rows(read_table(spark, data_dir, "credits"), ["seq"])


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample fifty catalog rows for manual review. The sample is deterministic across clusters."""
    return works.sample_catalog(
        read_table(spark, data_dir, "credits"), SAMPLE_SIZE, SAMPLE_SEED
    )


def filter_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each of the three standard role filters and return the credits it retains."""
    credits = read_table(spark, data_dir, "credits")
    return roles.apply_standard_filters(
        credits.select("seq", "title", "role_name", "person")
    )


def validate_credits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return malformed credits with failure reasons. Writes them to ``quarantine`` and valid rows to ``clean``."""
    folder = resolve_output_folder(spark, output_dir)
    checked_credits = quality.check_credits(read_table(spark, data_dir, "credits"))
    write_table(
        checked_credits.filter("reason IS NULL").drop("reason"), f"{folder}/clean"
    )
    invalid_credits = write_table(
        checked_credits.filter("reason IS NOT NULL"), f"{folder}/quarantine"
    )
    return invalid_credits.select("seq", "reason", "title", "person")


def repair_shifted_credits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Realign and return credits with shifted columns. Writes all ``credits``, and unrepairable rows to ``quarantine``."""
    folder = resolve_output_folder(spark, output_dir)
    credits = read_table(spark, data_dir, "credits")
    repairs = checkpoint(repair.repair_shifted(credits))
    write_table(repair.with_repairs(credits, repairs), f"{folder}/credits")
    write_table(repairs.filter("NOT repaired").drop("repaired"), f"{folder}/quarantine")
    return repairs


def title_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles that the catalog splits into multiple works, with evidence of the cause."""
    return quality.find_title_identity_conflicts(read_table(spark, data_dir, "credits"))


def merge_split_works(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each work with its duplicate group. Writes the deduplicated catalog to ``titles`` as CSV."""
    credits = read_table(spark, data_dir, "credits")
    groups = checkpoint(merging.group_duplicate_works(credits))
    catalog = works.title_catalog(merging.with_merged_works(credits, groups))
    write_csv(
        catalog, f"{resolve_output_folder(spark, output_dir)}/titles", layouts.TITLES
    )
    return groups


def publish_linked_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``works``, ``persons`` and ``roles`` tables, and return each role joined to its work and person.

    Credits without a person are written to ``quarantine``. The job fails if the written tables violate referential
    integrity.
    """
    folder = resolve_output_folder(spark, output_dir)
    credits, profiles = read_tables(spark, data_dir, "credits", "person_profiles")
    write_table(credits.filter("ifnull(person, '') = ''"), f"{folder}/quarantine")
    tables = linked.build_linked_tables(credits, profiles).write(folder)
    if violation := tables.faults().first():
        raise RuntimeError(
            f"The tables in {folder} have {violation.n_rows} rows for {violation.id_column} {violation.id}."
        )
    return tables.joined()


def person_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each person's works, active years, mean scores, box office and best-reviewed title."""
    return reports.summarize_careers(read_table(spark, data_dir, "credits"))


def top_titles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top ten by critic score, audience score, box office and critic-audience disagreement."""
    return reports.top_titles_by_year(read_table(spark, data_dir, "credits"))


def box_office_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up box office and typical scores by year, by decade and overall."""
    return reports.box_office_rollup(read_table(spark, data_dir, "credits"))


def cast_age_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number and age of credited people by country of origin and decade."""
    return reports.cast_age_by_origin(
        *read_tables(spark, data_dir, "credits", "person_profiles")
    )
