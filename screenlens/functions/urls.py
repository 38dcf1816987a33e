"""Build, resolve and canonicalize page URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, substring_index, when

from screenlens.functions.names import fold_accents
from screenlens.functions.text import remove_literal

PROFILE_BASE_URL = "https://critics.example/celebrity/"

# The suffix that a title page's reviews link appends to the title URL.
REVIEWS_SUFFIX = "/reviews/?ref_=tt_ql_urv"


def profile_url(slug: Column | str, base_url: str = PROFILE_BASE_URL) -> Column:
    """Build a person's profile URL, folding accents because the site's slugs have none."""
    return concat(lit(base_url), fold_accents(slug))


def canonical_title_url(url: Column | str, suffix: str = REVIEWS_SUFFIX) -> Column:
    """Convert a reviews page URL to its title URL by removing ``suffix``. Other suffixes are preserved."""
    return remove_literal(url, suffix)


def absolute_url(page_url: Column | str, href: Column) -> Column:
    """Prepend the page's scheme and host to a root-relative link. Other links are returned unchanged."""
    return when(
        href.rlike(r"\A/(?!/)"), concat(substring_index(page_url, "/", 3), href)
    ).otherwise(href)


def host_of(url: Column | str) -> Column:
    """Extract the text between the first ``://`` and the next slash, or ``''`` if the URL has no scheme."""
    return regexp_extract(url, "://([^/]*)", 1)
