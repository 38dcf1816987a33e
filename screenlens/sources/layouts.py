"""CSV layouts for each dataset. Headers appear only in files; DataFrames use the snake_case column names."""

from collections.abc import Mapping

# A layout maps each column to its header, in file order. The unnamed first field is a saved row index.
Layout = Mapping[str, str]

INDEX = "row_index"

PEOPLE: Layout = {INDEX: "", "slug": "actors"}

PROFILES: Layout = {
    INDEX: "",
    "picture": "Picture",
    "name": "Name",
    "birthday_raw": "Date of Birth",
    "birthplace": "Birthplace",
}

# The PROFILES layout with ISO birth dates. The field is empty if the page's date cannot be parsed.
DATED_PROFILES: Layout = {
    column.replace("birthday_raw", "birth_date"): header
    for column, header in PROFILES.items()
}

CREDITS: Layout = {
    INDEX: "",
    "critic_score": "Tomatometer",
    "audience_score": "Audience Score",
    "title": "Title",
    "role_name": "Character",
    "box_office": "Box Office",
    "release_year": "Year",
    "person": "Cast",
}

TITLES: Layout = {
    INDEX: "",
    "title": "Title",
    "cast_list": "Cast",
    "critic_score": "Tomatometer",
    "audience_score": "Audience_Score",
    "role_list": "Character",
    "box_office": "Box_Office",
    "release_year": "Year",
}

REVIEWS: Layout = {
    "url": "url",
    "title": "movieName",
    "review_title": "review_title",
    "review_text": "review_text",
    "review_author": "review_author",
    "review_date": "review_date",
}

LABELLED_REVIEWS: Layout = {
    **REVIEWS,
    "title_polarity": "vader_prediction_rtitle",
    "text_polarity": "vader_prediction_rtext",
}

BY_DATASET = {
    "people": PEOPLE,
    "profiles": PROFILES,
    "credits": CREDITS,
    "titles": TITLES,
    "reviews": REVIEWS,
}


def data_columns(layout: Layout) -> list[str]:
    """Return the layout's column names, excluding the saved index."""
    return [column for column in layout if column != INDEX]
