"""Small edge-case tables covering nulls, blanks, duplicates, ties, malformed HTML and malformed CSV files.

All names, URLs and text are synthetic, and the malformed data is intentional.
"""

import csv
import io
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from functools import partial
from html import escape

from screenlens.functions.urls import PROFILE_BASE_URL
from screenlens.sources.layouts import BY_DATASET

FOOTER = "found this helpful. Was this review helpful? Sign in to vote. Permalink"

NAMES = [
    "Ann Lee",
    "ann lee",
    "Ann B. Lee",
    "Ann Lee Jr.",
    "Ann Roe Jr.",
    "Al Roe, Jr.",
    "Zoë Weiß",
    "Zoe Weiss",
    "Søren Þór",
    "Ann O'Day",
    "Ann O’Day",
    "Bo  Ray",
    "Bo Ray",
    "Анна Ли",
    "Vệ Ann",
    "Cy",
    "𝒜da Fox",
    "ｚed Fox",
    "Di Poe",
    "Ed Orr",
    "Flo Ash",
    "None",
]
SLUGS = [
    "ann_lee",
    "zoë_weiß",
    "søren_þór",
    "ann_jr.",
    "bo__ray",
    "анна_ли",
    "ann_o’day",
    "vệ_ann",
    "Æon_Ø",
    "cy",
    "",
]
PROFILE_PATHS = [
    "ann_lee",
    "zoe_weiss",
    "soren_thor",
    "ann_jr.",
    "bo__ray",
    "анна_ли",
    "ve_ann",
    "Æon_Ø",
    "",
    "unlisted",
]
PICTURES = ["a.png", "", "Not Available", None]
CAST_LISTS = ["Ann Lee, Cy", "Al Roe, Jr.", "Cy", ", Cy", None]
TITLES = [
    "Harbor",
    "HARBOR",
    " Harbor",
    "Harbour!",
    "Café, Night",
    'The "Lantern"',
    "Lantern 2",
    "映画",
    "?!",
    "",
    None,
]
SCORES = [
    "90%",
    "90%",
    "45%",
    "100%",
    "101%",
    "007%",
    "No Score Yet",
    "9%\n",
    "80%, 70%",
    "80%",
    "",
    None,
]
AMOUNTS = [
    "-",
    "-",
    "$5.2M",
    "$4,210",
    "$1.0000000005B",
    "$0.5",
    "$830.4K, $1M",
    "$830.4K",
    "$1000000B",
    "$5.M",
    "",
    None,
]
YEARS = [
    "2019",
    "2019, 2017",
    "2015-2016",
    "1999",
    "2004",
    "2020-Present",
    "199",
    "٢٠١٩",
    "",
    None,
]
BIRTHDAYS = [
    "Jul 9, 1956",
    "1956-07-09",
    " jUL\t09,  1956 ",
    "Feb 29, 1980",
    "Feb 29, 1981",
    "July 9, 1956",
    "1956-7-9",
    "Birthday: Mar 1, 1970",
    "Jan 1, 0000",
    "Not Available",
    "",
    None,
]
PLACES = [
    "Town, Region, Norland",
    "Sudland",
    "Town, ",
    "Birthplace: Town,\n Norland",
    "Not Available",
    "NA",
    "",
    None,
]
REVIEW_DATES = [
    "5 March 2021",
    "05 mARCH 2021",
    "5  March\n2021",
    "31 February 2021",
    "5 Mar 2021",
    "1 May 1500",
    "",
]
LEXICON = [
    ("good", "word", "2.00"),
    ("bad", "word", "-2.00"),
    ("superb", "word", "3.41"),
    ("meh", "word", "-0.11"),
    ("naïve", "word", "-1.05"),
    ("first-rate", "word", "2.75"),
    ("helpful", "word", "1.80"),
    ("plain", "word", None),
    ("even", "word", "0.00"),
    ("ain't", "word", "-0.50"),
    ("very", "booster", None),
    ("so", "booster", "1.00"),
    ("barely", "dampener", None),
    ("not", "negator", None),
    ("never", "negator", None),
]
WORDS = [
    "good",
    "GOOD",
    "Good,",
    "(bad)",
    "BAD!",
    "bad",
    "superb",
    "meh",
    "NAÏVE",
    "first-rate",
    "plain",
    "EVEN",
    "ain't",
    "very",
    "VERY",
    "so",
    "barely",
    "not",
    "never",
    "didn't",
    "CAN'T",
    "isn’t",
    "but",
    "BUT,",
    "a",
    "I",
    "--",
    "14",
    "film",
    "plot",
    "story",
    "?",
    "!",
    "??",
    "«good»",
    "good。",
    "🎬🎬",
    "İ",
    '"',
    "\\",
    "3 out of 4 " + FOOTER,
    "1,200 out of 1,300 " + FOOTER,
    "1,200 out of 950 " + FOOTER,
]
SPECIAL_WORDS = [
    ":)",
    ":D",
    "<3",
    "=|",
    "least",
    "at least",
    "kind of",
    "sort of",
    "never so",
    "this",
    "bad ass",
]
WHITESPACE_SEPARATORS = [" "] * 8 + ["  ", "\n", "\t", "\xa0", "\r\n", "\N{EM SPACE}"]

START = datetime(2024, 3, 1, 22, tzinfo=UTC)
FILMS = "https://films.example"
SEARCH_URLS = [
    f"{FILMS}/find?title=Caf%C3%A9+Night&role=p1",
    f"{FILMS}?a&title=Harbor",
    "local?title=100%",
]
TITLE_URLS = [f"{FILMS}/title/t{number}" for number in range(9)]


def build_edge_case_tables(seed: int = 20) -> dict[str, list[tuple]]:
    builder = _TableBuilder(seed)
    reviews = builder.reviews()
    polarities = [
        "positive",
        "negative",
        "positive",
        "negative",
        "neutral",
        "Positive",
        None,
    ]
    return {
        "captured_pages": builder.captured_pages(),
        "csv_exports": builder.csv_exports(),
        "people": builder.with_ids(
            [(slug,) for slug in [*SLUGS, *SLUGS[:3], "gone", "blocked", "new", None]]
        ),
        "person_profiles": builder.draw(
            60, PICTURES, [*NAMES, "", None], BIRTHDAYS, PLACES
        ),
        "credits": builder.credits(),
        "titles": builder.draw(
            45, TITLES, CAST_LISTS, SCORES[:3], SCORES, ["A", None], AMOUNTS[:3], YEARS
        ),
        "title_index": [
            row[1:]
            for row in builder.draw(
                70,
                TITLES[:-1],
                ["Ann Lee", "Al Roe", "Cy", "", None],
                [1, 1, 2, None],
                [*TITLE_URLS, None],
            )
        ],
        "reviews": reviews,
        "review_labels": [
            (row[0], builder.choice(polarities), builder.random() < 0.25)
            for row in reviews[::2]
        ],
        "lexicon": [
            (token, kind, valence and Decimal(valence))
            for token, kind, valence in LEXICON
        ],
    }


class _TableBuilder(random.Random):
    def with_ids(self, rows: list[tuple]) -> list[tuple]:
        """Prepend a unique random ID to each row. IDs are unordered, sparse and may be negative."""
        return [
            (id_, *row)
            for id_, row in zip(self.sample(range(-(10**6), 10**6), len(rows)), rows)
        ]

    def draw(self, n_rows: int, *column_choices: list) -> list[tuple]:
        return self.with_ids(
            [tuple(map(self.choice, column_choices)) for _ in range(n_rows)]
        )

    def sometimes(self, markup: str, probability: float = 0.92) -> str:
        return markup if self.random() < probability else ""

    def prose(self, max_words: int) -> str:
        return "".join(
            self.choice(WORDS) + self.choice(WHITESPACE_SEPARATORS)
            for _ in range(self.randint(1, max_words))
        )[:-1]

    def credits(self) -> list[tuple]:
        roles = [
            "Mia",
            "Director",
            "Art Director",
            "Director, Writer",
            "Guest",
            "director",
            "",
            None,
        ]
        works = [tuple(map(self.choice, (SCORES, TITLES, AMOUNTS))) for _ in range(60)]
        works += [("80%", "Harbor", "$830.4K"), ("80%, 70%", "Harbor", "$830.4K, $1M")]
        casts = [NAMES[:6], NAMES[:7], NAMES[:10], NAMES[8:16]]
        rows = [
            (
                critic_score,
                self.choice(SCORES),
                title,
                self.choice(roles),
                box_office,
                self.choice(YEARS),
                person,
            )
            for critic_score, title, box_office in works
            for person in (
                self.choice(casts)
                if self.random() < 0.2
                else self.choices([*NAMES, "", None], k=4)
            )
        ]
        chain = ["Cy", *(f"Link {number}" for number in range(5))]
        for number, cast in enumerate(
            [*zip(chain, chain[1:]), ("Isle A", "Isle B"), ("Alone",)]
        ):
            rows += [
                ("50%", "60%", f"Short {number}", "Self", "-", "2001", person)
                for person in cast
            ]
        return self.with_ids(rows + rows[:20])

    def reviews(self) -> list[tuple]:
        def inject_missing(value):
            return (
                value
                if self.random() < 0.96
                else self.choice([None, "", "None", "n/a", " None"])
            )

        dates = [
            date(2020, 12, 28) + timedelta(days)
            for days in (0, 0, 0, 6, 7, 28, 29, 35, 340, 365, 400)
        ]
        rows = [
            (
                inject_missing(self.choice([TITLE_URLS[0]] * 12 + TITLE_URLS)),
                inject_missing(self.choice(TITLES[:4])),
                inject_missing(
                    self.choice(
                        [self.prose(3), "Good", "Good 1 out of 2 " + FOOTER, "Good  "]
                    )
                ),
                inject_missing(self.prose(14)),
                inject_missing(f"author{self.randrange(40)}"),
                self.choice(dates * 3 + [None]),
            )
            for _ in range(450)
        ]
        rows += [
            (
                TITLE_URLS[1],
                "Harbor",
                "Bad",
                "very bad",
                f"author{n % 7}",
                date(2021, 1, 26),
            )
            for n in range(9)
        ]
        return self.with_ids(rows + rows[:15] + [(None,) * 6])

    def captured_pages(self) -> list[tuple]:
        pages = [
            (f"{FILMS}/list?page={page}", "listing", partial(self.listing, page))
            for page in range(9)
        ]
        pages += [
            (PROFILE_BASE_URL + path, "profile", self.profile) for path in PROFILE_PATHS
        ]
        pages += [(url, "search", self.search) for url in SEARCH_URLS]
        for url in TITLE_URLS[:-1]:
            reviews_url = url + self.choice(
                ["/reviews/?ref_=tt_ql_urv", "/reviews/?ref_=tt_ql_urv", "/reviews"]
            )
            pages += [
                (url, "title", partial(self.title, reviews_url)),
                (reviews_url, "reviews", self.reviews_page),
            ]
        rows = []
        for url, kind, render in pages:
            html = render()
            for status in [
                200,
                *self.choices(
                    [200, 200, 200, 404, 429, 503, None], k=self.randrange(7)
                ),
            ]:
                html = render() if self.random() < 0.4 else html
                truncated_html = html[: html.rfind(">", 0, len(html) * 2 // 3) + 1]
                response_body = self.choices(
                    [html, truncated_html, "", None], [30, 2, 1, 1]
                )[0]
                fetched_at = START + timedelta(
                    minutes=10 * self.randrange(16), microseconds=self.choice([0, 0, 1])
                )
                rows.append(
                    (
                        url,
                        status,
                        response_body,
                        kind if self.random() < 0.97 else "search",
                        fetched_at,
                    )
                )
        rows += [
            (PROFILE_BASE_URL + "gone", status, "", "profile", START)
            for status in (404, 500)
        ]
        rows += [
            (PROFILE_BASE_URL + "blocked", status, None, "profile", START)
            for status in (429, None)
        ]
        return self.with_ids(rows + rows[:5])

    def page(self, decoy: str, body: str) -> str:
        head = f"<head><title>A &amp; B</title><style>a>b{{}}</style><script>x='{decoy}'</script></head>"
        return f"<!DOCTYPE html><html>{head}<body><ul><li>Home<li>Browse</ul><!-- {decoy} -->{body}</body></html>"

    def listing(self, page: int) -> str:
        ranges = [
            "1-50",
            "51-100",
            "101-1,150",
            "1-50",
            "51-100",
            "249,951-250,000",
            "250,001-250,050",
            "7-x",
            "9",
        ]
        next_page = [1, 2, 1, 4, 5, 6, 7, 99, 0][page]
        links = f'<a href="/back">Back</a> | <a href="/list?page={next_page}">Next</a> <span>end</span>'
        names = "".join(
            f'<h3 class="lister-item-header"><span>1.</span><a href=/n> {escape(name)}\n</a></h3>'
            for name in self.sample([*NAMES, "", "' A"], 12)
        )
        promoted = '<h3 class="lister-item-header promoted"><a>Offer</a></h3>'
        body = f'<div class="desc"><span> {ranges[page]}&nbsp;of 9,000 names.</span>{links}</div>{promoted}{names}'
        return self.page('<h3 class="lister-item-header"><a>Decoy</a></h3>', body)

    def profile(self) -> str:
        def render_table(section: str) -> str:
            rows = ""
            for _ in range(self.randrange(6)):
                column_choices = (
                    SCORES[:3],
                    SCORES,
                    TITLES,
                    ["Mia", "A,\n B"],
                    AMOUNTS,
                    YEARS,
                    ["x"],
                )
                cells = [self.choice(values) or "" for values in column_choices]
                end_tag = self.choice(["</td>", "</TD>", ""])
                row_cells = self.choice(
                    [cells[:6], cells[:6], cells[:4] + cells[5:6], cells, cells[:2], []]
                )
                rows += "<tr><th>#</th>" + "".join(
                    f"<td>\n&nbsp;<b>{escape(cell)}</b> {end_tag}" for cell in row_cells
                )
            body = self.choice(
                [
                    "<thead><tr><td>Head</thead><tbody>{}</tbody><tbody><tr><td>Second</tbody>",
                    "{}",
                ]
            )
            return f'<TABLE DATA-QA="celebrity-filmography-{section}">{body.format(rows)}</table>'

        names = ["Ann Lee", "Cy", "Al Roe, Jr.", "Zoë Weiß", ""]
        separators = [" ", "\n  ", "\n"]
        parts = [
            f"<img class='lazy celebrity-bio__hero-img' {self.sometimes('data-src="/a.png?x=1&amp;y=2"')}>",
            f"<h1 class='wide celebrity-bio__h1'>\n {escape(self.choice(names))} </h1>",
            f"<div><p data-qa=celebrity-bio-bday>\n Birthday:{self.choice(separators)}{self.choice(BIRTHDAYS[:6])}",
            f"<p data-qa='celebrity-bio-birthplace'><b>Birthplace:</b>\n {self.choice(PLACES[:3])}<br></p></div>",
            render_table("movies"),
            render_table("tv"),
        ]
        return self.page(
            '<h1 class="celebrity-bio__h1">Decoy</h1>',
            "".join(map(self.sometimes, parts)),
        )

    def search(self) -> str:
        hrefs = [
            'href="/name/p1?a=1&amp;b=2"',
            'href="//other.example/x"',
            'href="x/y"',
            'href=""',
            "",
        ]
        person = f'<a class="search_item recent" href="/r">R</a><a class="search_item" {self.choice(hrefs)}>P</a>'
        title = f'<div class="lister-item-content"><h3><a {self.choice(hrefs)}>T</a><a href="/second">U</a></h3></div>'
        return self.page("<p>", self.sometimes(person) + self.sometimes(title))

    def title(self, reviews_url: str) -> str:
        href = self.choice(
            [reviews_url, reviews_url.removeprefix(FILMS)] * 4 + ["/nowhere", ""]
        )
        items = f'<li><a href="/cast">Cast</a><li><a href="{href}">Reviews</a><li><a href="/notes">Notes</a>'
        return self.page(
            "<p>",
            self.sometimes(f'<div class="sc-f4578077-5 cOGCSE"><ul>{items}</ul></div>'),
        )

    def reviews_page(self) -> str:
        authors = ["author1", "author2", "newcomer", "NA", ""]

        def render_review() -> str:
            parts = [
                f'<a class="title"> {escape(self.prose(3))}<br>{self.sometimes("too", 0.3)}</a>',
                f'<span class="display-name-link"><a>{self.choice(authors)}</a></span>',
                f'<span class="review-date">{self.choice(REVIEW_DATES)}</span>',
                f'<div class="content"><p>{escape(self.prose(8))} <br/> <br/><p>good<script>bad</script></div>',
            ]
            return f'<div class="item review-container">{"".join(self.sometimes(part, 0.98) for part in parts)}</div>'

        counter = self.choice(
            ["\n 1,234 Reviews", "2 Reviews", "Many Reviews", "1" * 19, ""]
        )
        header = self.sometimes('<div class="parent"><h3><a> Harbor\n</a></h3></div>')
        header += self.sometimes(
            f'<div class="list header"><div><span>{counter}</span></div></div>'
        )
        reviews_html = "".join(
            render_review() for _ in range(self.choice([0, 2, 4, 6, 6, 8, 270]))
        )
        body = f'<div id="main">{header}{reviews_html}</div><div class="review-container"></div>'
        return self.page('<a class="title">Decoy</a>', body)

    def csv_exports(self) -> list[tuple]:
        fields = [
            "",
            "None",
            " None",
            "nan",
            "a,b",
            'say "hi"',
            "two\nlines",
            "cr\r\nlf",
            "back\\",
            "#1",
            " zoë_weiß ",
        ]
        fields += [
            "Harbor",
            "Harbor",
            "90%",
            "Al Roe, Jr., Bo Ray",
            "very good",
            "bad 3 out of 4 " + FOOTER,
        ] * 4
        rows = []
        for dataset, layout in [*BY_DATASET.items(), ("unknown", {"a": "a"})]:
            header = list(layout.values())
            for number in range(7):
                records = [header if number else header[::-1] + ["x"]]
                for _ in range(self.randrange(14)):
                    n_fields = len(header) + self.choice(
                        [0] * 6 + [-1, 1, -len(header)]
                    )
                    records.append(
                        self.choices(fields, k=n_fields)
                        if self.random() < 0.9
                        else header
                    )
                buffer = io.StringIO()
                for record in records:
                    quoting = self.choice([csv.QUOTE_MINIMAL] * 3 + [csv.QUOTE_ALL])
                    csv.writer(
                        buffer,
                        lineterminator=self.choice(["\n", "\r\n"]),
                        quoting=quoting,
                    ).writerow(record)
                csv_text = buffer.getvalue()
                unclosed_quote = csv_text + "1," * (len(header) - 1) + '"open\nend'
                variants = [
                    csv_text,
                    "",
                    "\n" + csv_text,
                    csv_text.rstrip("\r\n"),
                    unclosed_quote,
                    csv_text,
                    csv_text,
                ]
                path = f"saved/{dataset}/{['é 1', '_2', '3%', '10', 'a/4', '5', '6'][number]}.csv"
                rows += [
                    (dataset, path, START, variants[number]),
                    (dataset, path, START - timedelta(number), "earlier"),
                ]
        return self.with_ids(
            rows
            + [
                (
                    "people",
                    "saved/reviews/6.csv",
                    START + timedelta(1),
                    ",actors\n1,moved\n",
                )
            ]
        )
