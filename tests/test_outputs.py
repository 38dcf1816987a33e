"""Test job output files as a downstream consumer would read them, including after a rerun."""

import gzip
import json
import random
from datetime import date
from pathlib import Path

import pytest

from screenlens.catalog.works import title_catalog
from screenlens.plans import catalog, collection, files, merges, sentiment
from screenlens.sentiment.labelling import label_reviews
from screenlens.sentiment.lexicon import Lexicon
from screenlens.sentiment.word_list import read_word_list
from screenlens.sources import layouts
from screenlens.sources.csv_files import read_csv_table, scan_records, select_valid_rows
from screenlens.sources.tables import read_table
from screenlens.sources.workspace import resolve_output_folder, get_shared_folder
from tests.support import by_hand
from tests.support.compare import assert_same_rows, read_csv_files, collect_rows

PEOPLE_HEADER = ",actors"
PROFILES_HEADER = ",Picture,Name,Date of Birth,Birthplace"
CREDITS_HEADER = ",Tomatometer,Audience Score,Title,Character,Box Office,Year,Cast"
TITLES_HEADER = ",Title,Cast,Tomatometer,Audience_Score,Character,Box_Office,Year"
REVIEWS_HEADER = "url,movieName,review_title,review_text,review_author,review_date"
LABELLED_REVIEWS_HEADER = (
    REVIEWS_HEADER + ",vader_prediction_rtitle,vader_prediction_rtext"
)


def read_csv_records(folder, header):
    parsed_files = read_csv_files(folder)
    assert parsed_files and all(
        records[0] == header.split(",") for records in parsed_files
    )
    return [record for records in parsed_files for record in records[1:]]


def to_string_rows(rows, columns):
    return [
        ["" if row[column] is None else str(row[column]) for column in columns]
        for row in rows
    ]


@pytest.mark.parametrize(
    ("job", "name", "layout", "header"),
    [
        (collection.people_directory, "people", layouts.PEOPLE, PEOPLE_HEADER),
        (collection.profile_dataset, "profiles", layouts.PROFILES, PROFILES_HEADER),
        (collection.profiles_and_credits, "credits", layouts.CREDITS, CREDITS_HEADER),
        (catalog.title_catalog, "titles", layouts.TITLES, TITLES_HEADER),
        (collection.review_dataset, "reviews", layouts.REVIEWS, REVIEWS_HEADER),
        (
            sentiment.review_sentiment,
            "labelled_reviews",
            layouts.LABELLED_REVIEWS,
            LABELLED_REVIEWS_HEADER,
        ),
        (files.write_csv, "reviews", layouts.REVIEWS, REVIEWS_HEADER),
        (files.union_ordered, "profiles", layouts.PROFILES, PROFILES_HEADER),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_csv_matches_result_and_overwrites_previous_output(
    spark, built, tmp_path, job, name, layout, header
):
    (tmp_path / name).mkdir()
    (tmp_path / name / "earlier.csv").write_text(f"{header}\nearlier\n")
    rows = collect_rows(job(spark, built.folder, tmp_path))
    assert rows and sorted(read_csv_records(tmp_path / name, header)) == sorted(
        to_string_rows(rows, layout)
    )


def test_profile_run_writes_profiles_and_rejects(spark, built, tmp_path):
    collection.profiles_and_credits(spark, built.folder, tmp_path)
    profiles, _, rejects = by_hand.run_profile_pipeline(built)
    assert read_csv_records(tmp_path / "profiles", PROFILES_HEADER) == to_string_rows(
        profiles, layouts.PROFILES
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/rejects"), rejects)


def test_review_run_writes_rejects_and_report(spark, built, tmp_path):
    collection.review_dataset(spark, built.folder, tmp_path)
    reviews, visits = by_hand.run_review_pipeline(built)
    reasons = [{"reason": outcome} for outcome, _ in visits if outcome != "completed"]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rejects").select("reason"), reasons
    )
    (report_path,) = (tmp_path / "report").glob("*.json")
    assert json.loads(report_path.read_text()) == {
        "titles_read": len(visits),
        "reviews_produced": len(reviews),
    }


def test_resharding_removes_stale_shards(spark, built, make_tables, tmp_path):
    collection.split_title_worklist(spark, built.folder, tmp_path)
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 16
    two_titles = make_tables(
        titles=[
            (9, "B", *[None] * 6),
            (4, "A", "Cy, Di", "9%", "8%", "x, y", "-", "2001"),
        ]
    )
    collection.split_title_worklist(spark, two_titles.folder, tmp_path)
    assert {
        folder.name: read_csv_records(folder, TITLES_HEADER)
        for folder in (tmp_path / "shards").glob("shard=*")
    } == {
        "shard=1": [["0", "A", "Cy, Di", "9%", "8%", "x, y", "-", "2001"]],
        "shard=9": [["0", "B", *[""] * 6]],
    }


def test_every_credit_is_clean_or_quarantined(spark, built, tmp_path):
    catalog.validate_credits(spark, built.folder, tmp_path)
    clean, quarantined = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("clean", "quarantine")
    )
    assert_same_rows(clean.union(quarantined.drop("reason")), built.rows("credits"))


def test_malformed_files_and_records_are_quarantined(spark, make_tables, tmp_path):
    # Synthetic, deliberately malformed files.
    concatenated = f"{CREDITS_HEADER}\n0,a,b,T,c,d,e,P\n1,short\n{CREDITS_HEADER}\n{',' * 8}\n{',' * 300_000}\n"
    texts = {"joined": concatenated, "wrong": ",0,1\n0,a,b\n", "empty": ""}
    exports = [
        (i, "credits", path, 0, text) for i, (path, text) in enumerate(texts.items())
    ]
    assert (
        files.title_catalog_from_csv(
            spark, make_tables(csv_exports=exports).folder, tmp_path
        ).count()
        == 1
    )
    assert set(
        spark.read.parquet(f"{tmp_path}/quarantine")
        .select("file_path", "record_no", "verdict")
        .collect()
    ) == {
        ("joined", 2, "short"),
        ("joined", 3, "repeated_header"),
        ("joined", 4, "wide"),
        ("joined", 5, "wide"),
        ("wrong", 0, "wrong_header"),
        ("wrong", 1, "wrong_header"),
        ("empty", None, "empty_file"),
    }


def test_scan_records_handles_very_large_records(spark, tmp_path):
    cast = ", ".join(f'Name "{i}"' for i in range(100_000))
    quoted = '"' + cast.replace('"', '""') + '"'
    (tmp_path / "people.csv").write_text(
        f"{PEOPLE_HEADER}\n1,{quoted}\n2,{cast}\n{quoted}\n4,last"
    )
    records = scan_records(spark, str(tmp_path), layouts.PEOPLE)
    verdicts = [row.verdict for row in records.orderBy("record_no").collect()]
    assert verdicts == ["header", "sound", "wide", "short", "sound"]
    assert sorted(
        select_valid_rows(records, layouts.PEOPLE).select("pos", "slug").collect()
    ) == [(0, cast), (1, "last")]


def test_large_file_is_split_across_partitions(spark, tmp_path):
    slugs = [f"{i}\n{random.Random(i).randbytes(500).hex()}" for i in range(10_000)]
    (tmp_path / "people.csv").write_text(
        PEOPLE_HEADER + "".join(f'\n0,"{slug}"' for slug in slugs)
    )
    df = read_csv_table(spark, f"{tmp_path}/people.csv", layouts.PEOPLE)
    rows = sorted(
        df.selectExpr("seq.pos", "slug", "spark_partition_id() AS task").collect()
    )
    assert [row[:2] for row in rows] == list(enumerate(slugs)) and len(
        {row.task for row in rows}
    ) > 1


@pytest.mark.parametrize("block_bytes", [1, 25])
def test_block_scan_matches_whole_file_scan(spark, settings, tmp_path, block_bytes):
    # Synthetic, deliberately malformed files.
    rng = random.Random(block_bytes)
    bom = "\N{BOM}".encode()
    tokens = [
        b'"',
        b'"',
        b'""',
        b",",
        b',"',
        b"\n",
        b"\n",
        b"\r\n",
        b"\r",
        b"a",
        b"\0",
        b"\xe2",
        "é🎬".encode(),
        bom,
    ]
    for i in range(150):
        prefix = rng.choice([b"", bom, b"\n\n"]) + rng.choice(
            [b",actors\n", b",actors\r\n", b""]
        )
        body = rng.choices([*tokens, b"\n,actors\n", b"\n1,b\n"], k=rng.randrange(90))
        (tmp_path / f"{i}.csv").write_bytes(prefix + b"".join(body))
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "100",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    whole_file_scan, block_scan = (
        scan_records(
            spark,
            str(tmp_path),
            layouts.PEOPLE,
            "file_name",
            max_whole_bytes,
            block_bytes,
        ).selectExpr("* EXCEPT (pos)", "if(verdict = 'sound', pos, NULL) AS pos")
        for max_whole_bytes in (10_000, 20)
    )
    assert_same_rows(block_scan, collect_rows(whole_file_scan))


def test_gzip_scan_matches_uncompressed_scan(spark, tmp_path):
    # Synthetic files truncated at different positions.
    endings = [
        '"ann',
        '"ann\n',
        '"ann,',
        '"ann,\n',
        '"a,\n,',
        "ann\r",
        "ann\r\n",
        "ann",
        "",
    ]
    texts = [
        "",
        *(
            f"{prefix}{PEOPLE_HEADER}\n1,{ending}"
            for prefix in ("", "\N{BOM}")
            for ending in endings
        ),
    ]
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.csv").write_bytes(text.encode())
        (tmp_path / f"{i}.csv.gz").write_bytes(gzip.compress(text.encode()))
    records = scan_records(spark, str(tmp_path), layouts.PEOPLE, "file_name").filter(
        "verdict = 'sound'"
    )
    slugs = dict(records.select("file_path", "slug").collect())
    assert len(slugs) == 4 * len(endings)
    assert slugs == {name: slugs[name.removesuffix(".gz")] for name in slugs}


def test_csv_worklists_preserve_null_like_strings(spark, make_tables, tmp_path):
    tables = make_tables(title_index=[("None", "NA", 1, "found")])
    for name, text in {
        "titles": f'{TITLES_HEADER}\n0,None,"NA, Cy",,,,,\n1,short\n',
        "people": f"{PEOPLE_HEADER}\n1,nan\n",
    }.items():
        Path(tables.folder, f"{name}.parquet").unlink()
        Path(tables.folder, f"{name}.csv").write_text(text)
    assert collection.resolve_titles(spark, tables.folder).collect() == [
        (0, "None", "NA", "found")
    ]
    assert read_table(spark, tables.folder, "people").collect() == [(0, "nan")]
    collection.reviews_from_search_pages(spark, tables.folder, tmp_path)
    assert spark.read.parquet(f"{tmp_path}/quarantine/titles").select(
        "unparsed"
    ).collect() == [("1,short",)]


def test_parses_full_dates_and_quarantines_invalid_dates(spark, tmp_path):
    dates = dict.fromkeys(
        ["2021-03-05", "5 March 2021"], date(2021, 3, 5)
    ) | dict.fromkeys(["2021", "2021-02-30", ""])
    (tmp_path / "reviews.csv").write_text(
        "\n".join([REVIEWS_HEADER, *(f"u,t,h,b,a,{raw_date}" for raw_date in dates)])
    )
    rows = sorted(read_table(spark, str(tmp_path), "reviews", str(tmp_path)).collect())
    assert [row.review_date for row in rows] == list(dates.values())
    quarantined = spark.read.parquet(f"{tmp_path}/quarantine/reviews").select(
        "review_date", "verdict"
    )
    assert sorted(quarantined.collect()) == [
        ("2021", "bad_date"),
        ("2021-02-30", "bad_date"),
    ]


def test_read_csv_table_skips_very_wide_records(spark, tmp_path):
    (tmp_path / "people.csv").write_bytes(
        f'{PEOPLE_HEADER}\r\n{"," * 200_000}\r\n1,"kept\r"\r\n'.encode()
    )
    assert [
        row.slug
        for row in read_csv_table(spark, str(tmp_path), layouts.PEOPLE).collect()
    ] == ["kept\r"]


def test_flat_files_can_be_used_as_input_tables(spark, tmp_path):
    # Synthetic input files.
    (tmp_path / "credits").mkdir()
    (tmp_path / "credits" / "a.csv").write_text(
        f"{CREDITS_HEADER}\n7,90%,NA,Harbor,Mia,-,2019,Zed Fox\n"
    )
    (tmp_path / "credits" / "b.csv").write_text(
        f"{CREDITS_HEADER}\n0,90%,80%,Harbor,Tom,-,2020,Ann Lee\n"
    )
    credits = read_csv_table(spark, f"{tmp_path}/credits", layouts.CREDITS)
    assert title_catalog(credits).collect() == [
        (0, "Harbor", "Zed Fox, Ann Lee", "90%", "", "Mia, Tom", "-", "2019")
    ]

    (tmp_path / "reviews.csv").write_text(
        f"{REVIEWS_HEADER}\nu,t,Good,not good,a,2020-01-01\nu,t,None,good,a,2020-01-01\n"
    )
    (tmp_path / "words.txt").write_text(
        '":(\t-1\ngood\t1.9\t0.9\t[2, 1]\nGOOD\t2.1\nnot\t-1\nbroken\n'
    )
    words = read_word_list(spark, f"{tmp_path}/words.txt")
    assert sorted(
        words.filter("kind = 'word'").select("token", "valence").collect()
    ) == [('":(', -1), ("good", 2)]
    labelled = label_reviews(
        read_csv_table(spark, f"{tmp_path}/reviews.csv", layouts.REVIEWS),
        Lexicon(words),
    )
    assert labelled.select("title_polarity", "text_polarity").collect() == [
        ("positive", "negative")
    ]


def test_default_output_folder_is_outside_checkpoint_folder(spark, tmp_path):
    assert not resolve_output_folder(spark, None).startswith(get_shared_folder(spark))
    session = spark.newSession()
    session.conf.set("spark.screenlens.output.dir", str(tmp_path))
    assert resolve_output_folder(session, None).startswith(f"{tmp_path}/")


def test_upsert_is_idempotent(spark, built, tmp_path):
    first_run = collect_rows(merges.upsert_title_catalog(spark, built.folder, tmp_path))
    expected = [
        row | {"merge_action": "kept" if row["merge_action"] == "kept" else "unchanged"}
        for row in first_run
    ]
    assert first_run != expected
    assert_same_rows(
        merges.upsert_title_catalog(spark, built.folder, tmp_path), expected
    )
