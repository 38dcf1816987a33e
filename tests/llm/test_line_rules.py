"""Tests for line-level text cleaning. The low-quality lines and boilerplate notices here are synthetic."""

import random

import duckdb

from screenlens.llm import jobs
from screenlens.llm.jobs_sql import TEXT_COUNTS_SQL
from screenlens.llm.line_rules import clean_lines
from tests.llm.documents import make_docs_df, edge_case_rows, prose
from tests.support.compare import assert_same_rows, collect_rows

LINES = {
    "Home | News | Sport | Contact": "navigation",
    "Start > Films > Reviews.": "navigation",
    "ALL RIGHTS RESERVED.": "boilerplate",
    "We use cookies to improve this site.": "boilerplate",
    "buy### now$$$ cheap%%% pills.": "punctuation",
    "THIS!! IS!! GREAT!!": "punctuation",
    "a list of many words that never comes to any end at all": "punctuation",
    "Read on. More": "punctuation",
    'She said "it is fine."': None,
    "Tom & Ann paid $5 for it, or a|b as they wrote, and then went home.": None,
    "One sentence is whole. The next one is cut off in the": None,
}


def test_counts_match_sql(spark):
    rng = random.Random(1)
    chars = ["a", "b", "é", "#", "|", " ", " ", " ", "\n", "\r", "\t", "\xa0"]
    rows = [
        (doc_id, "".join(rng.choices(chars, k=rng.randrange(400))))
        for doc_id in range(200)
    ]
    docs = make_docs_df(spark, rows + edge_case_rows())
    expected = (
        duckdb.connect()
        .register("documents", docs.toArrow())
        .sql(TEXT_COUNTS_SQL)
        .to_arrow_table()
    )
    assert_same_rows(
        clean_lines(docs).select(expected.column_names), expected.to_pylist()
    )


def test_rules_remove_matching_lines_and_reject_heavily_filtered_documents(spark):
    good_text = prose(100, 5)
    menu_text = " | ".join(prose(100, 6).split())
    texts = [
        *LINES,
        f"{good_text}\n\nAll rights reserved.",
        f"{good_text}\n{menu_text}",
        None,
    ]
    *line_rows, trimmed_row, rejected_row, null_row = collect_rows(
        clean_lines(make_docs_df(spark, list(enumerate(texts))))
    )
    for row, (line, rule) in zip(line_rows, LINES.items(), strict=True):
        assert (
            (row["clean_text"], row[f"n_{rule}_lines"]) == ("", 1)
            if rule
            else row["clean_text"] == line
        )
    assert trimmed_row["kept"] and trimmed_row["clean_text"] == good_text
    assert (
        not rejected_row["kept"]
        and not rejected_row["base_failed"]
        and rejected_row["lost_share"] > 0.5
    )
    assert not null_row["kept"] and null_row["lost_share"] == null_row["n_words"] == 0


def test_document_filtering_matches_line_level_reference(spark):
    rng, rows, expected = random.Random(2), [], []
    for doc_id in range(200):
        good_line = prose(rng.randint(30, 70), doc_id).replace("\n", " ")
        lines = [*rng.choices(list(LINES), k=rng.randrange(14)), good_line]
        rng.shuffle(lines)
        valid_lines = [line for line in lines if not LINES.get(line)]
        rows.append((doc_id, "\n".join(lines)))
        expected.append(
            {
                "clean_text": "\n".join(valid_lines),
                "lost_share": 1 - len("".join(valid_lines)) / len("".join(lines)),
            }
        )
    docs = make_docs_df(spark, rows)
    sql_counts = (
        duckdb.connect()
        .register("documents", docs.toArrow())
        .sql(TEXT_COUNTS_SQL)
        .to_arrow_table()
    )
    for counts in sql_counts.to_pylist():
        expected_row = expected[counts["doc_id"]]
        expected_row |= counts | {
            "kept": not counts["base_failed"] and expected_row["lost_share"] <= 0.4
        }
    assert_same_rows(
        clean_lines(docs).select("doc_id", "kept", "lost_share", "clean_text"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert clean_lines(make_docs_df(spark, [])).collect() == []


def test_job_matches_labels_without_shuffles_or_python_udfs(spark, sample, capsys):
    result = jobs.line_quality(spark, sample.folder)
    result.explain()
    plan = capsys.readouterr().out
    assert not any(marker in plan for marker in ("Exchange", "Python", "Arrow"))
    results_by_id = {row["doc_id"]: row for row in collect_rows(result)}
    eval_labels = [
        row
        for row in sample.rows("labels")
        if results_by_id[row["doc_id"]]["n_words"] >= 50
    ]
    assert sum(
        results_by_id[row["doc_id"]]["kept"] == row["quality"] for row in eval_labels
    ) >= 0.98 * len(eval_labels)
