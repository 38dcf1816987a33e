"""Tests for benchmark contamination detection. The questions here are synthetic."""

import re

from screenlens.llm import decontamination, jobs
from screenlens.llm.decontamination import (
    find_contamination,
    flag_contaminated,
    flag_matches,
    search_benchmark,
)
from tests.llm.documents import make_benchmark_df, make_docs_df, edge_case_rows, prose
from tests.support.compare import collect_rows

QUESTION_TEMPLATE = (
    "{0} carries {1} {2} of flour to the market, and {3} brings another {4} {5} later. If {6} sells half of it and "
    "{7} sells none, how many {8} does {9} take home again?"
)
ORIGINAL = QUESTION_TEMPLATE.format(
    "Alice", 12, "kg", "Bob", 7, "kg", "Alice", "Bob", "kg", "Alice"
)
SHORT_QUESTION = "name the largest green moon"

# Maps each text to the ID of the benchmark item it should match, or None.
CASES = {
    ORIGINAL: 0,
    ORIGINAL.upper().replace(" ", "!!\n"): 0,
    QUESTION_TEMPLATE.format(
        "Mary Ann",
        "2,500",
        "pounds",
        "Li",
        "six",
        "pounds",
        "Mary Ann",
        "Li",
        "pounds",
        "Mary Ann",
    ): 0,
    QUESTION_TEMPLATE.format(
        "Mary", 3, "pounds", "Li", 4, "liters", "Tom", "Ida", "miles", "Max"
    ): None,
    "of flour to the market, and then of flour to the market again": None,
    "1 Ann 2 Bo 3 Cy 4 Di 5 Ed 6 Flo 7 Gus 8 Hal": None,
    "9 Ivy 8 Jo 7 Kim 6 Lu 5 Mo 4 Ned 3 Oz 2 Pat": 4,
    SHORT_QUESTION.title(): 1,
    "yes or no": None,
}
BENCHMARK_ITEMS = [
    ORIGINAL,
    SHORT_QUESTION,
    ORIGINAL,
    "yes or no",
    "9 Ivy 8 Jo 7 Kim 6 Lu 5 Mo 4 Ned 3 Oz 2 Pat",
    None,
    "",
]


def test_flags_only_copies_and_consistent_variants(spark, monkeypatch):
    """Shrink the filter so that nearly everything passes it, as would happen with a very large benchmark."""
    monkeypatch.setattr(decontamination, "_MAX_FILTER_WORDS", 2)
    rows = [
        (doc_id, f"{prose(3000, doc_id)} {text} {prose(9, doc_id)}")
        for doc_id, text in enumerate(CASES)
    ]
    result = collect_rows(
        flag_contaminated(
            make_docs_df(spark, rows + edge_case_rows()),
            make_benchmark_df(spark, BENCHMARK_ITEMS),
        )
    )
    flagged = {row["doc_id"]: row for row in result if row["contaminated"]}
    assert len(result) == len(rows + edge_case_rows())
    assert {doc_id: row["item_id"] for doc_id, row in flagged.items()} == {
        doc_id: item_id
        for doc_id, item_id in enumerate(CASES.values())
        if item_id is not None
    }
    assert [
        (flagged[doc_id]["coverage"], flagged[doc_id]["n_changed_slots"])
        for doc_id in (0, 2)
    ] == [(1, 0), (1, 10)]


def test_shared_instruction_causes_no_false_positives_or_join_explosion(
    spark, monkeypatch
):
    instruction = "read the following question with care and then write the single best answer on the line below it"
    prose_items = [f"{instruction} {prose(3 + n % 20, n)}" for n in range(200)]
    math_items = [f"{instruction} how much is {n} times {n + 1}" for n in range(100)]
    texts = [f"{instruction} {prose(30, 1000 + n)}" for n in range(300)]
    texts += [
        prose_items[0],
        prose_items[19],
        prose(22, 39),
        math_items[57],
        f"{instruction} how much is 900 times 7",
        prose_items[0][:-9],
    ]
    original_fn = decontamination._held
    hit_counts = []
    monkeypatch.setattr(
        decontamination,
        "_held",
        lambda hits, *args: hit_counts.append(hits.count()) or original_fn(hits, *args),
    )
    flagged = flag_contaminated(
        make_docs_df(spark, list(enumerate(texts))),
        make_benchmark_df(spark, prose_items + math_items),
    )
    matches = dict(flagged.filter("contaminated").select("doc_id", "item_id").collect())
    assert matches == {300: 0, 301: 19, 302: 39, 303: 257, 304: 200}
    assert hit_counts[0] < len(texts) * len(prose_items + math_items) / 10


def test_short_items_match_when_rare_and_every_item_is_reported(spark):
    items = {
        "capital of upper volta": "rare_phrase",
        "thanks for your time": "whole_document",
        "Yes, sir": "whole_document",
        "?!": "none",
        SHORT_QUESTION: "own_windows",
        "name the smallest red star": "own_windows",
    }
    texts = [
        "The Capital of Upper Volta was small.",
        "Thanks for your time!",
        "yes sir",
        "sir yes",
        "yes sir, I will",
    ]
    texts += [
        f"Name the smallest red star and {SHORT_QUESTION}.",
        *(f"{n} thanks for your time" for n in range(10)),
    ]
    docs = make_docs_df(spark, list(enumerate(texts)))
    matches, search_methods = search_benchmark(
        docs, make_benchmark_df(spark, list(items))
    )
    assert sorted(search_methods.collect()) == list(enumerate(items.values()))
    flagged = (
        flag_matches(docs, matches)
        .filter("contaminated")
        .select("doc_id", "item_id", "n_items")
    )
    assert sorted(flagged.collect()) == [(0, 0, 1), (1, 1, 1), (2, 2, 1), (5, 4, 2)]


def test_empty_documents_or_benchmark_returns_no_matches(spark):
    assert (
        find_contamination(
            make_docs_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert (
        find_contamination(
            make_docs_df(spark, [(1, ORIGINAL)]), make_benchmark_df(spark, [])
        ).collect()
        == []
    )


def test_job_flags_documents_with_13_gram_overlap(spark, sample):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[start:] for start in range(13))))

    benchmark_ngrams = set().union(
        *(extract_ngrams(row["text"]) for row in sample.rows("benchmark"))
    )
    expected = {
        row["doc_id"]
        for row in sample.rows("documents")
        if not benchmark_ngrams.isdisjoint(extract_ngrams(row["text"]))
    }
    result = collect_rows(jobs.benchmark_leaks(spark, sample.folder))
    assert (
        expected
        and {row["doc_id"] for row in result if row["contaminated"]} == expected
    )
