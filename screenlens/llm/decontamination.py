"""Detect benchmark contamination in documents, including copies with different numbers, names and units.

Texts are tokenized into two main views. The template view replaces each number, name and unit with a typed placeholder,
so it matches questions with substituted values. The literal view uses lowercased words, so it matches copies that
differ in case. Token windows (n-grams) from both views are joined on their hash. A template match counts only if its
slots are consistent: each name or number in the item must map to a single name or number in the document.

Evidence must be specific to the item. Candidates are generated from each item's rare windows. Windows shared by many
items, such as an instruction, are looked up only for existing candidate pairs of document and item.
"""

from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    flatten,
    size,
)

from screenlens.llm.corpus import map_texts, select_texts
from screenlens.llm.ragged import (
    sizes_to_offsets,
    find_run_offsets,
    concat_ranges,
    matrix_to_list_array,
    segment_sum,
)
from screenlens.llm.words import (
    Words,
    chain,
    hash_strings,
    replace_in_mixed_words,
    window_hashes,
)
from screenlens.operators.groups import keep_first
from screenlens.operators.joins import skew_safe_join
from screenlens.sources.tables import write_table
from screenlens.sources.workspace import new_scratch_folder

# English number words.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen"
).split()

# Units of length, mass, volume, time, money and ratio. Unit names also match with a plural "s".
UNIT_NAMES = (
    "millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile gram kilogram ton tonne "
    "ounce pound liter litre gallon cup second minute hour day week month year cent dollar euro rupee degree"
).split()
UNIT_SYMBOLS = "mm cm m km inch inches foot feet ft mg g kg oz lb lbs ml mph kph usd eur gbp yen percent".split()

# Pronouns that may change when a name is substituted.
PRONOUNS = "he she him his her hers himself herself".split()

# Common English words that are not names, even when capitalised at the start of a sentence.
SENTENCE_OPENERS = (
    "a after all an and are as at before but by calculate can compute did do does during each every find for from "
    "given how if in is it let of on so solve suppose that the their then there these they this to we what when where "
    "which while who why with you"
).split()

# The third (whole-text) view hashes a very short text into a single token, so it matches only the same text.
_LITERAL_VIEW, _TEMPLATE_VIEW, _WHOLE_VIEW = range(3)
_LITERAL, _NUMBER, _UNIT, _PRONOUN, _NAME = range(5)
_PLACEHOLDERS = hash_strings(
    pa.array(["", "<number>", "<unit>", "<pronoun>", "<name>"])
)
_WINDOW_COLUMNS = "doc_id BIGINT, view INT, window BIGINT, place BIGINT, n_tokens BIGINT, slots ARRAY<BIGINT>"

# Maximum Bloom filter size in 64-bit words (32 MB). A larger benchmark only raises the false positive rate.
_MAX_FILTER_WORDS = 1 << 22
_FILTER_SHIFTS = (58, 52, 46)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Matching windows of ``window_tokens`` tokens must cover ``min_matched_tokens`` of the item, or all of a shorter
    item, with a slot consistency of at least ``min_consistency``. An item shorter than one window is matched in full.

    Tokens in a window shared by more than ``max_sharing_items`` items are not item-specific and do not count towards
    that minimum. An item with less than one window of item-specific tokens must match in full.

    An item shorter than ``min_item_tokens`` always matches a document that consists only of that item. Within a longer
    text, it must have at least ``min_phrase_chars`` characters and appear in at most ``max_phrase_documents`` documents.
    """

    window_tokens: int = 8
    min_matched_tokens: int = 13
    min_item_tokens: int = 5
    min_consistency: float = 0.75
    max_sharing_items: int = 4
    min_phrase_chars: int = 16
    max_phrase_documents: int = 10


class ContaminationResult(NamedTuple):
    """``matches`` as returned by ``find_contamination``, and ``items`` with the ``evidence`` type used for each item.

    ``evidence`` is ``own_windows``, ``whole_item`` or ``rare_phrase``; ``whole_document`` for an item that is too short
    or too common to match within a longer text; or ``none`` for an item with no words.
    """

    matches: DataFrame
    items: DataFrame


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per matching pair of document and ``benchmark`` item (``item_id``, ``text``).

    Output columns are ``doc_id``, ``item_id``, ``coverage`` (fraction of item tokens matched) and ``n_changed_slots``.

    Null and empty texts never match on either side, and long texts are not truncated. Items that are identical in a
    view are deduplicated to the smallest id in that view. Rows with the same ``doc_id``, including null, are treated as
    one document. If either input is empty, the result is empty. Other columns are ignored. Document texts are never
    shuffled, only the windows that pass a size-capped Bloom filter.
    """
    return search_benchmark(docs, benchmark, matching).matches


def search_benchmark(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> ContaminationResult:
    """Return the matches described in ``find_contamination``, plus the evidence type for every item."""
    spark = docs.sparkSession
    folder = new_scratch_folder(docs.sparkSession, "benchmark")
    items = select_texts(benchmark.select(col("item_id").alias("doc_id"), "text"))
    items = items.selectExpr("doc_id AS item_id", "xxhash64(text) AS item", "text")
    windows = write_table(_build_item_windows(items, matching), f"{folder}/windows")
    windows = write_table(_with_window_frequencies(windows), f"{folder}/shared")
    requirements = write_table(
        _compute_match_requirements(windows, matching), f"{folder}/demands"
    )
    unique_forms = keep_first(
        requirements, ["view", "form"], ["item_id", "item"]
    ).select("item", "view", "anchor")
    index = windows.drop("item_id").join(unique_forms, ["item", "view"])

    shape_stats = (
        windows.groupBy("view", size("slots").alias("width"))
        .agg(count("*"), F.max("n_items"))
        .collect()
    )
    bloom_filter = spark.sparkContext.broadcast(
        _build_bloom_filter(windows, sum(row[2] for row in shape_stats))
    )
    shapes = {row[:2] for row in shape_stats} or {(_WHOLE_VIEW, 1)}
    doc_windows = _extract_windows(
        select_texts(docs),
        shapes,
        matching,
        lambda hashes: _probe_bloom_filter(bloom_filter.value, hashes),
    )
    doc_windows = doc_windows.selectExpr(
        "doc_id", "view", "window", "place AS doc_place", "slots AS doc_slots"
    )
    if any(row[3] > matching.max_sharing_items for row in shape_stats):
        hits = _find_hits_via_rare_windows(
            write_table(doc_windows, f"{folder}/in_documents"), index, matching
        )
    else:
        hits = skew_safe_join(doc_windows, index, ["view", "window"])
    view_matches = write_table(_held(hits, requirements, matching), f"{folder}/held")

    is_phrase = f"view = {_LITERAL_VIEW} AND n_tokens < {matching.min_item_tokens}"
    phrase_doc_counts = (
        view_matches.filter(is_phrase)
        .groupBy("view", "form")
        .agg(count("*").alias("n_documents"))
    )
    common_phrases = phrase_doc_counts.filter(
        col("n_documents") > matching.max_phrase_documents
    )
    matches = (
        skew_safe_join(view_matches, common_phrases, ["view", "form"], "left_anti")
        .groupBy("doc_id", "item_id")
        .agg(
            F.max(col("n_matched") / col("n_tokens")).alias("coverage"),
            F.max("n_changed_slots").alias("n_changed_slots"),
        )
    )
    evidence = f"""CASE WHEN view IS NULL THEN 'none' WHEN view = {_WHOLE_VIEW} THEN 'whole_document'
                        WHEN {is_phrase} THEN 'rare_phrase' WHEN needs_whole THEN 'whole_item' ELSE 'own_windows' END"""
    primary_views = keep_first(
        requirements.join(common_phrases, ["view", "form"], "left_anti").drop(
            "item_id"
        ),
        ["item"],
        ["view"],
    )
    item_evidence = skew_safe_join(items, primary_views, ["item"], "left").selectExpr(
        "item_id", f"{evidence} AS evidence"
    )
    return ContaminationResult(matches, item_evidence)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the highest-coverage item for every row of ``docs``.

    For a clean document, ``item_id`` is null and ``coverage`` and ``n_changed_slots`` are 0. Ties are broken by fewest
    changed slots, then by smallest id. See ``find_contamination`` for edge cases.
    """
    return flag_matches(docs, find_contamination(docs, benchmark, matching))


def flag_matches(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Flag documents as ``flag_contaminated`` does, using precomputed matches."""
    best_match = expr(
        "min_by(struct(item_id, coverage, n_changed_slots), struct(-coverage, n_changed_slots, item_id))"
    )
    match_summary = matches.groupBy("doc_id").agg(
        count("*").alias("n"), best_match.alias("best")
    )
    return skew_safe_join(
        select_texts(docs).select("doc_id"), match_summary, ["doc_id"], "left"
    ).selectExpr(
        "doc_id",
        "n IS NOT NULL AS contaminated",
        "zeroifnull(n) AS n_items",
        "best.item_id",
        "zeroifnull(best.coverage) AS coverage",
        "zeroifnull(best.n_changed_slots) AS n_changed_slots",
    )


def _build_item_windows(items: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return the widest windows of each distinct item text.

    Items shorter than ``min_item_tokens`` get no template windows, and need ``min_phrase_chars`` to get literal ones.
    """
    distinct_items = items.groupBy("item", "text").agg(
        F.min("item_id").alias("item_id")
    )
    widths = range(1, matching.window_tokens + 1)
    shapes = {
        (view, width) for view in (_LITERAL_VIEW, _TEMPLATE_VIEW) for width in widths
    } | {(_WHOLE_VIEW, 1)}
    windows = _extract_windows(
        distinct_items.selectExpr("item AS doc_id", "text"), shapes, matching
    )
    is_phrase = f"view = {_LITERAL_VIEW} AND n_chars >= {matching.min_phrase_chars}"
    return (
        windows.withColumnRenamed("doc_id", "item")
        .join(
            distinct_items.selectExpr("item", "item_id", "length(text) AS n_chars"),
            "item",
        )
        .filter(
            f"n_tokens >= {matching.min_item_tokens} OR view = {_WHOLE_VIEW} OR {is_phrase}"
        )
        .drop("n_chars")
    )


def _with_window_frequencies(windows: DataFrame) -> DataFrame:
    frequencies = windows.groupBy("view", "window").agg(
        count_distinct("item").alias("n_items")
    )
    return skew_safe_join(windows, frequencies, ["view", "window"])


def _compute_match_requirements(windows: DataFrame, matching: MatchConfig) -> DataFrame:
    """Compute the fingerprint (``form``), rarest window position (``anchor``) and required coverage per item and view.

    A match must cover at least ``n_needed`` of the token positions in ``telling``.
    """
    positions = "sequence(place, place + size(slots) - 1)"
    shared_positions = (
        f"collect_list(if(n_items > {matching.max_sharing_items}, {positions}, NULL))"
    )
    item_stats = windows.groupBy("item", "item_id", "view", "n_tokens").agg(
        expr("bit_xor(xxhash64(place, window)) AS form"),
        expr("min_by(place, struct(n_items, -place)) AS anchor"),
        expr(f"array_distinct(flatten(collect_list({positions}))) AS covered"),
        expr(f"array_distinct(flatten({shared_positions})) AS shared"),
    )
    base_threshold = f"least(n_tokens - if(needs_whole, 0, size(shared)), {matching.min_matched_tokens})"
    return item_stats.selectExpr(
        "* EXCEPT (covered, shared)",
        f"size(shared) > 0 AND size(covered) - size(shared) < {matching.window_tokens} AS needs_whole",
        "if(needs_whole, covered, array_except(covered, shared)) AS telling",
        f"greatest({base_threshold}, if(needs_whole, size(covered), 0)) AS n_needed",
    )


def _find_hits_via_rare_windows(
    doc_windows: DataFrame, index: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Join on rare and anchor windows to find candidate pairs, then join the other windows for those pairs only."""
    is_rare_or_anchor = expr(
        f"n_items <= {matching.max_sharing_items} OR place = anchor"
    )
    seed_hits = skew_safe_join(
        doc_windows, index.filter(is_rare_or_anchor), ["view", "window"]
    )
    candidate_windows = skew_safe_join(
        seed_hits.select("doc_id", "item", "view").distinct(),
        index.filter(~is_rare_or_anchor),
        ["item", "view"],
    )
    return seed_hits.unionByName(
        skew_safe_join(doc_windows, candidate_windows, ["doc_id", "view", "window"])
    )


def _held(hits: DataFrame, demands: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return each (document, item, view) whose consistent hits meet the coverage requirements in ``demands``."""
    consistent_hits = _align_hits(hits).filter(
        col("consistency") >= matching.min_consistency
    )
    coverage = consistent_hits.groupBy("doc_id", "item", "view").agg(
        array_distinct(flatten(collect_set("places"))).alias("places"),
        F.max("n_changed_slots").alias("n_changed_slots"),
    )
    matches = skew_safe_join(coverage, demands, ["item", "view"]).filter(
        "size(array_intersect(places, telling)) >= n_needed"
    )
    output_columns = [
        "doc_id",
        "item_id",
        "view",
        "form",
        "n_tokens",
        "n_changed_slots",
    ]
    return matches.selectExpr(*output_columns, "size(places) AS n_matched")


def _align_hits(hits: DataFrame) -> DataFrame:
    """Group hits by document-to-item offset and score slot consistency. Group size is bounded by the item length."""
    cells = "transform(slots, (was, i) -> struct(place + i AS place, was, doc_slots[i] AS now))"
    aligned = hits.groupBy(
        "doc_id", "item", "view", expr("doc_place - place AS shift")
    ).agg(expr(f"array_distinct(flatten(collect_set({cells}))) AS cells"))
    pairs = "transform(filter(cells, cell -> cell.was != 0), cell -> struct(cell.was AS was, cell.now AS now))"
    n_values = "least(size(array_distinct(pairs.was)), size(array_distinct(pairs.now)))"
    return aligned.selectExpr("*", f"{pairs} AS pairs").selectExpr(
        "doc_id",
        "item",
        "view",
        "cells.place AS places",
        f"1 - (size(array_distinct(pairs)) - {n_values}) / greatest(size(pairs), 1) AS consistency",
        "size(filter(pairs, pair -> pair.was != pair.now)) AS n_changed_slots",
    )


def _extract_windows(
    texts: DataFrame,
    shapes: Collection[tuple[int, int]],
    matching: MatchConfig,
    hash_filter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Extract windows for each (view, width) in ``shapes``, dropping those with too many placeholders to be selective.

    ``hash_filter`` returns the indices of the window hashes to keep. By default, each text yields all its widest windows.
    """

    def extract_batch(batch: pa.RecordBatch) -> list:
        chunks = []
        for view, (tokens, values, offsets) in enumerate(
            _iter_token_views(batch["text"], matching.min_item_tokens)
        ):
            for width in (width for shape_view, width in shapes if shape_view == view):
                hashes = window_hashes(tokens, width)
                sizes = np.diff(offsets)
                is_widest = np.minimum(sizes, matching.window_tokens) == width
                starts = (
                    hash_filter(hashes)
                    if hash_filter
                    else concat_ranges(offsets[:-1], (sizes - width + 1) * is_widest)
                )
                rows = np.searchsorted(offsets, starts, side="right") - 1
                slots = values[starts[:, None] + np.arange(width)]
                is_valid = (starts + width <= offsets[rows + 1]) & (
                    3 * np.count_nonzero(slots, axis=1) <= 2 * width
                )
                starts, rows = starts[is_valid], rows[is_valid]
                chunks.append(
                    [
                        batch["doc_id"].take(rows),
                        pa.array(np.full(len(rows), view)),
                        pa.array(hashes[starts].view(np.int64)),
                        pa.array(starts - offsets[rows]),
                        pa.array(sizes[rows]),
                        matrix_to_list_array(slots[is_valid].view(np.int64)),
                    ]
                )
        return [pa.concat_arrays(column) for column in zip(*chunks)]

    return map_texts(texts, extract_batch, _WINDOW_COLUMNS)


def _iter_token_views(
    texts: pa.Array, min_item_tokens: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield token hashes, slot value hashes (0 for non-slots) and text offsets for each of the three views."""
    words = Words.split(texts)
    words = words.respelled(
        replace_in_mixed_words(
            words.vocabulary, {r"[^\pL\pM\pN]+": " ", "[0-9]+": r" \0 "}
        )
    )
    lowercased = pc.utf8_lower(words.vocabulary)
    literal_hashes = hash_strings(lowercased)[words.codes]
    yield literal_hashes, np.zeros_like(literal_hashes), words.bounds

    # Merge adjacent tokens of the same placeholder type, such as "Mary Ann" or "2,500", into one slot.
    token_types = _classify_tokens(words.vocabulary, lowercased)[words.codes]
    is_run_start = np.append(token_types == _LITERAL, True)
    is_run_start[find_run_offsets(token_types)] = is_run_start[words.bounds] = True
    run_offsets = np.flatnonzero(is_run_start)
    token_types = token_types[run_offsets[:-1]]
    values = segment_sum(literal_hashes, run_offsets)
    tokens = np.where(token_types == _LITERAL, values, _PLACEHOLDERS[token_types])
    yield tokens, values * (
        (token_types != _LITERAL) & (token_types != _PRONOUN)
    ), np.searchsorted(run_offsets, words.bounds)

    is_short = (np.diff(words.bounds) > 0) & (np.diff(words.bounds) < min_item_tokens)
    starts = words.bounds[:-1][is_short]
    sizes = np.diff(words.bounds)[is_short]
    positional_hashes = chain(
        literal_hashes[concat_ranges(starts, sizes)]
        + concat_ranges(0 * sizes, sizes).astype(np.uint64),
        np.uint64(0),
    )
    yield segment_sum(positional_hashes, sizes_to_offsets(sizes)), np.zeros(
        len(sizes), np.uint64
    ), sizes_to_offsets(is_short)


def _classify_tokens(tokens: pa.Array, lowercased: pa.Array) -> np.ndarray:
    def is_in(*terms: str) -> pa.Array:
        return pc.is_in(lowercased, pa.array(terms, lowercased.type))

    is_capitalised = pc.and_(
        pc.utf8_is_title(tokens), pc.greater(pc.utf8_length(tokens), 1)
    )
    type_masks = {
        _NUMBER: pc.or_(pc.utf8_is_numeric(tokens), is_in(*NUMBER_WORDS)),
        _UNIT: is_in(*UNIT_SYMBOLS, *UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES)),
        _PRONOUN: is_in(*PRONOUNS),
        _NAME: pc.and_not(is_capitalised, is_in(*SENTENCE_OPENERS)),
    }
    return np.select(
        [mask.to_numpy(zero_copy_only=False) for mask in type_masks.values()],
        [*type_masks],
    ).astype(np.uint8)


def _build_bloom_filter(windows: DataFrame, n_windows: int) -> np.ndarray:
    """Build a blocked Bloom filter: each window sets three bits in one word. The driver collects one row per word."""
    n_words = min(1 << (4 * n_windows).bit_length(), _MAX_FILTER_WORDS)
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(window, {shift}) & 63))"
        for shift in _FILTER_SHIFTS
    )
    nonzero_words = (
        windows.groupBy(expr(f"window & {n_words - 1}"))
        .agg(expr(f"bit_or({bitmask})"))
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return words.view(np.uint64)


def _probe_bloom_filter(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter."""
    words = bloom_filter[hashes.view(np.int64) & len(bloom_filter) - 1]
    indices = np.flatnonzero(words != 0)
    for shift in _FILTER_SHIFTS:
        indices = indices[words[indices] >> (hashes[indices] >> shift & 63) & 1 == 1]
    return indices
