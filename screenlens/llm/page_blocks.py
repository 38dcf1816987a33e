"""Split a web page into leaf text blocks and compute a feature vector for each block."""

import re
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache, reduce
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from screenlens.llm.ragged import offsets_to_segment_ids
from screenlens.llm.words import Words
from screenlens.pages import markup

# Keywords commonly found in class, id and role attributes, grouped by page section.
SECTION_KEYWORDS = {
    "article": "article body content entry main post story text".split(),
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination tags toc toolbar".split(),
    "header": "banner brand header logo masthead topbar".split(),
    "footer": "colophon contentinfo copyright foot footer legal".split(),
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser trending widget".split(),
    "notice": "alert consent cookie cookies dialog disclaimer gdpr hidden modal notice overlay paywall popup".split(),
    "advert": "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored".split(),
    "form": "form login newsletter search signup subscribe".split(),
    "share": "follow share sharing social".split(),
    "comments": "comment comments discussion disqus replies reply respond responses".split(),
}

# Semantic HTML tags for those sections.
SECTION_TAGS = {
    "article": ("article", "main"),
    "menu": ("nav",),
    "header": ("header",),
    "footer": ("footer",),
    "sidebar": ("aside",),
    "form": ("form",),
}

_BLOCK_TAGS = (
    "p div li td th dd dt pre blockquote figcaption h1 h2 h3 h4 button label".split()
)
_PATH_VOCABULARY = list(
    dict.fromkeys(
        [
            *(
                f"<{tag}"
                for tag in [*_BLOCK_TAGS, *"a span ul ol table figure section".split()]
            ),
            *(
                f"<{tag}"
                for tag in "article main nav header footer aside form dialog".split()
            ),
            *(
                keyword
                for keywords in SECTION_KEYWORDS.values()
                for keyword in keywords
            ),
        ]
    )
)
_OOV_HASH_BITS = 16

# The high bits of a path encode the sections suggested by the tag and names of the innermost element with a hint.
_NEAREST_HINT_SHIFT = len(_PATH_VOCABULARY) + _OOV_HASH_BITS
_PATH_BYTES = -(-(_NEAREST_HINT_SHIFT + len(SECTION_TAGS) + len(SECTION_KEYWORDS)) // 8)
_WORD_BUCKETS = 64
_N_SHAPE_FEATURES = 8
N_FEATURES = (
    8 * _PATH_BYTES
    + len(SECTION_KEYWORDS)
    + len(_BLOCK_TAGS)
    + 1
    + _WORD_BUCKETS
    + _N_SHAPE_FEATURES
)

_INLINE_TAGS = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
_HIDDEN_TAGS = set(
    "title textarea noscript select datalist svg iframe object canvas audio video".split()
)

# Unicode whitespace other than the plain space, plus the parser's line break marker.
_SPECIAL_WHITESPACE = (
    f"{markup.LINE_BREAK}\t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
)
_COLLAPSIBLE_WHITESPACE = re.compile(
    f"[{_SPECIAL_WHITESPACE}][ {_SPECIAL_WHITESPACE}]*| [ {_SPECIAL_WHITESPACE}]+"
)
_NON_WHITESPACE = re.compile(f"[^ {_SPECIAL_WHITESPACE}]")

# A name such as "has-sidebar" describes adjacent content rather than the element itself, so it stays a single token.
_NAME_PART = re.compile(
    r"(?<![a-zA-Z])(?:has|with|without|no)[-_A-Z]\S*|[A-Z]?[a-z]+|[A-Z]+"
)


class Block(NamedTuple):
    """Text between two block boundaries.

    ``path`` is a bitmask of the enclosing tags and names and of the nearest section hint among them. ``tag`` is the
    tag of the innermost block element. ``n_closed`` and ``n_opened`` count the block elements closed and opened since
    the previous block.
    """

    text: str
    path: int
    tag: str
    link_share: float
    n_closed: int
    n_opened: int


def encode_path_bits(*words: str) -> int:
    """Encode names and tags (written as ``<tag``) as a bitmask. Out-of-vocabulary words share a few hashed bits."""
    return reduce(or_, map(_path_bit, words), 0)


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return the non-blank blocks in document order, with HTML entities decoded and whitespace collapsed."""
    blocks, fragments, previous_depth, common_depth = [], [], 0, 0
    for text, path, tag, depth in _iter_texts_and_boundaries(markup.parse(html)):
        if text is not None:
            fragments.append((text, path))
            continue
        if fragments and (
            non_blank := [
                fragment
                for fragment in fragments
                if _NON_WHITESPACE.search(fragment[0])
            ]
        ):
            block_text = "".join(fragment for fragment, _ in fragments)
            n_link_chars = sum(
                len(fragment)
                for fragment, fragment_path in non_blank
                if fragment_path & _LINK_MASK
            )
            common_path = reduce(
                int.__and__, (fragment_path for _, fragment_path in non_blank)
            )
            depth_changes = previous_depth - common_depth, depth - common_depth
            blocks.append(
                Block(
                    _collapse_whitespace(block_text),
                    common_path,
                    tag,
                    n_link_chars / len(block_text),
                    *depth_changes,
                )
            )
            previous_depth = common_depth = depth
        fragments, common_depth = [], min(common_depth, depth if path else depth - 1)
    return blocks


def featurize_blocks(blocks: Sequence[Block]) -> np.ndarray:
    """Return a row of ``N_FEATURES`` per block: tag path, one-hot tag, hashed bag of words and shape features."""
    texts, paths, tags, link_densities, n_closed, n_opened = zip(*blocks)
    path_bytes = np.frombuffer(
        b"".join(path.to_bytes(_PATH_BYTES, "little") for path in paths), np.uint8
    )
    path_bits = np.unpackbits(
        path_bytes.reshape(len(blocks), -1), axis=1, bitorder="little"
    )
    section_flags = [
        path_bits[:, [_PATH_VOCABULARY.index(keyword) for keyword in keywords]].max(
            axis=1
        )
        for keywords in SECTION_KEYWORDS.values()
    ]
    tag_ids = (
        pc.index_in(pa.array(tags), pa.array(_BLOCK_TAGS))
        .fill_null(len(_BLOCK_TAGS))
        .to_numpy()
    )

    texts = pa.array(texts, pa.large_string())
    words = Words.split(pc.ascii_lower(texts))
    n_words = np.diff(words.bounds)
    flat_indices = offsets_to_segment_ids(words.bounds) * _WORD_BUCKETS + (
        words.hashes() % _WORD_BUCKETS
    ).astype(np.int64)
    word_freqs = (
        np.bincount(flat_indices, minlength=len(blocks) * _WORD_BUCKETS).reshape(
            len(blocks), -1
        )
        / n_words[:, None]
    )
    ends_sentence = pc.match_substring_regex(texts, "[.!?]$").to_numpy(
        zero_copy_only=False
    )
    depth_changes = np.column_stack([n_closed, n_opened])
    shape_features = [
        np.log1p(n_words) / 3,
        n_words <= 3,
        ends_sentence,
        link_densities,
        depth_changes > 1,
        np.minimum(depth_changes, 6) / 3,
    ]
    tag_one_hot = tag_ids[:, None] == np.arange(len(_BLOCK_TAGS) + 1)
    return np.hstack(
        [
            path_bits,
            np.column_stack(section_flags),
            tag_one_hot,
            word_freqs,
            np.column_stack(shape_features),
        ],
        dtype=np.float32,
    )


def _iter_texts_and_boundaries(root) -> Iterator[tuple[str | None, int, str, int]]:
    """Yield ``(text, path, block tag, block depth)`` for each text node and block boundary.

    A boundary has ``None`` as its text, and a path of 0 if it closes a block.
    """
    stack = [(root, iter(root), encode_path_bits("<page"), "page", 1)]
    if root.text:
        yield root.text, *stack[-1][2:]
    while stack:
        element, children, path, tag, depth = stack[-1]
        if (child := next(children, None)) is None:
            stack.pop()
            if element.tag not in _INLINE_TAGS:
                yield None, 0, tag, depth
            text = element.tail
        elif child.tag in _HIDDEN_TAGS:
            text = child.tail
        else:
            if child.tag not in _INLINE_TAGS:
                yield None, path, tag, depth
                tag, depth = child.tag, depth + 1
            if (child_bits := _encode_element(child)) >> _NEAREST_HINT_SHIFT:
                path &= (1 << _NEAREST_HINT_SHIFT) - 1
            stack.append((child, iter(child), path | child_bits, tag, depth))
            text = child.text
        if text:
            yield text, *stack[-1][2:]


def _encode_element(element) -> int:
    """Encode an element's tag and names as path bits.

    Names on ``html`` and ``body``, such as ``has-sidebar``, describe the whole page and are ignored.
    """
    if not (attributes := element.attrib) or element.tag in ("html", "body"):
        return _encode_tag_and_names(element.tag, "")
    get_attr = attributes.get
    is_hidden = "hidden" in attributes or "display:none" in get_attr(
        "style", ""
    ).replace(" ", "")
    return _encode_tag_and_names(
        element.tag,
        f"{get_attr('class', '')} {get_attr('id', '')} {get_attr('role', '')} {'hidden' * is_hidden}",
    )


@lru_cache(maxsize=1 << 14)
def _encode_tag_and_names(tag: str, names: str) -> int:
    words = set(map(str.lower, _NAME_PART.findall(names)))
    hints = [tag in tags for tags in SECTION_TAGS.values()] + [
        not words.isdisjoint(keywords) for keywords in SECTION_KEYWORDS.values()
    ]
    return encode_path_bits(f"<{tag}", *words) | sum(
        hint << shift for shift, hint in enumerate(hints, _NEAREST_HINT_SHIFT)
    )


def _path_bit(word: str) -> int:
    if word in _PATH_VOCABULARY:
        return 1 << _PATH_VOCABULARY.index(word)
    return 1 << len(_PATH_VOCABULARY) + zlib.crc32(word.encode()) % _OOV_HASH_BITS


def _collapse_whitespace(text: str) -> str:
    text = text.strip(f" \n{markup.LINE_BREAK}")
    return (
        text
        if text.isprintable() and "  " not in text
        else _COLLAPSIBLE_WHITESPACE.sub(" ", text).strip(" ")
    )


_LINK_MASK = encode_path_bits("<a")
