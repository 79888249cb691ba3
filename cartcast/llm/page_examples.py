"""Weakly supervised training data for the HTML block labeller.

Sampled pages are labelled with markup heuristics. Their text is also reused in synthetic layouts,
whose labels are known by construction and which often lack semantic markup, so that the network
learns from a block's text and neighbours as well as its tags.
"""

from collections.abc import Iterator, Sequence
from random import Random
from typing import NamedTuple

from cartcast.llm.html_blocks import Block

# Common markers for each page section: tags, and dot-prefixed tokens from classes, ids and roles.
MAIN = "article main .article .main .content .post .entry .story".split()
MENUS = "nav menu .nav .navbar .navigation .menu .breadcrumb .breadcrumbs .pagination".split()
HEADERS = "header .header .masthead .topbar".split()
FOOTERS = "footer .footer .foot .contentinfo .copyright .legal".split()
SIDEBARS = (
    "aside .sidebar .side .complementary .widget .related .share .social .tags".split()
)
NOTICES = (
    "dialog .cookie .cookies .consent .notice .alert .modal .popup .hidden".split()
)
ADVERTS = ".ad .ads .advert .advertisement .banner .promo .sponsor .sponsored".split()
FORMS = "form search .newsletter .subscribe .signup .login".split()
COMMENTS = ".comment .comments .reply .replies .discussion".split()
WRAPPERS = "section .page .container .wrapper .row .col .inner .body .text .box".split()

_BOILERPLATE_MARKERS = frozenset(
    MENUS + HEADERS + FOOTERS + SIDEBARS + NOTICES + ADVERTS + FORMS + COMMENTS
)
_ARTICLE_PARTS = (
    *[["p"]] * 8,
    ["h2"],
    ["h3"],
    ["ul", "li"],
    ["ol", "li"],
    ["blockquote"],
    ["blockquote", "p"],
    ["pre"],
    ["table", "tbody", "tr", "td"],
    ["figure", "figcaption"],
    ["div"],
)


class PageExample(NamedTuple):
    blocks: Sequence[Block]
    is_content: Sequence[bool]


def label_by_markup(blocks: Sequence[Block]) -> PageExample:
    """Label the non-boilerplate blocks in the page's main section as content.

    If there are none, fall back to non-boilerplate blocks with a link density below 0.5.
    """
    is_candidate = [
        _BOILERPLATE_MARKERS.isdisjoint(block.path) or _is_headline(block)
        for block in blocks
    ]
    in_main = [
        candidate and not block.path.isdisjoint(MAIN)
        for candidate, block in zip(is_candidate, blocks)
    ]
    if any(in_main):
        return PageExample(blocks, in_main)
    is_prose = [
        candidate and block.link_share < 0.5
        for candidate, block in zip(is_candidate, blocks)
    ]
    return PageExample(blocks, is_prose)


def generate_synthetic_pages(
    examples: Sequence[PageExample], count: int, seed: int
) -> list[PageExample]:
    """Generate ``count`` pages from the examples' content blocks, or none if there is no content."""
    texts = [
        block.text
        for example in examples
        for block, is_content in zip(*example)
        if is_content
    ]
    generator = _PageGenerator(texts, Random(seed))
    return [PageExample(*zip(*generator.page())) for _ in range(count if texts else 0)]


def _is_headline(block: Block) -> bool:
    return (
        block.tag == "h1"
        and "article" in block.path
        and _BOILERPLATE_MARKERS & block.path <= set(HEADERS)
    )


class _PageGenerator:
    def __init__(self, texts: Sequence[str], rng: Random):
        self._texts, self._random = texts, rng

    def page(self) -> Iterator[tuple[Block, bool]]:
        rng = self._random
        root_path = (
            {"div", *rng.sample(WRAPPERS, rng.randint(0, 2))}
            if self._maybe()
            else set()
        )
        if self._maybe(0.1):
            root_path |= {"table", "tr", "td"}
        has_markers = self._maybe(0.75)

        def sample_boilerplate(*sections: list[str]) -> Iterator[tuple[Block, bool]]:
            for section in rng.sample(sections, rng.randint(0, len(sections))):
                yield from self._around(section, root_path, has_markers)

        yield from sample_boilerplate(HEADERS, MENUS, NOTICES, ADVERTS, SIDEBARS, FORMS)
        main_path = root_path | (
            self._named(MAIN) if has_markers and self._maybe(0.8) else {"div"}
        )
        main_path |= set(rng.sample(WRAPPERS + MAIN * has_markers, rng.randint(0, 2)))
        if self._maybe(0.85):
            header_path = (
                self._named(HEADERS)
                if "article" in main_path and self._maybe(0.3)
                else set()
            )
            yield self._block(main_path | header_path, ["h1"], 14), True
        for _ in range(rng.choice((0, 1, 1, 2, 3, 5, 8, 12))):
            tags = rng.choice(_ARTICLE_PARTS)
            for _ in range(rng.randint(1, 3) if tags[-1] in ("p", "li", "td") else 1):
                max_words = 0 if tags[-1] in ("p", "div", "pre", "blockquote") else 16
                yield self._block(
                    main_path, tags, max_words, 0.4 * rng.random() ** 6
                ), True
            if has_markers and self._maybe(0.15):
                inline_section = rng.choice((ADVERTS, SIDEBARS, FORMS, NOTICES))
                yield from self._around(inline_section, main_path, True)
        yield self._block(main_path, ["p"]), True
        if has_markers and self._maybe(0.4):
            yield from self._around(
                rng.choice((COMMENTS, SIDEBARS, FOOTERS, MENUS)), main_path, True
            )
        yield from sample_boilerplate(
            COMMENTS, SIDEBARS, ADVERTS, FORMS, NOTICES, MENUS
        )
        yield from sample_boilerplate(FOOTERS)

    def _around(
        self, section: list[str], parent_path: set[str], has_markers: bool
    ) -> Iterator[tuple[Block, bool]]:
        """Yield boilerplate blocks. Without markers, only links or a copyright sign identify them."""
        rng = self._random
        path = parent_path | (self._named(section) if has_markers else {"div"})
        if section is FOOTERS:
            block = self._block(
                path, [rng.choice(("p", "div"))], 14, 0.3 * rng.random() ** 3
            )
            if not has_markers or self._maybe():
                block = block._replace(text=f"© {block.text}")
            yield block, False
        elif (
            section is MENUS
            or not has_markers
            or (section is SIDEBARS and self._maybe())
        ):
            tags = rng.choice((["ul", "li"], ["ul", "li"], ["div"], ["p"]))
            for _ in range(rng.randint(1, 5)):
                yield self._block(path, tags, 8, 1 - 0.35 * rng.random() ** 3), False
        else:
            if section is COMMENTS:
                path |= set(rng.sample(MAIN + WRAPPERS, rng.randint(0, 2)))
            section_tag = [
                max(
                    (marker for marker in path - parent_path if marker in section),
                    default="div",
                )
            ]
            section_tag = ["div"] if section_tag[0].startswith(".") else section_tag
            for _ in range(rng.randint(1, 3)):
                tags = rng.choice([*_ARTICLE_PARTS, *[section_tag] * 6])
                if section is HEADERS and self._maybe():
                    tags = ["h1"]
                yield self._block(path, tags, rng.choice((8, 25, 0))), False

    def _named(self, markers: list[str]) -> set[str]:
        marker = markers[0] if self._maybe(0.25) else self._random.choice(markers)
        return {"div", marker} if marker.startswith(".") else {marker}

    def _block(
        self,
        path: set[str],
        tags: list[str],
        max_words: int = 0,
        link_share: float = 0.0,
    ) -> Block:
        text = self._random.choice(self._texts)
        if max_words:
            word_count = self._random.randint(1, max_words)
            text = " ".join(text.split(maxsplit=word_count)[:word_count])
        return Block(text, tags[-1], frozenset(path).union(tags), link_share)

    def _maybe(self, probability: float = 0.5) -> bool:
        return self._random.random() < probability
