"""A lenient HTML parser that builds a tree of block elements with text nodes as leaves."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

TEXT_TAG = "#text"

# Keywords in tag names, ids, classes and roles that indicate the purpose of a page section.
CUE_WORDS = {
    "article": "article articlebody entry post story",
    "main": "body content main prose text",
    "menu": "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination toolbar",
    "header": "banner header masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary rail side sidebar widget widgets",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice popup",
    "paywall": "locked members metered paywall premium subscriber subscribers",
    "advert": "ad ads adsense advert advertisement advertising promo sponsor sponsored",
    "form": "fieldset form login newsletter search signup subscribe",
    "comments": "comment commentlist comments replies reply respond",
    "discussion": "discussion feedback responses",
    "links": "popular recommended related share sharing social tags teaser trending",
}
CUE_BITS = {cue: 1 << position for position, cue in enumerate(CUE_WORDS)}
CONTENT_CUES = CUE_BITS["article"] | CUE_BITS["main"]
BOILERPLATE_CUES = sum(CUE_BITS.values()) & ~CONTENT_CUES

# Words that only describe an element's position or shape, so they do not make a cue ambiguous.
LAYOUT_WORDS = (
    "area articles bar block bottom box btn button buttons col column container global inline inner"
    " item items left link links list media module outer page panel posts primary reader right row"
    " secondary section site slot stories thread top unit user wrap wrapper"
).split()
# Name prefixes that indicate an element's state or topic, as in has-sidebar or tag-advertising.
_STATE_WORDS = frozenset("category has hide is no show tag with without".split())
# Name suffixes that indicate state, as in comments-open.
_STATE_SUFFIXES = frozenset("closed disabled enabled off on open".split())

_WORD_TO_CUE = {
    word: CUE_BITS[cue] for cue, words in CUE_WORDS.items() for word in words.split()
}
_KNOWN_WORDS = frozenset([*_WORD_TO_CUE, *LAYOUT_WORDS])
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "data-testid")

# Standard HTML elements, grouped by how they are rendered.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup legend li main menu nav ol p pre search section"
    " summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg"
    " template textarea title video".split()
)
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))

# Elements with optional end tags, keyed by the start tag that implicitly closes them.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Character references with thousands of digits exceed Python's integer string conversion limit.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#([0-9]{100,})")


@dataclass(slots=True)
class Node:
    """A block element, or a whitespace-collapsed text node if the tag is `TEXT_TAG`.

    ``cues`` come from unambiguous names, like comment-list. ``hints`` come from ambiguous names,
    like side-effects.
    """

    tag: str
    parent: int
    cues: int = 0
    hints: int = 0
    text: str = ""
    link_chars: int = 0
    n_tags: int = 0


def parse_html(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, starting with a root that is its own parent.

    Accepts any string. Text in scripts, styles, controls and hidden elements is dropped, and line
    breaks are treated as whitespace.
    """
    builder = _TreeBuilder()
    builder.feed(
        _OVERLONG_CHARREF_PATTERN.sub(_shorten_charref, html.removeprefix("\ufeff"))
    )
    builder.close()
    return builder.nodes


class _OpenElement(NamedTuple):
    """An unclosed element and the parser state that applies to its direct children."""

    tag: str
    block: int
    inline_cues: int = 0
    in_link: bool = False
    unseen: bool = False


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("body", 0)]
        self._open = [_OpenElement("body", 0)]
        self._n_open: Counter[str] = Counter()
        self._run: list[tuple[str, _OpenElement]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        breaks_text = tag in _BLOCK_TAGS or tag == "hr"
        if breaks_text:
            self._end_implied(tag)
        elif tag == "a":
            self.handle_endtag("a")
        parent, attr_map = self._open[-1], dict(attrs)
        hidden = "hidden" in attr_map or bool(
            _HIDDEN_STYLE_PATTERN.search(attr_map.get("style") or "")
        )
        skip_text = parent.unseen or hidden or tag in _IGNORED_TAGS
        if breaks_text and not skip_text:
            self._end_run()
        self.nodes[parent.block].n_tags += 1
        if tag in _VOID_TAGS:
            if tag == "br":
                self.handle_data(" ")
            return
        names = self._names(tag, attr_map)
        in_link = parent.in_link or (tag == "a" and self._leads_away(attr_map))
        if tag in _BLOCK_TAGS:
            self.nodes.append(Node(tag, parent.block, *_extract_cues_and_hints(names)))
            self._open.append(
                _OpenElement(tag, len(self.nodes) - 1, 0, in_link, skip_text)
            )
        else:
            cues = parent.inline_cues | _extract_cues_and_hints(names)[0]
            self._open.append(_OpenElement(tag, parent.block, cues, in_link, skip_text))
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in HEADING_TAGS and self._block_tag() in HEADING_TAGS:
            tag = self._block_tag()
        if not self._n_open[tag]:
            return
        if tag in _BLOCK_TAGS or tag in _IGNORED_TAGS or self._open[-1].unseen:
            self._end(tag)
        elif (
            next(
                e.tag
                for e in reversed(self._open)
                if e.tag == tag or e.tag in _BLOCK_TAGS
            )
            == tag
        ):
            self._end(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._run.append((data, self._open[-1]))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        # Avoid emitting a truncated tag or comment at the end of the input as text.
        if not re.match("<[a-zA-Z/!?]", self.rawdata):
            super().close()
        self._end_run()

    def _block_tag(self) -> str:
        return self.nodes[self._open[-1].block].tag

    def _names(self, tag: str, attr_map: dict[str, str | None]) -> str:
        """Return the element's tag and naming attribute values, separated by spaces.

        Inline elements in code are skipped, as names such as comment are only syntax highlighting.
        """
        if tag not in _BLOCK_TAGS and (self._n_open["pre"] or self._n_open["code"]):
            return ""
        names = [attr_map.get(name) or "" for name in _NAMING_ATTRIBUTES]
        aria_label = "-".join((attr_map.get("aria-label") or "").split())
        return " ".join(["form" if tag == "label" else tag, *names, aria_label])

    def _leads_away(self, attr_map: dict[str, str | None]) -> bool:
        """Return whether an anchor is a link, excluding fragment links (permalinks) in headings."""
        is_permalink = self._block_tag() in HEADING_TAGS and (
            attr_map.get("href") or ""
        ).startswith("#")
        return "href" in attr_map and not is_permalink

    def _end_implied(self, start_tag: str) -> None:
        tags_to_close = ("p", *_IMPLIED_END_TAGS.get(start_tag, ()))
        while self._block_tag() in tags_to_close and not self._in_unseen_inline():
            self._end(self._block_tag())

    def _in_unseen_inline(self) -> bool:
        return self._open[-1].unseen and any(self._n_open[tag] for tag in _IGNORED_TAGS)

    def _end(self, tag: str) -> None:
        """Close the innermost element with this tag, along with any unclosed descendants."""
        while True:
            closed = self._open.pop()
            self._n_open[closed.tag] -= 1
            if closed.tag in _BLOCK_TAGS and not closed.unseen:
                self._end_run()
            if closed.tag == tag:
                return

    def _end_run(self) -> None:
        fragments, self._run = self._run, []
        if text := " ".join("".join(data for data, _ in fragments).split()):
            parts = [
                (len(data.strip()), element)
                for data, element in fragments
                if data.strip()
            ]
            cues = BOILERPLATE_CUES
            for _, element in parts:
                cues &= element.inline_cues
            link_chars = min(
                len(text), sum(size for size, element in parts if element.in_link)
            )
            self.nodes.append(
                Node(TEXT_TAG, parts[0][1].block, cues, 0, text, link_chars)
            )


def _shorten_charref(reference: re.Match) -> str:
    """Return an equivalent, shorter character reference; eight digits exceed any code point."""
    return "&#" + (reference[1].lstrip("0")[:8] or "0")


@lru_cache(maxsize=4096)
def _extract_cues_and_hints(names: str) -> tuple[int, int]:
    cues = hints = 0
    for name in names.split():
        tokens = re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", name)
        words = [
            word for token in tokens for word in _split_compound_name(token.lower())
        ]
        cue_mask = sum({_WORD_TO_CUE.get(word, 0) for word in words})
        if all(word in _WORD_TO_CUE or word in LAYOUT_WORDS for word in words):
            cues |= cue_mask
        elif words[0] not in _STATE_WORDS and words[-1] not in _STATE_SUFFIXES:
            cues = cues | cue_mask & CONTENT_CUES
            hints = hints | cue_mask & BOILERPLATE_CUES
    return cues, hints


def _split_compound_name(token: str) -> tuple[str, ...]:
    """Split a compound like pagefooter into two known words, or leave the token unsplit."""
    if token in _KNOWN_WORDS:
        return (token,)
    prefixes = sorted(filter(token.startswith, _KNOWN_WORDS))
    splits = ((prefix, token.removeprefix(prefix)) for prefix in prefixes)
    return next(filter(_KNOWN_WORDS.issuperset, splits), (token,))
