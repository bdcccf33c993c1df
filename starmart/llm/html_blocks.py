"""Parse HTML into text blocks linked to their position in the element tree. Any string is accepted."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# HTML tag categories: block-level elements, void elements, and elements whose content is not rendered as text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre search section summary table "
    "tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
RAW_TEXT_TAGS = (
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "textarea",
    "title",
)
# Class or id tokens that identify an ad. Ads are skipped even in the middle of a sentence.
ADVERT_NAMES = frozenset("ad ads adsbygoogle advert advertisement sponsored".split())
# Open elements that a start tag implicitly closes, innermost first, because their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?![\w-])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_NEXT_RAW_TEXT_TAG = {
    tag: re.compile(rf"<(/?){tag}(?![\w-])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as has-sidebar or tag-cookies describe an element's contents or topic, not its role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*")
_OVERLONG_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its class, id and role tokens and the range of blocks it contains."""

    tag: str
    names: frozenset[str]
    parent: "Element | None"
    depth: int
    first: int
    end: int = 0
    unseen: bool = False
    in_link: bool = False


class Block(NamedTuple):
    """The text between two block boundaries, with its innermost enclosing block element and its link density."""

    text: str
    element: Element
    link_share: float


class Page:
    """A parsed page's ``blocks`` and block-level ``elements``, in document order. The first element is the root."""

    def __init__(self, markup: str):
        self.blocks: list[Block] = []
        self.elements = [Element("body", frozenset(), None, 0, 0)]
        self._open, self._open_blocks, self._open_tags = (
            self.elements[:],
            self.elements[:],
            Counter(),
        )
        self._pieces: list[str] = []
        self._link_length, self._after_break = 0, False
        position = 0
        while token := _MARKUP.search(markup, position):
            self._add_text(markup[position : token.start()])
            position = token.end()
            tag = (token[2] or "").lower()
            if token[1]:
                self._end(tag)
            elif tag in _RAW_TEXT_END:
                # Browsers ignore the slash in <script/>, so it self-closes only if no end tag follows, as in XHTML.
                if (
                    not _is_self_closing(token[3])
                    or _NEXT_RAW_TEXT_TAG[tag].search(markup, position)[1]
                ):
                    position = _RAW_TEXT_END[tag].search(markup, position).end()
            elif tag:
                self._start(tag, token[3])
        self._add_text(markup[position:])
        while self._open:
            self._close_innermost()

    def _add_text(self, raw: str) -> None:
        if raw and not self._open[-1].unseen:
            text = (
                html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self._pieces.append(text)
            self._link_length += len(text.strip()) if self._open[-1].in_link else 0
            self._after_break = self._after_break and text.isspace()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS or (tag == "br" and self._after_break):
            self._finish_block()
        if tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        for implied_end_tag in (
            ("p", *_IMPLIED_END_TAGS.get(tag, ())) if tag in BLOCK_TAGS else ()
        ):
            if self._open_blocks[-1].tag == implied_end_tag:
                self._end(implied_end_tag)
        if tag not in VOID_TAGS and not (_is_self_closing(attributes) and tag != "a"):
            self._push(
                tag,
                {
                    name.lower(): "".join(value)
                    for name, *value in _ATTRIBUTE.findall(attributes)
                },
            )

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        enclosing = self._open[-1]
        parent = self._open_blocks[-1]
        element = Element(tag, frozenset(), parent, parent.depth + 1, len(self.blocks))
        element.unseen, element.in_link = (
            enclosing.unseen or tag in NON_TEXT_TAGS,
            enclosing.in_link,
        )
        if attributes:
            raw_names = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
            )
            element.names = frozenset(
                map(str.lower, _NAME_WORD.findall(_MODIFIER_CLASS.sub("", raw_names)))
            )
            element.unseen |= tag in ("a", "ins", "span") and bool(
                element.names & ADVERT_NAMES
            )
            element.unseen |= "hidden" in attributes or bool(
                _HIDDEN_STYLE.search(attributes.get("style", ""))
            )
            element.in_link |= tag == "a" and "href" in attributes
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in BLOCK_TAGS:
            self._open_blocks.append(element)
            self.elements.append(element)

    def _end(self, tag: str) -> None:
        """Close the element and its descendants. Unmatched and inline end tags never close a visible block."""
        while self._open_tags[tag]:
            at_visible_block = (
                self._open[-1] is self._open_blocks[-1] and not self._open[-1].unseen
            )
            if (
                at_visible_block and tag not in BLOCK_TAGS
            ) or self._close_innermost().tag == tag:
                return

    def _close_innermost(self) -> Element:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element is self._open_blocks[-1]:
            self._finish_block()
            self._open_blocks.pop().end = len(self.blocks)
        return element

    def _finish_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                Block(
                    text, self._open_blocks[-1], min(self._link_length / len(text), 1.0)
                )
            )
        self._pieces, self._link_length, self._after_break = [], 0, False


def _is_self_closing(attributes: str) -> bool:
    """Return whether a tag ends in a slash that is not part of an unquoted value such as ``src=/lib/``."""
    return attributes.endswith("/") and not any(
        attr[-1].endswith("/") for attr in _ATTRIBUTE.findall(attributes)[-1:]
    )
