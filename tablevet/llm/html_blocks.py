"""Parse HTML into leaf blocks: runs of visible text annotated with their ancestors' context."""

import re
import string
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Elements that delimit a text block.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)

# Elements without an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Elements whose content is not rendered as page text.
_NON_TEXT_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)

# Open elements that each start tag implicitly closes. Any block also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Layout cues and the class, id or role keywords that indicate them.
_CUE_WORDS = {
    "advert": "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored",
    "byline": "author byline dateline meta tags",
    "comments": "comment comments discussion disqus replies reply respond responses",
    "content": "article content entry main post story",
    "footer": "colophon contentinfo copyright foot footer legal",
    "header": "banner header masthead topbar",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination",
    "notice": "alert consent cookie cookies gdpr modal newsletter notice popup signup subscribe",
    "sidebar": "aside complementary popular recommended related share side sidebar social widget",
}
_WORD_TO_CUE = {
    word: cue for cue, words in _CUE_WORDS.items() for word in words.split()
}

# Semantic elements whose tag alone indicates a cue.
_TAG_TO_CUE = {
    "article": "article",
    "aside": "sidebar",
    "dialog": "notice",
    "footer": "footer",
    "form": "form",
    "header": "header",
    "main": "main",
    "menu": "menu",
    "nav": "menu",
}

_BOILERPLATE_CUES = frozenset(
    {*_CUE_WORDS, *_TAG_TO_CUE.values()} - {"article", "content", "main"}
)

# Matches a comment, raw text element, tag or declaration. An unclosed construct consumes the rest
# of the page, so no input is scanned twice.
_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
        | (script|style|textarea|title)(?=[\s>]).*?(?:</\1[^>]*+>?|\Z)
        | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
          (?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
        | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{1000,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Box:
    """A block-level element containing the blocks with indices in ``[first, end)``.

    ``tags`` and ``cues`` include those inherited from ancestors. ``nearest`` holds the cues of the
    closest element that has any, and ``clutter`` is the closest element with a boilerplate cue.
    """

    tag: str
    parent: "Box | None"
    tags: frozenset[str]
    cues: frozenset[str]
    nearest: frozenset[str]
    first: int
    end: int = 0
    clutter: "Box | None" = None

    def holds(self, block_index: int) -> bool:
        return self.first <= block_index < self.end


@dataclass(slots=True)
class Block:
    """A run of text with its innermost enclosing box and its link density."""

    text: str
    box: Box
    link_share: float


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return non-empty blocks in document order, with entities decoded and whitespace collapsed.

    Missing end tags are inferred, unmatched ones are ignored, and ``<br>`` ends a block.
    """
    parser, pos = _BlockParser(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > pos:
            parser.text(html[pos : markup.start()])
        pos, (is_end_tag, tag, raw_attrs) = markup.end(), markup.group(
            "end", "tag", "rest"
        )
        if is_end_tag:
            parser.end(tag.lower())
        elif tag and not (raw_attrs.endswith("/") and tag.lower() in _NON_TEXT_TAGS):
            attr_pairs = _ATTRIBUTE.findall(raw_attrs) if raw_attrs else ()
            parser.start(
                tag.lower(), {name.lower(): value for name, value in attr_pairs}
            )
    parser.text(html[pos:])
    return parser.finish()


@dataclass(slots=True)
class _OpenElement:
    """An element on the parser stack, with the link and visibility state of its text."""

    tag: str
    box: Box
    in_link: bool
    unshown: bool


class _BlockParser:
    def __init__(self) -> None:
        root = Box("", None, frozenset(), frozenset(), frozenset(), 0)
        self._open = [_OpenElement("", root, False, False)]
        self._open_tags = Counter([""])
        self._blocks = []
        self._parts = []
        self._link_chars = 0

    def finish(self) -> list[Block]:
        self._end_block()
        self._close_up_to("")
        return self._blocks

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block and not self._open[-1].unshown:
            self._end_block()
        if tag in _VOID_TAGS:
            return
        while is_block and self._open[-1].box.tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            if self._open[-1].tag in _NON_TEXT_TAGS:
                break
            self._close_up_to(self._open[-1].box.tag)

        parent = self._open[-1]
        box = self._box(tag, attributes, parent.box) if is_block else parent.box
        is_hidden = (
            parent.unshown or tag in _NON_TEXT_TAGS or _is_hidden(tag, attributes)
        )
        self._open.append(
            _OpenElement(tag, box, parent.in_link or "href" in attributes, is_hidden)
        )
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].unshown:
            self._end_block()
        if self._open_tags[tag]:
            self._close_up_to(tag)

    def text(self, source: str) -> None:
        element = self._open[-1]
        if not element.unshown:
            self._parts.append(_decode_entities(source))
            self._link_chars += element.in_link and len(self._parts[-1].strip())

    def _box(self, tag: str, attributes: dict[str, str], parent: Box) -> Box:
        cues = frozenset([_TAG_TO_CUE[tag]] if tag in _TAG_TO_CUE else [])
        # Skip <html> and <body>: their classes, such as "has-sidebar", describe the whole page.
        if attributes and tag not in ("html", "body"):
            attr_text = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role")
            )
            words = (
                word.lower().rstrip(string.digits)
                for word in _NAME_WORD.findall(attr_text)
            )
            cues |= {_WORD_TO_CUE[word] for word in words if word in _WORD_TO_CUE}
        nearest_cues = cues or parent.nearest
        start_index = len(self._blocks)
        box = Box(
            tag,
            parent,
            parent.tags | {tag},
            parent.cues | cues,
            nearest_cues,
            start_index,
        )
        box.clutter = parent.clutter if _BOILERPLATE_CUES.isdisjoint(cues) else box
        return box

    def _close_up_to(self, tag: str) -> None:
        while True:
            element = self._open[-1]
            if element.tag == element.box.tag:
                if not element.unshown:
                    self._end_block()
                element.box.end = len(self._blocks)
            self._open_tags[self._open.pop().tag] -= 1
            if element.tag == tag:
                return

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                link_density = min(self._link_chars / len(text), 1)
                self._blocks.append(Block(text, self._open[-1].box, link_density))
            self._parts, self._link_chars = [], 0


def _decode_entities(source: str) -> str:
    # Python rejects integers with thousands of digits, and no valid code point is that large.
    return (
        unescape(_OVERLONG_REFERENCE.sub("\ufffd", source)) if "&" in source else source
    )


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    if not attributes or tag in ("html", "body"):
        return False
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
