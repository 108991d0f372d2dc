"""Parse a page's visible text into blocks annotated with DOM position and markup hints."""

import math
import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Matches a comment, tag or declaration. As in browsers, an unclosed one consumes the remaining
# input, so no text is scanned twice. Python's built-in parser can be quadratic on such pages.
_QUOTED = r""" "[^"]*+"? | '[^']*+'? """
_MARKUP = re.compile(
    rf"""<(?: !-- (?: -?> | .*? (?: --!?> | \Z) )
            | (?P<slash> /?) (?P<tag> [a-zA-Z][^\s/>]*+)
              (?P<attributes> (?: [^>=]++ | =\s*+(?:{_QUOTED})? )*+) >?
            | [!?/] [^>]*+ >? )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(rf"([^\s=/]++) (?: \s*+=\s*+ ({_QUOTED} | \S*+) )?", re.VERBOSE)
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,}+;?")

# HTML tags, grouped by how they affect text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr "
    "output picture q rp rt ruby s samp small source span strike strong sub sup time tt u var "
    "wbr".split()
)
SUBHEADINGS = ("h2", "h3", "h4", "h5", "h6")
_IGNORED_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
BOILERPLATE_TAGS = set("aside dialog footer header menu nav".split())
# Start tags that implicitly close an open element whose end tag is optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that indicate ads, other boilerplate, or main content.
_ADVERT_WORDS = set(
    "ad ads adsbygoogle adsense advert advertisement advertising adverts".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | set(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies copyright dialog discussion disqus foot footer gdpr header login masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply respond search share sharing side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
_CONTENT_WORDS = set("article articlebody content entry main post story".split())
# Modifier classes such as "has-sidebar" or "tag-social" do not indicate an element's purpose.
_MODIFIER_CLASS = re.compile(r"(?:^|[\s_-])(?:has|with|no|tag|category)[_-]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Bit flags for hints that an element contains the main content, most explicit first.
CONTENT_HINTS = AS_ARTICLE, AS_MAIN, BY_NAME = 4, 2, 1


@dataclass(eq=False, slots=True)
class Element:
    """A DOM element, including state inherited from its ancestors."""

    tag: str
    parent: "Element | None" = None
    depth: int = 0
    claims: int = 0
    linked: bool = False
    unseen: bool = False
    # The nearest block-level, boilerplate and `<article>` ancestor-or-self, respectively.
    box: "Element | None" = None
    furniture: "Element | None" = None
    article: "Element | None" = None
    # Pre-order indices of this element and its last descendant; `last_inside` is set on close.
    number: int = 0
    last_inside: float = math.inf

    def holds(self, other: "Element") -> bool:
        """Return whether `other` is this element or one of its descendants."""
        return self.number <= other.number <= self.last_inside


@dataclass(slots=True)
class Block:
    """A run of text between two block-level tags or line breaks."""

    text: str
    link_share: float
    box: Element


def text_blocks(html: str) -> list[Block]:
    """Return non-blank blocks in document order, with entities decoded and whitespace collapsed."""
    parser, position = _ParserState(), 0
    while markup := _MARKUP.search(html, position):
        parser.add_text(html[position : markup.start()])
        position = markup.end()
        if not markup["tag"]:
            continue
        tag = markup["tag"].lower()
        attributes = markup["attributes"]
        is_self_closing = attributes == "/" or attributes.endswith((" /", '"/', "'/"))
        if markup["slash"]:
            parser.end(tag)
        elif tag in _RAW_TEXT_END_PATTERNS and not is_self_closing:
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
        else:
            parser.start(tag, attributes)
            if is_self_closing:
                parser.end(tag)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks


class _ParserState:
    """Tracks the parsed blocks and the stack of open elements."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._top = Element("")
        self._top.box = self._top
        self._open = Counter()
        self._started = 0
        self._parts: list[str] = []
        self._link_chars = 0

    def start(self, tag: str, attributes: str) -> None:
        if not _is_inline(tag, self._top) and tag not in _IGNORED_TAGS:
            tags_to_close = (
                () if tag in _VOID_TAGS else ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            )
            while self._top.box.tag in tags_to_close:
                self.end(self._top.box.tag)
            if not self._top.unseen:
                self.end_block()
        if tag not in _VOID_TAGS:
            self._top = _create_child_element(self._top, tag, attributes)
            self._top.number = self._started = self._started + 1
            self._open[tag] += 1

    def end(self, tag: str) -> None:
        while self._open[tag]:
            element = self._top
            if element.box is element and not element.unseen:
                self.end_block()
            element.last_inside = self._started
            self._top = element.parent
            self._open[element.tag] -= 1
            if element.tag == tag:
                break

    def add_text(self, text: str) -> None:
        if text and not self._top.unseen:
            if "&" in text:
                text = unescape(
                    _OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text)
                )
            self._parts.append(text)
            self._link_chars += len(text.strip()) if self._top.linked else 0

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(text, min(self._link_chars / len(text), 1), self._top.box)
                )
            self._parts, self._link_chars = [], 0


def _is_inline(tag: str, parent: Element) -> bool:
    """Return whether a tag is inline. Custom (hyphenated) elements are inline only inside `<p>`."""
    return tag in _INLINE_TAGS or ("-" in tag and parent.box.tag == "p")


def _create_child_element(parent: Element, tag: str, attribute_text: str) -> Element:
    matches = _ATTRIBUTE.findall(attribute_text) if attribute_text else ()
    attributes = {name.lower(): value.strip("\"'") for name, value in matches}
    hint_words, is_hidden = set(), False
    if attributes and tag not in ("html", "body"):
        hint_words = _extract_hint_words(tag, attributes)
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
    element = Element(tag, parent, parent.depth + 1, parent.claims)
    element.linked = parent.linked or (tag == "a" and "href" in attributes)
    element.unseen = parent.unseen or is_hidden or tag in _IGNORED_TAGS
    element.box, element.furniture = parent.box, parent.furniture
    element.article = element if tag == "article" else parent.article
    if _is_inline(tag, parent):
        # An inline ad cannot be classified separately from its block, so skip its text.
        element.unseen |= not hint_words.isdisjoint(_ADVERT_WORDS)
    else:
        element.box = element
        if (
            tag in BOILERPLATE_TAGS
            or tag == "form"
            or not hint_words.isdisjoint(_BOILERPLATE_WORDS)
        ):
            element.furniture = element
        element.claims |= 0 if hint_words.isdisjoint(_CONTENT_WORDS) else BY_NAME
        element.claims |= {"main": AS_MAIN, "article": AS_ARTICLE}.get(tag, 0)
    return element


def _extract_hint_words(tag: str, attributes: dict[str, str]) -> set[str]:
    """Extract words hinting at an element's purpose. Skip heading ids, which repeat the text."""
    keys = (
        "class",
        "role",
        "itemprop",
        *(() if tag == "h1" or tag in SUBHEADINGS else ("id",)),
    )
    hint_text = " ".join(attributes.get(key, "") for key in keys)
    words = {
        word.lower() for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub(" ", hint_text))
    }
    return words | ({attributes.get("aria-label", "").lower()} & _ADVERT_WORDS)
