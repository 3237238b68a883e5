"""Parse a web page into text blocks and the element subtrees that span them. Malformed HTML is parsed best-effort."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum

import xxhash

# Elements that delimit a text block.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)
# Elements that have no content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that are not article content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
# The open elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in classes, ids and roles that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies disqus footer gdpr header masthead menu menubar
    modal nav navbar navigation newsletter notice pagination popup promo related reply replies search share sharing
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# A class with one of these prefixes describes the article or layout regardless of what follows, e.g. `has-sidebar`.
_MODIFIERS = frozenset("category has is no tag with without".split())

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
          |[!?][^>]*>?
          |(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
          |(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_MAY_HIDE = re.compile("hidden|none", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Used to truncate numeric references: no code point has this many digits, and Python rejects very long integer strings.
_LONG_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")


class BoilerplateHint(IntEnum):
    """How strongly the markup indicates that an element is boilerplate."""

    NONE = 0
    # A class, id or role contains a boilerplate keyword, e.g. `binary-search`.
    MENTIONED = 1
    # A class, id or role starts with a keyword, e.g. `adBox` or `related-work`.
    NAMED = 2
    # The element has a boilerplate tag, has a class, id or role made up entirely of keywords, or is hidden.
    DECLARED = 3


@dataclass(slots=True)
class Element:
    """An element subtree spanning the page's blocks from `first` (inclusive) to `end` (exclusive)."""

    tag: str
    first: int
    end: int = 0
    # Hash of the subtree's tags and text. Attributes are excluded, since sites vary them between pages.
    digest: int = 0
    depth: int = 0
    hint: BoilerplateHint = BoilerplateHint.NONE
    # Whether "header" is the only boilerplate hint. Articles can have headers too.
    is_header: bool = False
    is_main: bool = False
    parts: list[str] = field(default_factory=list)

    def holds(self, other: "Element") -> bool:
        return (
            self.first <= other.first
            and other.end <= self.end
            and self.depth <= other.depth
        )


class Outline:
    """A parsed page: text `blocks` in document order, a link-only mask (`is_link`) and the non-empty `elements`."""

    def __init__(self, page: str):
        self.blocks: list[str] = []
        self.is_link: list[bool] = []
        self.elements: list[Element] = []
        self._open = [Element("", 0)]
        self._open_tags = Counter()
        self._text = []
        self._has_plain_text = False
        self._in_link = False
        # The control or hidden inline element being skipped: its tag, same-tag nesting depth and enclosing block depth.
        self._muted_tag = None
        self._muted_depth = 0
        self._muted_level = 0
        # Stack of open inline tags, starting at a boilerplate element. A block is dropped if all its text is in them.
        self._named_tags = []
        self._has_unnamed_text = False

        leading_text, *tokens = _MARKUP.split(page.removeprefix("\ufeff"))
        self._add_text(leading_text)
        for closing_slash, tag, attributes, text in zip(
            tokens[1::5], tokens[2::5], tokens[3::5], tokens[4::5], strict=True
        ):
            if closing_slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()
        while len(self._open) > 1:
            self._close()

    def _add_text(self, text: str) -> None:
        if not self._muted_depth:
            if "&" in text:
                text = html.unescape(_LONG_REFERENCE.sub(r"&#\1", text))
            self._text.append(text)
            self._has_plain_text = (
                self._has_plain_text
                or not self._in_link
                and any(map(str.isalnum, text))
            )
            self._has_unnamed_text = (
                self._has_unnamed_text or not self._named_tags and bool(text.strip())
            )

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._close()
            if tag not in _VOID_TAGS:
                self._open.append(
                    Element(
                        tag,
                        len(self.blocks),
                        0,
                        0,
                        len(self._open),
                        *_classify_element(tag, attributes),
                    )
                )
                self._open_tags[tag] += 1
        elif tag == "br":
            self._text.append(" ")
        elif (
            tag not in _VOID_TAGS
            and tag not in ("html", "body")
            and not _is_self_closing(attributes)
        ):
            if self._muted_depth:
                self._muted_depth += tag == self._muted_tag
            elif tag in _BOILERPLATE_TAGS or _is_hidden(attributes):
                self._muted_tag, self._muted_depth, self._muted_level = (
                    tag,
                    1,
                    len(self._open),
                )
            # Inside <pre>, classes such as `comment` are only for syntax highlighting.
            elif (
                self._named_tags
                or not self._open_tags["pre"]
                and _classify_element(tag, attributes)[0] == BoilerplateHint.DECLARED
            ):
                self._named_tags.append(tag)
            self._in_link = self._in_link or tag == "a" and "href" in attributes.lower()

    def _end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if self._open_tags[tag]:
                while self._close() != tag:
                    continue
        else:
            self._muted_depth -= bool(self._muted_depth) and tag == self._muted_tag
            self._in_link = self._in_link and tag != "a"
            if self._named_tags[-1:] == [tag]:
                self._named_tags.pop()
            elif self._named_tags[:1] == [tag]:
                self._named_tags.clear()

    def _end_block(self) -> None:
        if self._text:
            if self._has_unnamed_text:
                block = " ".join("".join(self._text).split())
                self.blocks.append(block)
                self.is_link.append(
                    not self._has_plain_text and any(map(str.isalnum, block))
                )
                self._open[-1].parts.append(block)
            self._text, self._has_plain_text, self._has_unnamed_text = [], False, False
        self._named_tags.clear()

    def _close(self) -> str:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        # An unclosed inline element ends with its enclosing block.
        if self._muted_depth and len(self._open) < self._muted_level:
            self._muted_depth = 0
        self._in_link = False
        if element.parts:
            element.end = len(self.blocks)
            element.digest = (
                xxhash.xxh3_64_intdigest(
                    "\n".join([element.tag, *element.parts]).encode()
                )
                >> 1
            )
            self._open[-1].parts.append(f"\t{element.digest}")
            self.elements.append(element)
        return element.tag


def _is_self_closing(attributes: str) -> bool:
    """Return whether a start tag ends in a slash that is not part of an unquoted attribute value."""
    return attributes == "/" or attributes.endswith(('"/', "'/", " /"))


def _parse_attributes(attributes: str) -> list[tuple[str, str]]:
    return [
        (name.lower(), "".join(value_groups))
        for name, *value_groups in _ATTRIBUTE.findall(attributes)
    ]


def _is_hidden(attributes: str) -> bool:
    return bool(_MAY_HIDE.search(attributes)) and any(
        name == "hidden"
        or name == "style"
        and "display:none" in value.lower().replace(" ", "")
        for name, value in _parse_attributes(attributes)
    )


def _classify_element(tag: str, attributes: str) -> tuple[BoilerplateHint, bool, bool]:
    """Return `(hint, is_header, is_main)` for an element."""
    hints, is_main = (
        {tag: BoilerplateHint.DECLARED} if tag in _BOILERPLATE_TAGS else {}
    ), tag == "main"
    for name, value in _parse_attributes(attributes):
        is_main = is_main or name == "role" and value.lower() == "main"
        # Use ids only on divs or on an exact keyword match. Others are often heading slugs, such as `related-work`.
        if (
            name in ("class", "role")
            or name == "id"
            and (tag == "div" or value.lower() in _BOILERPLATE_WORDS)
        ):
            for words in (
                [word.lower() for word in _NAME_WORD.findall(token)]
                for token in value.split()
            ):
                if (keywords := _BOILERPLATE_WORDS.intersection(words)) and words[
                    0
                ] not in _MODIFIERS:
                    hint = BoilerplateHint(
                        1 + (words[0] in keywords) + keywords.issuperset(words)
                    )
                    hints |= {
                        word: max(hint, hints.get(word, hint)) for word in keywords
                    }
    if _is_hidden(attributes):
        hints["hidden"] = BoilerplateHint.DECLARED
    return (
        max(hints.values(), default=BoilerplateHint.NONE),
        list(hints) == ["header"],
        is_main,
    )
