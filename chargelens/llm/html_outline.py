"""Parse an HTML page into nested block elements and their text blocks. Any string is accepted."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Matches comments, non-content elements, tags and declarations. Each may be truncated by end of input.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea)(?=[\s>])[^>]*+(?<!/).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S++)))?""")

# HTML tags grouped by their effect on text flow. All other tags are treated as inline.
_PROSE_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption address "
    "table caption thead tbody tfoot tr details summary hgroup".split()
)
_CONTAINER_TAGS = set(
    "div section article main td th center form fieldset header".split()
)
_LANDMARK_TAGS = set("nav footer aside menu dialog".split())
_BREAK_TAGS = {"br", "hr"}
_HIDDEN_TAGS = set(
    "button select label noscript iframe svg template object video audio canvas".split()
)
_TRACKED_INLINE_TAGS = {"a", "span"} | _HIDDEN_TAGS
_BLOCK_TAGS = _PROSE_TAGS | _CONTAINER_TAGS | _LANDMARK_TAGS
# Open elements that each start tag implicitly closes. Any block tag closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# ARIA roles and class/id keywords that commonly indicate boilerplate.
_LANDMARK_ROLES = set(
    "navigation banner contentinfo complementary search dialog alert".split()
)
_ADVERT_WORDS = set(
    "ad ads advert adverts advertisement sponsor sponsored promo".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | set(
    "menu nav navbar navigation breadcrumb breadcrumbs pagination pager topbar masthead banner "
    "footer foot sidebar side aside widget related share sharing social cookie cookies consent "
    "notice newsletter subscribe signup popup modal comment comments reply replies".split()
)
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")


class TagTraits(NamedTuple):
    """Classification of a start tag. Landmarks are always boilerplate; `hint` is only a heuristic."""

    label: str
    is_unseen: bool
    is_landmark: bool
    hint: str | None
    declares: str | None


def _classify_tag(tag: str, attribute_text: str) -> TagTraits:
    matches = _ATTRIBUTE.findall(attribute_text)
    attributes = {name.lower(): "".join(value) for name, *value in matches}
    names = _STATE_CLASS.sub(
        "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    words = {word.lower() for word in re.findall(r"[A-Z]?[a-z0-9]+|[A-Z]+", names)}
    role = attributes.get("role", "").lower()
    style = attributes.get("style", "").replace(" ", "")
    hidden = "hidden" in attributes or "display:none" in style.lower()
    is_boilerplate = tag == "form" or bool(words & _BOILERPLATE_WORDS)
    return TagTraits(
        label=tag + "." + re.sub(r"\d+", "", "".join(names.split()[:1])),
        is_unseen=hidden
        or tag in _HIDDEN_TAGS
        or tag not in _BLOCK_TAGS
        and bool(words & _ADVERT_WORDS),
        is_landmark=tag in _LANDMARK_TAGS or role in _LANDMARK_ROLES,
        hint=(
            "furniture"
            if is_boilerplate
            else "header" if "header" in {tag, *words} else None
        ),
        declares=next(
            (kind for kind in ("article", "main") if kind in (tag, role)), None
        ),
    )


def token(parent_role: int, value: str) -> int:
    """Return a signed 64-bit hash of `value`, seeded with the enclosing element's role."""
    return xxh3_64_intdigest(
        value.encode(errors="replace"), parent_role + (1 << 63)
    ) - (1 << 63)


@dataclass(slots=True, eq=False)
class Element:
    """A block element that spans the page's `blocks[first:last]`.

    `role` hashes its path of tags and labels; `place` identifies it among elements with that role.
    `container` is the nearest non-prose ancestor or self, and `chars` is the length of a
    container's own text, excluding links.
    """

    tag: str
    traits: TagTraits
    parent: "Element | None"
    role: int
    place: int
    first: int
    last: int = 0
    chars: int = 0
    container: "Element | None" = None


class Block(NamedTuple):
    element: Element
    text: str
    token: int
    chars: int


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    is_unseen: bool
    is_link: bool


class Outline:
    """A parsed page: its `elements` in document order, root first, and its text `blocks`."""

    def __init__(self, page: str, known_traits: dict[tuple[str, str], TagTraits]):
        root = Element("", _classify_tag("", ""), None, role=0, place=0, first=0)
        root.container = root
        self.elements, self.blocks = [root], list[Block]()
        self.role_counts = Counter([root.role])
        self._known_traits = known_traits
        self._stack = [_OpenElement("", root, False, False)]
        self._open_tags = Counter()
        self._pieces, self._plain_chars = list[str](), 0

        parts = _MARKUP.split(page.removeprefix("\N{BYTE ORDER MARK}"))
        self._add_text(parts[0])
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        while self._stack:
            self._pop()

    def _add_text(self, text: str) -> None:
        if not self._stack[-1].is_unseen:
            self._pieces.append(html.unescape(text))
            self._plain_chars += 0 if self._stack[-1].is_link else len(text.strip())

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            element = self._stack[-1].element
            element.container.chars += self._plain_chars
            self.blocks.append(
                Block(element, text, token(element.role, text), self._plain_chars)
            )
        self._pieces, self._plain_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            self._end_block()
        is_self_closing = attributes.endswith("/") and tag != "a"
        if (
            is_self_closing
            or tag not in _BLOCK_TAGS
            and tag not in _TRACKED_INLINE_TAGS
        ):
            return
        while tag in _BLOCK_TAGS and self._stack[
            -1
        ].element.tag in _IMPLIED_END_TAGS.get(tag, {"p"}):
            self._pop()
        # Ignore link attributes: they are not needed, and each href would add a distinct cache key.
        key = tag, "" if tag == "a" else attributes
        traits = self._known_traits.get(key) or self._known_traits.setdefault(
            key, _classify_tag(*key)
        )
        _, element, is_hidden, is_link = self._stack[-1]
        if tag in _BLOCK_TAGS:
            element = self._new_element(tag, traits, element)
        is_hidden = is_hidden or traits.is_unseen
        is_link = is_link or tag == "a"
        self._stack.append(_OpenElement(tag, element, is_hidden, is_link))
        self._open_tags[tag] += 1

    def _new_element(self, tag: str, traits: TagTraits, parent: Element) -> Element:
        role = token(parent.role, f"<{traits.label}>")
        self.role_counts[role] += 1
        position_hash = token(role, f"<{self.role_counts[role]}>")
        element = Element(
            tag, traits, parent, role, position_hash, first=len(self.blocks)
        )
        element.container = parent.container if tag in _PROSE_TAGS else element
        self.elements.append(element)
        return element

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if open_count := self._open_tags[tag]:
            while self._open_tags[tag] == open_count:
                self._pop()

    def _pop(self) -> None:
        tag, element, _, _ = self._stack[-1]
        if tag == element.tag:
            self._end_block()
            element.last = len(self.blocks)
        self._stack.pop()
        self._open_tags[tag] -= 1
