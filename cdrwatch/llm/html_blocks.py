"""Segment HTML into a flat list of text blocks, tolerating malformed markup and always running in linear time."""

import re
from collections import Counter
from functools import lru_cache
from html import unescape

BLOCK_SCHEMA = "struct<text: string, n_words: int, link_density: double, heading: int, furniture: int, form: int, mark: int>"

# Elements grouped by how browsers treat them: inline, void, raw text, not rendered as text, and implicitly closed by
# the next sibling of the same kind.
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big br button cite code data del dfn em font i img input ins kbd label link mark meta
    nobr noscript picture q rp rt ruby s samp script select small source span strike strong style sub sup svg template
    time tt u var wbr""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
NON_RENDERED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
SIBLING_TAGS = {
    name: group
    for group in (("li",), ("dt", "dd"), ("td", "th"), ("tr",))
    for name in group
}

# Keywords that identify page sections in tag names, roles, classes and ids.
BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising alert aside banner breadcrumb breadcrumbs comment commentlist
    comments complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr masthead menu menubar
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply respond share
    sharing sidebar social sponsor sponsored subscribe toolbar topbar""".split()
)
ARTICLE_WORDS = frozenset("article articlebody entry post story".split())
MAIN_WORDS = frozenset("content main".split())

LINK, HEADING, FURNITURE, FORM, MAIN, ARTICLE, HIDDEN = (1 << bit for bit in range(7))

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z)) | [!?][^>]*+>?
           | (/?)([a-zA-Z][^\s/>]*+) ((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+) >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}[\s/>]|\Z", re.IGNORECASE) for name in RAW_TEXT_TAGS
}
# Modifier classes such as `has-sidebar` or `tag-social` don't indicate the element's own role.
_MODIFIER_CLASS = re.compile(
    r"(?<![a-z])(?:and|category|has|no|tag|with|without)[-_]\S*"
)
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Thai, kana and Han are written without spaces, so every two characters count as one word.
_UNSPACED_WORD = re.compile(r"[฀-๿぀-ヿ㐀-鿿]{2}")
# Python can't parse integers with thousands of digits, and eight digits already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def _context_inside(outer: int, name: str, attributes: str, is_wrapper: bool) -> int:
    """Return the context flags inside an element, given the flags of its parent (`outer`).

    A page wrapper is flagged as boilerplate (`FURNITURE`) only by its tag or role.
    """
    attrs = {
        key: value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes.lower())
    }
    if (
        name in NON_RENDERED_TAGS
        or "hidden" in attrs
        or _INVISIBLE_STYLE.search(attrs.get("style", ""))
    ):
        return outer if name in ("html", "body") else outer | HIDDEN
    if name in INLINE_TAGS or name in ("html", "body"):
        return outer | LINK if name == "a" and "href" in attrs else outer
    if name == "main" or attrs.get("role") == "main":
        return outer & ~(FURNITURE | FORM) | MAIN
    if re.fullmatch("h[1-6]", name):
        return outer | HEADING
    identifiers = " ".join(
        [name, *(attrs.get(key, "") for key in ("role", "class", "id", "itemprop"))]
    )
    words = set(re.findall("[a-z]+", _MODIFIER_CLASS.sub("", identifiers)))
    hints = {name, attrs.get("role")} if is_wrapper else words
    if hints & BOILERPLATE_WORDS or (
        "header" in hints and not outer & (MAIN | ARTICLE)
    ):
        return outer | FURNITURE
    if name == "form":
        return outer | FORM
    if words & ARTICLE_WORDS:
        return outer & ~FORM | ARTICLE
    return outer | MAIN if words & MAIN_WORDS else outer


class BlockSegmenter:
    """Splits pages into text blocks, one page at a time. Context flags are cached because tags repeat across pages."""

    def __init__(self):
        self._context_inside = lru_cache(maxsize=4_096)(_context_inside)

    def cut(self, html: str) -> list[tuple]:
        """Return the page's visible, non-empty blocks in order, as tuples matching `BLOCK_SCHEMA`.

        A block ends at any non-inline tag or at two consecutive line breaks. `mark` is 2 inside an article element,
        1 inside a main content element, and 0 otherwise.

        An element that contains an `<h1>` and most of the page's non-link text is a page wrapper, even if it has a
        class such as `sidebar-left` or `comments-open`. If no block outside boilerplate has a nonzero `mark`, the page
        is parsed again with those elements treated as wrappers.
        """
        blocks = self._read(html, set())
        wrapper_indices = {
            element_index
            for element_index, n_chars in self._titled_furniture
            if 2 * n_chars > self._n_chars
        }
        if wrapper_indices and not any(
            mark and not is_boilerplate for *_, is_boilerplate, _, mark in blocks
        ):
            return self._read(html, wrapper_indices)
        return blocks

    def _read(self, html: str, wrapper_indices: set[int]) -> list[tuple]:
        """Parse the page in a single pass. `wrapper_indices` identifies wrapper elements by start tag order."""
        self._blocks, self._runs, self._after_break = [], [], False
        self._open, self._n_open = [("", 0, "")], Counter()
        self._wrappers, self._titled_furniture = wrapper_indices, []
        pos = self._n_elements = self._n_titles = self._n_chars = 0
        while markup := _MARKUP.search(html, pos):
            self._text(html[pos : markup.start()])
            pos, (is_end_tag, name, attributes) = markup.end(), markup.groups()
            if name is None:
                continue
            name = name.lower()
            is_self_closing = (
                name in VOID_TAGS
                or attributes == "/"
                or attributes.endswith((" /", '"/', "'/"))
            )
            if is_end_tag and name != "br":
                self._end(name)
            elif name in RAW_TEXT_TAGS and not is_self_closing:
                pos = _RAW_TEXT_END_PATTERNS[name].search(html, pos).start()
            else:
                self._start(name, attributes, is_self_closing)
        self._text(html[pos:])
        self._end_block()
        while len(self._open) > 1:
            self._close(self._open[-1][0])
        return self._blocks

    def _text(self, text: str) -> None:
        context = self._open[-1][1]
        if text and not context & HIDDEN:
            self._runs.append(
                (
                    (
                        unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
                        if "&" in text
                        else text
                    ),
                    context,
                )
            )
            self._after_break &= text.isspace()
            if not context & LINK:
                self._n_chars += len(text.strip())

    def _start(self, name: str, attributes: str, is_self_closing: bool) -> None:
        if name == "br":
            if self._after_break:
                self._end_block()
            self._text(" ")
            self._after_break = True
        elif name == "a":
            self._close(name)
        elif name not in INLINE_TAGS and not any(
            self._n_open[tag] for tag in ("button", "select", "svg", "template")
        ):
            self._close("p")
            if self._open[-1][2] in SIBLING_TAGS.get(name, ()):
                self._close(self._open[-1][2])
            self._end_block()
        if not is_self_closing:
            outer, container = self._open[-1][1:3]
            context = self._context_inside(
                outer, name, attributes, self._n_elements in self._wrappers
            )
            counts_before = self._n_elements, self._n_titles, self._n_chars
            self._open.append(
                (
                    name,
                    context,
                    container if name in INLINE_TAGS else name,
                    counts_before,
                )
            )
            self._n_open[name] += 1
            self._n_elements += 1
            self._n_titles += name == "h1"

    def _end(self, name: str) -> None:
        self._close(name)
        if name not in INLINE_TAGS and not self._open[-1][1] & HIDDEN:
            self._end_block()

    def _close(self, name: str) -> None:
        """Close the innermost open element with this tag name, if any, along with its unclosed descendants."""
        closed_tag = None
        while self._n_open[name] and closed_tag != name:
            closed_tag, context, _, (element_index, n_titles, n_chars) = (
                self._open.pop()
            )
            self._n_open[closed_tag] -= 1
            if context & FURNITURE and self._n_titles > n_titles:
                self._titled_furniture.append((element_index, self._n_chars - n_chars))

    def _end_block(self) -> None:
        runs, self._runs = self._runs, []
        raw_text = "".join(text for text, _ in runs)
        if words := raw_text.split():
            text, context = " ".join(words), runs[0][1]
            n_words = max(
                len(words), 0 if text.isascii() else len(_UNSPACED_WORD.findall(text))
            )
            n_link_chars = sum(
                len(" ".join(run.split())) for run, flags in runs if flags & LINK
            )
            flags = (int(bool(context & flag)) for flag in (HEADING, FURNITURE, FORM))
            mark = 2 if context & ARTICLE else int(bool(context & MAIN))
            self._blocks.append((text, n_words, n_link_chars / len(text), *flags, mark))
