"""Parse HTML into a tree of block elements with text runs as leaves."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Elements that contain prose, elements that contain other blocks, and block separators.
PROSE_TAGS = set(
    "#text p h1 h2 h3 h4 h5 h6 pre blockquote ul ol li dl dt dd figcaption caption".split()
)
_CONTAINER_TAGS = set(
    "div section article main header footer nav aside form fieldset figure table thead tbody tfoot "
    "tr td th address center details summary dialog hgroup menu".split()
)
_BREAK_TAGS = {"br", "hr"}
_VOID_TAGS = set(
    "area base col embed img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as text.
_IGNORED_TAGS = set(
    "title script style noscript template svg canvas iframe object video audio button select "
    "textarea".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, and keywords in a class, id or role, that identify boilerplate around the article.
_BOILERPLATE_TAGS = {"nav", "header", "footer", "aside", "form", "dialog", "menu"}
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu "
    "breadcrumb breadcrumbs pagination header masthead footer contentinfo sidebar complementary "
    "widget related share sharing social cookie cookies consent notice alert popup modal "
    "newsletter subscribe comment comments replies".split()
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")

# Deeper elements still separate blocks but create no nodes; browsers flatten in the same way.
_MAX_DEPTH = 120


@dataclass(slots=True, eq=False)
class Block:
    """An element or a text run. `label` combines its tag and class and is used for alignment."""

    tag: str
    label: str
    furniture: bool = False
    children: list["Block"] = field(default_factory=list)
    text: str = ""
    # The following fields are aggregated over the block and its descendants.
    chars: int = 0
    link_chars: int = 0
    digest: int = 0
    holds_title: bool = False
    holds_article: bool = False

    def texts(self) -> Iterator[str]:
        """Yield the block's text runs in document order."""
        if self.text:
            yield self.text
        for child in self.children:
            yield from child.texts()


def parse_page(html: str) -> Block:
    """Parse a page into a block tree, dropping empty blocks and those marked up as boilerplate.

    Character references are decoded, and whitespace within a text run is collapsed to one space.
    """
    builder = _BlockTreeBuilder()
    builder.feed(_OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    builder.close()
    builder.end_run()
    _compute_block_stats(builder.root)
    _remove_boilerplate(builder.root, builder.root.chars, in_article=False)
    _compute_block_stats(builder.root)
    return builder.root


def _compute_block_stats(block: Block) -> None:
    if block.text:
        return
    for child in block.children:
        _compute_block_stats(child)
    block.children = children = [child for child in block.children if child.chars]
    block.chars = block.link_chars = 0
    block.holds_title, block.holds_article = block.tag == "h1", block.tag in (
        "article",
        "main",
    )
    for child in children:
        block.chars += child.chars
        block.link_chars += child.link_chars
        block.holds_title |= child.holds_title
        block.holds_article |= child.holds_article
    block.digest = hash(tuple([child.digest for child in children]))


def _remove_boilerplate(block: Block, page_chars: int, in_article: bool) -> None:
    """Remove boilerplate, except blocks with an `h1` that are in an article or span most of the page."""
    block.children = [
        child
        for child in block.children
        if not child.furniture
        or child.holds_title
        and (in_article or 2 * child.chars > page_chars)
    ]
    for child in block.children:
        if child.children:
            _remove_boilerplate(
                child, page_chars, in_article or child.tag in ("article", "main")
            )


class _BlockTreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.root = Block("html", "html")
        self._open = [self.root]
        self._run: list[str] = []
        self._link_chars, self._in_link = 0, False
        # The tag of the inline or ignored element being skipped, with one entry per nesting level.
        self._skipped: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._skipped:
            self._skipped += [tag] * (tag == self._skipped[0])
        elif tag in _BREAK_TAGS:
            self.end_run()
        elif tag in PROSE_TAGS or tag in _CONTAINER_TAGS:
            self._begin_block(tag, dict(attrs))
        elif tag in ("html", "body") or tag in _VOID_TAGS:
            pass
        elif tag in _IGNORED_TAGS or attrs and _is_boilerplate(dict(attrs)):
            self._skipped = [tag]
        elif tag == "a":
            self._in_link = True

    def handle_endtag(self, tag: str) -> None:
        if self._skipped and tag == self._skipped[0]:
            self._skipped.pop()
        elif tag == "a":
            self._in_link = False
        elif (
            tag in PROSE_TAGS or tag in _CONTAINER_TAGS
        ) and not _IGNORED_TAGS.intersection(self._skipped[:1]):
            self._skipped = []
            self.end_run()
            for depth in range(len(self._open) - 1, 0, -1):
                if self._open[depth].tag == tag:
                    del self._open[depth:]
                    break

    def handle_data(self, data: str) -> None:
        if not self._skipped:
            self._run.append(data)
            self._link_chars += len(data) * self._in_link

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![` as a comment, as browsers do; the base class may raise an error on it."""
        return self.parse_bogus_comment(start, report)

    def end_run(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            run = Block("#text", "#text", text=text, chars=len(text), digest=hash(text))
            run.link_chars = min(self._link_chars, len(text))
            self._open[-1].children.append(run)
        self._run, self._link_chars = [], 0

    def _begin_block(self, tag: str, attrs: dict[str, str | None]) -> None:
        self.end_run()
        while self._open[-1].tag == "p" or self._open[-1].tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._open.pop()
        if len(self._open) < _MAX_DEPTH:
            block = Block(tag, tag, tag in _BOILERPLATE_TAGS)
            if attrs:
                block.label = ".".join([tag, *_words(attrs.get("class"))[:2]])
                block.furniture |= tag != "main" and _is_boilerplate(attrs)
            self._open[-1].children.append(block)
            self._open.append(block)


def _words(value: str | None) -> list[str]:
    return (
        [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", value)]
        if value
        else []
    )


def _is_boilerplate(attrs: dict[str, str | None]) -> bool:
    words = (
        word for name in ("class", "id", "role") for word in _words(attrs.get(name))
    )
    hidden = "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
    return bool(hidden) or not _BOILERPLATE_KEYWORDS.isdisjoint(words)
