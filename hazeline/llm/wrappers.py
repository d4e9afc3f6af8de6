"""Site template induction using simple tree matching (Yang, 1991).

Pages are aligned one at a time with a tree of slots, which is extended with any unmatched nodes.
Content that repeats in a slot across pages is boilerplate. The article is the subtree where the
variable text is concentrated.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from hashlib import blake2b
from operator import attrgetter

from hazeline.llm.html_blocks import PROSE_TAGS, Block

# (Minimum page count, minimum fraction of eligible pages) for a block in a slot to be boilerplate.
# Different articles can share a paragraph, so prose has stricter thresholds.
_CONTAINER_BOILERPLATE_THRESHOLDS = (2, 0.5)
_PROSE_BOILERPLATE_THRESHOLDS = (4, 0.8)
# Minimum number of pages needed to detect all of their boilerplate.
MIN_PAGES = _PROSE_BOILERPLATE_THRESHOLDS[0]

# Tree depths at which layouts are compared. None compares the full tree.
_LAYOUT_DEPTHS = (0, 1, 2, 3, 4, 6, 8, None)

# Above this count, children are treated as a list whose order is irrelevant to the template.
_MAX_SEQUENCE_LENGTH = 48


@dataclass(slots=True, eq=False)
class Slot:
    """A template tree node, with its page count overall and per content digest."""

    label: str
    children: list["Slot"] = field(default_factory=list)
    pages: int = 0
    contents: Counter[int] = field(default_factory=Counter)
    # Fraction of each page's variable text that is in this slot, summed over all pages.
    weight: float = 0.0


def layout_signatures(page: Block) -> list[int]:
    """Hash the tag and class paths of a page's containers at increasing depths.

    The first hash is the same for all pages. Text content and duplicate paths are ignored.
    """
    levels, level = [], [(b"", page)]
    while level := [
        (_digest(path + child.label.encode()), child)
        for path, block in level
        for child in block.children
        if child.tag not in PROSE_TAGS
    ]:
        levels.append(b"".join(sorted({path for path, _ in level})))
    digests = (_digest(b"".join(levels[:depth])) for depth in _LAYOUT_DEPTHS)
    return [int.from_bytes(digest, signed=True) for digest in digests]


def _digest(content: bytes) -> bytes:
    return blake2b(content, digest_size=8).digest()


def match_children(slot: Slot, runs: list[list[Block]]) -> tuple[int, dict[int, int]]:
    """Return the size of the maximum ordered top-down matching and its run-to-slot index map."""
    scores = [[0] * (len(runs) + 1)]
    for child in slot.children:
        prev_row, row = scores[-1], [0]
        for index, (block, *_) in enumerate(runs):
            same_label = child.label == block.label
            score = (
                1 + match_children(child, _group_repeated_children(block))[0]
                if same_label
                else 0
            )
            row.append(max(row[index], prev_row[index + 1], prev_row[index] + score))
        scores.append(row)

    matches = {}
    slots_left = len(slot.children)
    runs_left = len(runs)
    while total := scores[slots_left][runs_left]:
        if total == scores[slots_left - 1][runs_left]:
            slots_left -= 1
        elif total == scores[slots_left][runs_left - 1]:
            runs_left -= 1
        else:
            slots_left = slots_left - 1
            runs_left = runs_left - 1
            matches[runs_left] = slots_left
    return scores[-1][-1], matches


class SiteTemplate:
    """A template induced from pages of one site. Pages are deduplicated by text."""

    def __init__(self, pages: Sequence[Block]) -> None:
        self._pages = {page.digest: page for page in pages}
        self._slots: dict[Block, Slot] = {}
        self._constant: set[Block] = set()
        self._varying: dict[Block, int] = {}

        root = Slot("html")
        for page in self._pages.values():
            alignment = dict(_align(root, page))
            self._slots |= alignment
            for slot in set(alignment.values()):
                slot.pages += 1
            for slot, digest in {
                (slot, block.digest) for block, slot in alignment.items()
            }:
                slot.contents[digest] += 1
        for page in self._pages.values():
            self._weigh(page, max(1, self._measure(page, root.pages)))

    def main_text(self, page: Block) -> str:
        """Extract the article text from one of the template's pages, one line per block."""
        article = self._find_article(self._pages[page.digest])
        # If little text varies, the pages are versions of one article, so keep the shared text.
        if article.tag == "article" and 4 * self._varying[article] < article.chars:
            return "\n".join(article.texts())
        return "\n".join(self._content(article, article.tag == "article"))

    def _measure(self, block: Block, eligible_pages: int) -> int:
        """Mark boilerplate and return the block's count of variable characters outside links."""
        slot = self._slots[block]
        min_count, min_fraction = (
            _PROSE_BOILERPLATE_THRESHOLDS
            if block.tag in PROSE_TAGS
            else _CONTAINER_BOILERPLATE_THRESHOLDS
        )
        is_frequent = slot.contents[block.digest] >= max(
            min_count, min_fraction * eligible_pages
        )
        if is_frequent and not block.holds_article:
            self._constant.add(block)
            varying_chars = 0
        elif _group_repeated_children(block):
            varying_chars = sum(
                self._measure(child, slot.pages) for child in block.children
            )
        else:
            varying_chars = block.chars - block.link_chars
        self._varying[block] = varying_chars
        return varying_chars

    def _weigh(self, block: Block, page_total: int) -> None:
        if varying_chars := self._varying.get(block):
            self._slots[block].weight += varying_chars / page_total
            for child in block.children:
                self._weigh(child, page_total)

    def _find_article(self, block: Block) -> Block:
        """Descend the tree while a single child clearly contains the article."""
        while block.tag != "article":
            candidates = [
                c for c in block.children if self._varying.get(c) or c.holds_article
            ]
            total = sum(self._slots[child].weight for child in candidates) or 1
            shares = {
                c: self._slots[c].weight / total
                for c in candidates
                if c.tag not in PROSE_TAGS
            }
            with_article = [child for child in shares if child.holds_article]
            with_title = [
                child for child in shares if child.holds_title and shares[child] >= 0.3
            ]
            # A sibling heading or paragraph means the dominant child is only part of the article.
            is_split = any(
                child.tag in PROSE_TAGS or child.holds_title for child in candidates
            )
            dominant = [
                child for child in shares if shares[child] >= 0.7 and not is_split
            ]
            if not (preferred := with_article or with_title or dominant):
                break
            block = max(preferred, key=lambda child: (shares[child], child.chars))
        return block

    def _content(self, block: Block, include_link_lists: bool) -> Iterator[str]:
        if block.text:
            yield block.text
        for child in block.children:
            is_list = child.tag not in PROSE_TAGS or child.tag in ("ul", "ol")
            is_menu = (
                is_list
                and not child.holds_title
                and 3 * child.link_chars > 2 * child.chars
            )
            if child not in self._constant and (include_link_lists or not is_menu):
                yield from self._content(child, include_link_lists)


def _group_repeated_children(block: Block) -> list[list[Block]]:
    """Group children into runs for alignment. Adjacent paragraphs or records share a slot."""
    children = block.children
    if len(children) == 1 and children[0].text:
        return []
    runs: list[list[Block]] = []
    is_list = len(children) > _MAX_SEQUENCE_LENGTH
    for child in sorted(children, key=attrgetter("label")) if is_list else children:
        is_repeatable = is_list or child.tag in PROSE_TAGS or child.label != child.tag
        if is_repeatable and runs and runs[-1][0].label == child.label:
            runs[-1].append(child)
        else:
            runs.append([child])
    return runs


def _align(slot: Slot, block: Block) -> Iterator[tuple[Block, Slot]]:
    """Assign a slot to the block and its descendants, inserting new slots for unmatched ones."""
    yield block, slot
    if not (runs := _group_repeated_children(block)):
        return
    existing_slots = list(slot.children)
    matches = match_children(slot, runs)[1]
    slot_index = 0
    for run_index, run in enumerate(runs):
        if run_index in matches:
            slot_index = slot.children.index(existing_slots[matches[run_index]])
        else:
            slot.children.insert(slot_index, Slot(run[0].label))
        for child in run:
            yield from _align(slot.children[slot_index], child)
        slot_index += 1
