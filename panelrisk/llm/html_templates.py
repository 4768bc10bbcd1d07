"""Validate a site's equivalence classes per page and extract main content using its template."""

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from panelrisk.llm.html_tokens import HEADING_TAGS, Block, Element, Page

# Weight multipliers for selecting the main slot: one for prose inside the page's own <article> or
# <main>, and one for containers that include the headline.
_CONTENT_BONUS = 20
_HEADLINE_BONUS = 3

_SUBHEADING_TAGS = HEADING_TAGS[1:]

# These tags label the content that follows. Their text is article content even if on every page.
_LABEL_TAGS = (*_SUBHEADING_TAGS, "caption", "dt", "summary", "th")

_ROOT = 0


class Arrangement(NamedTuple):
    """The token order of an equivalence class and the preceding token of its enclosing class."""

    order: tuple[int, ...]
    parent: int | None


def _is_text(token: int) -> bool:
    return token > 0 and token % 2 == 1


def _slot_id(token: int, occurrence: int, fixed_tokens: frozenset[int]) -> int:
    """Return the slot ID. Containers with a fixed count per page get one slot per occurrence."""
    return token ^ (occurrence << 1) if token in fixed_tokens else token


class EquivalenceClasses:
    """A site's frequent equivalence classes, built from ``token``, ``vector``, ``fixed`` rows."""

    def __init__(self, token_rows: Sequence[Mapping]):
        self.vector_of = {row["token"]: row["vector"] for row in token_rows}
        self.sizes = Counter(self.vector_of.values())
        self.fixed = frozenset(row["token"] for row in token_rows if row["fixed"])

    def arrangements(self, tokens: Sequence[int]) -> dict[int, Arrangement | None]:
        """Map each class on a page to its arrangement, or None if it is not ordered and nested.

        A class is *ordered* if its tokens appear as complete repetitions of one sequence, and
        *nested* if all repetitions fall between the same two tokens of the enclosing class.
        """
        results, open_classes = {}, {}
        for token in tokens:
            vector = self.vector_of.get(token)
            if vector is None or (vector in results and not results[vector]):
                continue
            if vector not in open_classes:
                enclosing = next(reversed(open_classes.values()), None)
                open_classes[vector] = ([], enclosing[0][-1] if enclosing else None)
            while next(reversed(open_classes)) != vector:
                overlapping_vector, _ = open_classes.popitem()
                results[overlapping_vector] = None
            order, parent = open_classes[vector]
            order.append(token)
            if len(order) == self.sizes[vector]:
                del open_classes[vector]
                current = Arrangement(tuple(order), parent)
                is_valid = (
                    len(set(order)) == len(order)
                    and results.get(vector, current) == current
                )
                results[vector] = current if is_valid else None
        return results | dict.fromkeys(open_classes)

    def slot_prose(
        self, tokens: Sequence[int], occurrences: Sequence[int], weights: Sequence[int]
    ) -> dict[int, int]:
        """Sum a page's prose by nearest frequent container, excluding text that is in a class."""
        prose_by_slot, slot_stack = Counter(), [_ROOT]
        for token, occurrence, weight in zip(tokens, occurrences, weights):
            if token < 0:
                slot_stack.pop()
            elif not _is_text(token):
                is_slot = weight and token in self.vector_of
                slot_stack.append(
                    _slot_id(token, occurrence, self.fixed)
                    if is_slot
                    else slot_stack[-1]
                )
            elif weight and token not in self.vector_of:
                prose_by_slot[slot_stack[-1]] += weight
        return prose_by_slot


@dataclass(frozen=True)
class Template:
    """The structure and text shared by a site's pages.

    ``constants`` are the text tokens of valid classes. ``repeated`` elements occur a variable
    number of times per page, while ``fixed`` elements have a constant count greater than one.
    ``required`` is the subset of ``repeated`` present on every page. ``slots`` maps each slot to
    its average prose length.
    """

    constants: frozenset[int]
    repeated: frozenset[int]
    fixed: frozenset[int]
    required: frozenset[int]
    slots: dict[int, float]

    @classmethod
    def of_site(
        cls,
        token_rows: Sequence[Mapping],
        valid_classes: Sequence[Mapping],
        slots: Sequence[Mapping],
    ) -> "Template":
        """Build a site template, weighting each slot by how it nests among ``valid_classes``.

        A repeated class with multiple elements or nested classes is a record, such as a comment,
        and its prose is averaged per occurrence. A standalone repeated container is a paragraph,
        and its prose is averaged per page.
        """
        parent_tokens = {row["parent"] for row in valid_classes}
        record_tokens = {
            token
            for row in valid_classes
            if len(row["order"]) > 2 or not parent_tokens.isdisjoint(row["order"])
            for token in row["order"]
        }
        repeated = {
            row["token"]: row
            for row in token_rows
            if row["most"] > 1 and not row["fixed"]
        }
        record_counts = {
            token: repeated[token]["total"] for token in record_tokens & repeated.keys()
        }
        n_pages = max(row["pages"] for row in token_rows)
        return cls(
            frozenset(
                token
                for row in valid_classes
                for token in row["order"]
                if _is_text(token)
            ),
            frozenset(token for token in repeated if token >= 0),
            frozenset(
                row["token"] for row in token_rows if row["fixed"] and row["token"] >= 0
            ),
            frozenset(
                t for t, row in repeated.items() if t >= 0 and row["pages"] == n_pages
            ),
            {
                row["slot"]: row["prose"] / record_counts.get(row["slot"], n_pages)
                for row in slots
            },
        )

    @classmethod
    def of_page(cls, page: Page, constants: frozenset[int]) -> "Template":
        """Build a template for a page with a unique layout, treating every container as a slot."""
        counts = Counter(page.tokens)
        prose_by_slot = defaultdict(float)
        containers = {}
        for element in page.elements:
            containers[element] = (
                element if element.is_box else containers[element.parent]
            )
        record_tokens = {element.parent.token for element in page.elements[1:]}
        for block in page.blocks:
            if block.prose and block.token not in constants:
                slot = containers[block.element].token
                prose_by_slot[slot] += block.prose / (
                    counts[slot] if slot in record_tokens else 1
                )
        repeated = frozenset(token for token, count in counts.items() if count > 1)
        return cls(constants, repeated, frozenset(), frozenset(), prose_by_slot)

    def to_json(self) -> str:
        """Serialise the template to JSON for storage in a table."""
        return json.dumps(
            vars(self), default=sorted, sort_keys=True, separators=(",", ":")
        )

    @classmethod
    def from_json(cls, text: str) -> "Template":
        """Deserialise a template produced by :meth:`to_json`."""
        fields = json.loads(text)
        slots = {int(slot): weight for slot, weight in fields.pop("slots").items()}
        return cls(
            slots=slots, **{name: frozenset(tokens) for name, tokens in fields.items()}
        )

    def weight(self, element: Element) -> float:
        """Return the average prose length of the element's slot, or 0 if it is not a slot."""
        return self.slots.get(_slot_id(element.token, element.nth, self.fixed), 0)

    def importance(self, container: Element) -> tuple[bool, float]:
        """Return a slot's sort key: (is in an article with the headline, weight with bonuses).

        Repeated articles without the headline are teasers or comments and get no content bonus.
        """
        weight = self.weight(container)
        in_main_article = False
        if weight and container.in_content and not container.is_furniture:
            article = container.nearest_article()
            in_main_article = bool(article and article.has_headline)
            is_repeated = article and (
                article.token in self.repeated or article.token in self.fixed
            )
            weight *= 1 if is_repeated and not in_main_article else _CONTENT_BONUS
        return in_main_article, weight * (
            _HEADLINE_BONUS if container.has_headline and container.parent else 1
        )

    def main_slots(self) -> list[int]:
        """Return the highest-weight slots, excluding the root. A matching page must contain one."""
        max_weight = max(self.slots.values(), default=None)
        return sorted(
            slot
            for slot in self.slots.keys() - {_ROOT}
            if self.slots[slot] == max_weight
        )

    def fits(self, page: Page) -> bool:
        """Return whether the page contains a highest-weight slot other than the root."""
        max_weight = max(self.slots.values(), default=None)
        return any(self.weight(element) == max_weight for element in page.elements[1:])


def select_template(page: Page, templates: Sequence[Template]) -> Template | None:
    """Return the first matching template, or fall back to the first with all constants merged.

    The first template is built from all of the site's pages, so its constants apply to any layout.
    """
    if not templates:
        return None
    matched = next((template for template in templates if template.fits(page)), None)
    sources = [matched] if matched else templates
    constants = templates[0].constants.union(
        *(template.constants for template in sources)
    )
    return replace(matched or templates[0], constants=constants)


def get_main_text(page: Page, site_template: Template | None) -> str:
    """Extract the text of a page's main slot and enclosing article, excluding template text."""
    template = site_template
    if site_template is None or not site_template.fits(page):
        template = Template.of_page(
            page, site_template.constants if site_template else frozenset()
        )
    if not template.slots:
        return ""

    def is_content(block: Block) -> bool:
        return not (block.element.is_furniture or block.token in template.constants)

    main = max(
        page.elements, key=lambda e: (template.importance(e), e.chars - e.link_chars)
    )
    if main.is_furniture and any(
        e.in_content and not e.is_furniture for e in page.elements
    ):
        return get_main_text(page, replace(template, slots={}))
    page.clear(main)
    region = _find_article_region(page, template, main)
    excluded = _find_non_article_elements(page, template, site_template, main)
    blocks = [
        b for b in page.blocks[region.first : region.stop] if not b.element.is_furniture
    ]
    if region.parent and not region.has_headline:
        blocks = _find_lead_blocks(page, region, is_content) + blocks
    blocks = _remove_template_text(
        [b for b in blocks if b.element not in excluded], template
    )
    # A trailing heading in a separate container labels a list that is empty here, e.g. comments.
    while (
        blocks
        and (last := blocks[-1].element).tag in _SUBHEADING_TAGS
        and last.nearest_box() != main
    ):
        blocks.pop()
    return "\n\n".join(block.text for block in blocks)


def _remove_template_text(blocks: Sequence[Block], template: Template) -> list[Block]:
    """Filter out constant template text, keeping labels that introduce article content."""
    filtered = []
    for block in reversed(blocks):
        is_content = block.token not in template.constants
        if is_content or (
            block.element.tag in _LABEL_TAGS
            and filtered
            and _is_label_for(block, filtered[-1])
        ):
            filtered.append(block)
    return filtered[::-1]


def _is_label_for(label: Block, next_block: Block) -> bool:
    """Return whether the block is in the label's container and not an equal or higher heading."""
    starts_section = (
        next_block.element.tag in HEADING_TAGS
        and next_block.element.tag <= label.element.tag
    )
    container = next(
        e for e in label.element.lineage() if e.is_box and e.stop - e.first > 1
    )
    return not starts_section and container in next_block.element.lineage()


def _find_lead_blocks(
    page: Page, body: Element, is_content: Callable[[Block], bool]
) -> list[Block]:
    """Return the headline for a ``body`` that lacks one, plus any blocks between the two.

    Use the last h1 in the body's parent, or else a sibling subheading. If neither exists and the
    body does not start with a heading, return only the last preceding h1 on the page.
    """
    parent = body.parent
    preceding = list(filter(is_content, page.blocks[parent.first : body.first]))
    preceding = preceding if parent.parent else preceding[-1:]
    elements = list(enumerate(block.element for block in preceding))
    h1_indices = [i for i, e in elements if e.tag == "h1"]
    h2_indices = [i for i, e in elements if e.tag == "h2" and e.parent is parent]
    adjacent_indices = [
        i for i, e in elements[-1:] if e.tag in _SUBHEADING_TAGS and e.parent is parent
    ]
    if start_indices := h1_indices or h2_indices or adjacent_indices:
        return preceding[start_indices[-1] :]
    first_block = next(filter(is_content, page.blocks[body.first : body.stop]), None)
    if first_block is None or first_block.element.tag in HEADING_TAGS:
        return []
    return [
        b for b in page.blocks[: body.first] if b.element.tag == "h1" and is_content(b)
    ][-1:]


def _find_article_region(page: Page, template: Template, main: Element) -> Element:
    """Return the main slot's enclosing article, or the nearest element spanning all its parts.

    A container with the same token is a continuation if it has at least half the main slot's
    weight, or is a named sibling containing paragraphs. If the main container includes the
    headline, only its siblings can be continuations.
    """
    min_weight = template.weight(main) / 2
    sections = _find_sibling_sections(page, main)
    paragraph_parents = {
        element.parent for element in page.elements if element.tag == "p"
    }

    def is_continuation(element: Element) -> bool:
        if element.token != main.token:
            return False
        if element.parent is not main.parent:
            return template.weight(element) >= min_weight and not main.has_headline
        return template.weight(element) >= min_weight or (
            bool(element.words) and element in paragraph_parents
        )

    parts = [e for e in page.elements if e in sections or is_continuation(e)]
    first, stop = parts[0].first, parts[-1].stop
    ancestors = (main.nearest_article() or main).lineage()
    unique = (
        element for element in ancestors if element.token not in template.repeated
    )
    return next(
        element for element in unique if element.first <= first and stop <= element.stop
    )


def _find_sibling_sections(page: Page, main: Element) -> set[Element]:
    """Return the sections sharing the main slot's parent, tag and leading subheading level.

    The result is empty unless the main slot is a section under a headline.
    """

    def get_signature(element: Element) -> tuple:
        return (
            element.parent,
            element.tag,
            element.first < element.stop and page.blocks[element.first].element.tag,
        )

    parent, _, first_tag = main_signature = get_signature(main)
    if first_tag not in _SUBHEADING_TAGS or not (
        parent and parent.parent and parent.has_headline
    ):
        return set()
    return {
        element for element in page.elements if get_signature(element) == main_signature
    }


def _has_byline(page: Page, container: Element) -> bool:
    """Return whether a container has no leading heading and starts or ends with a byline.

    A byline is text placed directly in a container, without sentence-ending punctuation.
    """
    if (
        container.stop - container.first < 2
        or page.blocks[container.first].element.tag in HEADING_TAGS
    ):
        return False
    edge_blocks = page.blocks[container.first], page.blocks[container.stop - 1]
    return any(
        b.element.is_box and not b.text.endswith((".", "?", "!")) for b in edge_blocks
    )


def _find_non_article_elements(
    page: Page, template: Template, site_template: Template | None, main: Element
) -> set[Element]:
    """Find unflagged elements to exclude from the article, skipping any within the main prose.

    Comments are excluded along with their parent container. A comment is an article nested in the
    main one, or an optional repeated container with a byline that follows the main prose. Nothing
    else is excluded from an ``<article>``. Without one, non-section containers are also excluded
    if they contain only links or have a constant label. Prose outside any container ends at the
    next slot of ``site_template``.
    """
    article = main.nearest_article()
    sections = _find_sibling_sections(page, main)

    def is_main_prose(block: Block) -> bool:
        container = block.element.nearest_box()
        is_main = container is main or (
            container.token == main.token and not main.has_headline
        )
        return (
            is_main
            and block.token not in template.constants
            and not block.element.is_links
        )

    prose_indices = [
        i for i, block in enumerate(page.blocks) if is_main_prose(block)
    ] or [len(page.blocks)]
    labelled = {
        b.element.nearest_box() for b in page.blocks if b.token in template.constants
    }

    def is_comment(element: Element) -> bool:
        if article and element.tag == "article":
            return element.parent.nearest_article() is article
        is_optional = (
            element.token in template.repeated
            and element.token not in template.required
        )
        is_trailing_div = element.tag == "div" and element.first > prose_indices[-1]
        return is_trailing_div and is_optional and _has_byline(page, element)

    def is_boilerplate(element: Element) -> bool:
        if article or element.tag in ("section", "td") or element in sections:
            return False
        is_menu = element.is_links and (element.is_box or element.tag in menu_tags)
        has_label = element in labelled and (
            element.token != main.token or main.has_headline
        )
        is_next_slot = (
            site_template
            and not main.parent
            and element.first > prose_indices[-1]
            and site_template.weight(element)
        )
        return bool(
            is_menu
            or has_label
            or (is_next_slot and element.token not in site_template.repeated)
        )

    # Link lists in the main container count as content, unless that container is the page root.
    menu_tags = () if main.parent else ("ul", "ol")
    comments = set(filter(is_comment, page.elements))
    comments |= {comment.parent.nearest_box() for comment in comments}
    main_ancestors = set(main.lineage())
    excluded = set()
    for element in page.elements:
        is_within_prose = (
            prose_indices[0] < element.first and element.stop <= prose_indices[-1]
        )
        is_protected = (
            is_within_prose or element in main_ancestors or element.has_headline
        )
        should_exclude = not is_protected and (
            element in comments or is_boilerplate(element)
        )
        if should_exclude or element.parent in excluded:
            excluded.add(element)
    return excluded
