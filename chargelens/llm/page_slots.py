"""Select a page's main content from the data slots of its host's template."""

from collections import Counter, defaultdict
from itertools import accumulate

from chargelens.llm.html_outline import Block, Element, Outline

# Text in the main slot that repeats on fewer pages than this may be a coincidence, so it is kept.
MIN_CONFIDENT_PAGES = 8
_DECLARED_BONUS, _TITLE_BONUS = 4, 3
# Template text keeps a small weight, to handle hosts whose pages all contain the same article.
_TEMPLATE_DISCOUNT = 0.95


class Template:
    """A token index of the host's valid equivalence classes that nest under the root."""

    def __init__(self, classes: list[dict]):
        classes_by_parent = defaultdict(list)
        for token_class in classes:
            classes_by_parent[token_class["inside"]].append(token_class)
        self._class_of: dict[int, dict] = {}
        self._tokens: dict[int, dict] = {}
        pending = classes_by_parent.pop(None, [])
        while pending:
            current = pending.pop()
            for member in current["members"]:
                self._class_of[member["token"]], self._tokens[member["token"]] = (
                    current,
                    member,
                )
                pending += classes_by_parent.pop(member["token"], [])

    def slot_of(self, container: Element) -> int:
        """Return the slot token: `place` if the role has a fixed count per page, else `role`."""
        is_fixed = self._tokens.get(container.role, {}).get("is_fixed")
        return container.place if is_fixed else container.role

    def repeats(self, container: Element) -> bool:
        """Return whether the container's slot repeats within any page, as paragraphs do."""
        return self._tokens.get(self.slot_of(container), {}).get("repeats", False)

    def usual_chars(self, slot: int, otherwise: int) -> float:
        return self._tokens[slot]["mean_chars"] if slot in self._tokens else otherwise

    def pages_with(self, block: Block) -> int:
        """Return the block's page count if its text always occurs with its element, else 0."""
        block_class = self._class_of.get(block.token)
        element = block.element
        parents = (element.role, element.container.role, element.container.place)
        return (
            block_class["n_pages"]
            if block_class
            and any(self._class_of.get(p) is block_class for p in parents)
            else 0
        )


def main_text(page: Outline, template: Template) -> str:
    """Return the title and the text around the main slot, without template text or boilerplate."""
    boilerplate, content_roots = _classify_regions(page)
    titles = [
        index
        for index, block in enumerate(page.blocks)
        if block.element.tag == "h1" and boilerplate[block.element] in (None, "header")
    ]
    non_template_titles = [
        index for index in titles if not template.pages_with(page.blocks[index])
    ]
    slot = _find_main_slot(
        page, template, boilerplate, content_roots, non_template_titles
    )
    repeats = len(slot) > 1 or any(map(template.repeats, slot))
    regions = {
        content_roots[element] or (element.parent if repeats else element)
        for element in slot
    }
    block_indices = {
        index for region in regions for index in range(region.first, region.last)
    }

    def is_template(block: Block) -> bool:
        in_slot = block.element.container in slot
        is_menu = not block.chars and not (in_slot and block.element.container.parent)
        return is_menu or template.pages_with(block) >= (
            MIN_CONFIDENT_PAGES if in_slot else 1
        )

    title = block_indices.intersection(titles)
    body = {
        index
        for index in block_indices - title
        if not boilerplate[page.blocks[index].element]
    }
    body = {index for index in body if not is_template(page.blocks[index])} or body
    start = min(region.first for region in regions)
    title = title or [index for index in non_template_titles if index < start][-1:]
    return "\n".join(page.blocks[index].text for index in sorted(body.union(title)))


def _classify_regions(page: Outline) -> tuple[dict, dict]:
    """Map each element to its boilerplate type and to its enclosing article or main element.

    A boilerplate hint is ignored on an element that wraps the title and most of the text. Only
    headers below the top level get the type "header", which may contain the article's title.
    """
    cum_chars = [0, *accumulate(block.chars for block in page.blocks)]
    cum_titles = [0, *accumulate(block.element.tag == "h1" for block in page.blocks)]
    article_wrappers = set()
    for element in reversed(page.elements):
        has_title = cum_titles[element.last] > cum_titles[element.first]
        semantic_type = element.traits.declares
        if (
            element in article_wrappers
            or semantic_type == "main"
            or semantic_type
            and has_title
        ):
            article_wrappers |= {element, element.parent}

    root, *descendants = page.elements
    boilerplate = {root: None}
    content_roots = {root: None}
    for element in descendants:
        traits = element.traits
        enclosing = content_roots[element.parent]
        hint = element.traits.hint
        has_most_text = (
            2 * (cum_chars[element.last] - cum_chars[element.first]) > cum_chars[-1]
        )
        has_title = cum_titles[element.last] > cum_titles[element.first]
        if (
            element in article_wrappers
            or hint == "furniture"
            and has_title
            and has_most_text
        ):
            hint = None
        # Treat an article nested in another article as a comment.
        is_comment = (
            enclosing and enclosing.traits.declares == traits.declares == "article"
        )
        if traits.is_landmark or is_comment or hint and element.parent is root:
            hint = "furniture"
        inherited = boilerplate[element.parent]
        boilerplate[element] = (
            "furniture" if inherited == "furniture" else hint or inherited
        )
        content_roots[element] = element if traits.declares else enclosing
    return boilerplate, content_roots


def _find_main_slot(
    page: Outline,
    template: Template,
    boilerplate: dict,
    content_roots: dict,
    titles: list[int],
) -> set[Element]:
    """Return the containers of the slot that scores highest on average non-template text length."""
    slots = defaultdict(set)
    template_chars = Counter()
    for element in page.elements:
        if element.container is element and not boilerplate[element]:
            slots[template.slot_of(element)].add(element)
    for block in page.blocks:
        if template.pages_with(block):
            template_chars[template.slot_of(block.element.container)] += block.chars
    lead_blocks = (
        block for index in titles for block in page.blocks[index : index + 2]
    )
    lead_containers = {block.element.container for block in lead_blocks}

    def score_slot(slot: int) -> float:
        containers = slots[slot]
        chars = template.usual_chars(
            slot, otherwise=sum(container.chars for container in containers)
        )
        bonus = (
            _DECLARED_BONUS
            if any(content_roots[container] for container in containers)
            else 1
        )
        bonus *= _TITLE_BONUS if containers & lead_containers else 1
        return bonus * (1 + max(chars - _TEMPLATE_DISCOUNT * template_chars[slot], 0))

    return slots[max(slots, key=score_slot)]
