"""Select the wrapper slots that contain the main article content.

The article is the region of a host's pages with the most text that varies across pages, excluding links and record
lists such as reader comments. Semantic markup hints take priority, but pages without any such hints are also
supported.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

from platewise.llm.page_tree import HEADING_TAGS, TextBlock, Role
from platewise.llm.wrappers import PROSE_TAGS, SlotStats, Part, text_hash

# Minimum number of distinct pages of a host for a slot's constant text to count as template text. The threshold is
# higher within prose, where articles may share a sentence by chance.
_TEMPLATE_PAGES = 3
_TEMPLATE_PAGES_IN_PROSE = 8

# Weights for scoring candidate regions: text with a headline or content hint, text in a repeated container, text in a
# record list, and constant text.
_HINTED = 3.0
_REPEATED = 0.3
_LISTED = 0.05
_CONSTANT = 0.02

# Maximum average length, in characters, of the byline (a name or date) that starts a record.
_BYLINE_CHARS = 40
_CONTAINER_TAGS = ("article", "div", "section")


def _variable_text_ratio(stats: SlotStats) -> float:
    if stats.stories.number == 1:
        return 1.0
    return max(1 - len(stats.constants) * stats.pages / stats.blocks, 0)


def _slots(part: Part) -> list[SlotStats]:
    return [node.evidence for node in part.walk() if node.evidence is not None]


def _content_score(part: Part) -> float:
    """Estimate the part's average number of variable, non-link characters per page."""
    return sum(
        (slot.chars - slot.link_chars)
        / slot.pages
        * max(_variable_text_ratio(slot), _CONSTANT)
        for slot in _slots(part)
    )


def _has_variable_text(part: Part) -> bool:
    return any(_variable_text_ratio(slot) > 0 for slot in _slots(part))


def _find_headline(part: Part) -> Part | None:
    return next(
        (
            node
            for node in part.walk()
            if node.label.tag == "h1" and _has_variable_text(node)
        ),
        None,
    )


def _is_confirmed_headline(headline: Part) -> bool:
    """Check whether other pages confirm that the headline is not the site name."""
    return _slots(headline)[0].stories.number > 1


def _has_content_hint(part: Part) -> bool:
    return part.label.role == Role.CONTENT or part.label.tag in ("main", "article")


def _remove_boilerplate(
    part: Part, keep_headline: bool = False, in_content: bool = False
) -> Part:
    """Remove boilerplate such as menus and ads. With `keep_headline`, retain the headline from the article's header."""
    retained = []
    for child in part.parts:
        if child.label.role != Role.FURNITURE:
            child_in_content = in_content or _has_content_hint(child)
            retained.append(
                _remove_boilerplate(child, keep_headline, child_in_content)
                if child.parts
                else child
            )
        elif (
            keep_headline
            and "header" in f"{child.label.tag} {child.label.name.lower()}"
        ):
            if (headline := _find_headline(child)) and (
                in_content or _is_confirmed_headline(headline)
            ):
                retained.append(headline)
    return part._replace(parts=tuple(retained))


def _is_record(part: Part) -> bool:
    """Check whether the part starts with a byline or linked title followed by text, like a comment or teaser."""
    if (
        part.label.tag not in (*_CONTAINER_TAGS, "li")
        or len(slots := _slots(part)) < 2
        or _find_headline(part)
    ):
        return False
    first_node = next(
        node
        for node in part.walk()
        if node.evidence is not None or node.label.tag in HEADING_TAGS
    )
    is_byline = (
        first_node.label.tag not in HEADING_TAGS
        and slots[0].chars <= _BYLINE_CHARS * slots[0].blocks
    )
    return is_byline or 2 * slots[0].link_chars > slots[0].chars


def _flag_repeated_records(siblings: Sequence[Part]) -> list[bool]:
    """Flag each sibling that is one of multiple records with the same label."""
    labels = [part.label if _is_record(part) else None for part in siblings]
    counts = Counter(labels)
    return [
        bool(label) and (part.repeated or counts[label] > 1)
        for part, label in zip(siblings, labels, strict=True)
    ]


def _non_record_score(part: Part, is_listed: bool = False) -> float:
    if is_listed:
        return _content_score(part) * _LISTED
    if part.label.tag in PROSE_TAGS and part.label.tag not in ("ul", "ol"):
        return _content_score(part)
    is_repeated_container = part.repeated and part.label.tag not in PROSE_TAGS
    return sum(
        map(_non_record_score, part.parts, _flag_repeated_records(part.parts))
    ) * (_REPEATED if is_repeated_container else 1)


def _candidate_score(part: Part, is_listed: bool = False) -> float:
    hint_count = any(map(_has_content_hint, part.walk())) + (
        _find_headline(part) is not None
    )
    return _non_record_score(part, is_listed) * _HINTED**hint_count


def _find_article_start(parts: Sequence[Part], body_index: int) -> int:
    """Return the index of the nearest sibling at or before `body_index` with the article headline, or `body_index`."""
    for index in range(body_index, -1, -1):
        if headline := _find_headline(parts[index]):
            is_confirmed = headline is parts[index] or _is_confirmed_headline(headline)
            is_title_container = index == body_index - 1 and not any(
                slot.link_chars for slot in _slots(parts[index])
            )
            return index if is_confirmed or is_title_container else body_index
    return body_index


def _find_best_container(part: Part) -> Part:
    """Recurse into the highest-scoring container as long as it outscores its sibling prose.

    A preceding headline marks the start of the article. In that case, include everything from the headline through
    the container, plus any later siblings that continue the article.
    """
    parts = part.parts
    record_flags = _flag_repeated_records(part.parts)
    container_indices = [
        index for index, child in enumerate(parts) if child.label.tag not in PROSE_TAGS
    ]
    if not container_indices:
        return part
    best_index = max(
        container_indices,
        key=lambda index: _candidate_score(parts[index], record_flags[index]),
    )
    body = parts[best_index]
    prose_score = sum(
        _non_record_score(child) for child in parts if child.label.tag in PROSE_TAGS
    )
    is_paragraph = (
        all(child.evidence is not None for child in body.parts) and not body.label.name
    )
    if (
        is_paragraph
        or body.repeated
        or record_flags[best_index]
        or _non_record_score(body) <= prose_score
    ):
        return part
    if (start := _find_article_start(parts, best_index)) == best_index:
        return _find_best_container(body)

    def is_continuation(sibling: Part) -> bool:
        is_similar = {child.label for child in sibling.parts} == {
            child.label for child in body.parts
        }
        return (
            sibling.label.tag in PROSE_TAGS
            or sibling.label.tag == "section"
            or is_similar
            and part.label.tag != "body"
        )

    return part._replace(
        parts=(
            *parts[start : best_index + 1],
            *filter(is_continuation, parts[best_index + 1 :]),
        )
    )


def _iter_articles(part: Part) -> Iterator[Part]:
    """Yield the `article` elements that are not in a record list."""
    if part.label.tag == "article":
        yield part
    if part.label.tag not in PROSE_TAGS:
        for child, is_listed in zip(
            part.parts, _flag_repeated_records(part.parts), strict=True
        ):
            yield from () if is_listed else _iter_articles(child)


def _find_content_region(page: Part) -> Part:
    if articles := list(_iter_articles(page)):
        article = (
            max(articles, key=_candidate_score) if len(articles) > 1 else articles[0]
        )
        if any(part.label.tag == "h1" for part in article.walk()):
            return article
        if (
            not _find_headline(page)
            and _content_score(article) >= _content_score(page) / 5
        ):
            return article
    return _find_best_container(page)


def _remove_record_lists(part: Part) -> Part:
    """Remove containers that form a record list. Lists and tables within prose are preserved."""
    if part.label.tag in PROSE_TAGS:
        return part
    pairs = zip(part.parts, _flag_repeated_records(part.parts), strict=True)
    return part._replace(
        parts=tuple(
            _remove_record_lists(child) for child, is_listed in pairs if not is_listed
        )
    )


def _has_recurring_text(slot: SlotStats) -> bool:
    """Check whether the slot's text has low cardinality, with values recurring across distinct pages as ads do."""
    return slot.texts.number * _TEMPLATE_PAGES <= slot.stories.number


def _is_recurring_container(part: Part) -> bool:
    return part.label.tag in _CONTAINER_TAGS and all(
        map(_has_recurring_text, _slots(part))
    )


def _blocks(
    part: Part, min_template_pages: int, drop_constants: bool
) -> Iterator[TextBlock]:
    """Yield a region's text blocks, skipping link lists and, if `drop_constants` is set, template text."""
    if part.evidence is not None:
        template_hashes = (
            part.evidence.constants
            if drop_constants and part.evidence.stories.number >= min_template_pages
            else ()
        )
        yield from (
            block
            for block in part.blocks
            if not template_hashes or text_hash(block) not in template_hashes
        )
        return
    in_prose = part.label.tag in PROSE_TAGS and not part.label.name
    if (
        part.label.tag in ("ul", "ol")
        or not in_prose
        and not any(node.label.tag == "p" for node in part.walk())
    ):
        slots = _slots(part)
        if not _find_headline(part) and 3 * sum(
            slot.link_chars for slot in slots
        ) > 2 * sum(s.chars for s in slots):
            return
    # If every slot recurs, the host republishes its articles, so recurrence does not indicate boilerplate.
    non_recurring = [
        child for child in part.parts if not _is_recurring_container(child)
    ]
    has_boilerplate = (
        drop_constants
        and len(non_recurring) < len(part.parts)
        and not all(map(_has_recurring_text, _slots(part)))
    )
    for child in (
        non_recurring
        if has_boilerplate
        and sum(map(_content_score, non_recurring)) > _content_score(part) / 2
        else part.parts
    ):
        yield from _blocks(
            child,
            _TEMPLATE_PAGES_IN_PROSE if in_prose else _TEMPLATE_PAGES,
            drop_constants,
        )


def extract_article_text(page: Part) -> str:
    """Return the article's text blocks in document order, joined by spaces.

    If the article has no variable text, the host's pages are duplicates and the whole article is kept. Record lists
    are kept when there is little other content, as in a forum.
    """
    content = _remove_boilerplate(page)
    region = _find_content_region(
        content
        if _find_headline(content)
        else _remove_boilerplate(page, keep_headline=True)
    )
    article = _remove_record_lists(region)
    heading_score = sum(
        _content_score(part)
        for part in article.walk()
        if part.label.tag in HEADING_TAGS
    )
    if _content_score(article) - heading_score > _content_score(region) * _LISTED:
        region = article
    return " ".join(
        block.text
        for block in sorted(
            _blocks(region, _TEMPLATE_PAGES, _has_variable_text(region))
        )
    )
