"""Infer a host's page template as a union-free regular expression (Crescenzi et al., 2001).

A *wrapper* is initialized from one page and aligned with each of the others. A text mismatch turns a constant into a
slot. On a tag mismatch, the unmatched part becomes a repeated group if it repeats a sibling, and optional otherwise.
The expression mirrors the tag nesting, so it is stored as a tree and aligned one list of siblings at a time.
"""

import json
import zlib
from collections import defaultdict
from collections.abc import Callable, Container, Iterator, Sequence
from typing import Any, NamedTuple

from platewise.llm.page_tree import TextBlock, Element, Role

TEXT = "#text"

# Prose tags may appear in any number and order. Other unnamed tags are distinguished by position.
PROSE_TAGS = frozenset(
    (
        TEXT,
        *"blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split(),
    )
)

# Above this many siblings, position is ignored and all siblings with the same label are treated as repeats.
_MAX_POSITIONS = 24
_SKETCH_HASHES = 32


class Label(NamedTuple):
    """The key that two parts must share to be aligned."""

    tag: str
    name: str = ""
    role: int = Role.UNKNOWN


class Distinct(NamedTuple):
    """A k-minimum-values sketch of the distinct text count: exact if small, else estimated from the `smallest` hashes."""

    number: int
    smallest: tuple[int, ...]

    def union(self, other: "Distinct") -> "Distinct":
        """Merge two sketches. The result does not depend on merge order."""
        smallest = tuple(sorted({*self.smallest, *other.smallest})[:_SKETCH_HASHES])
        is_exact = len(smallest) < _SKETCH_HASHES
        return Distinct(
            len(smallest) if is_exact else (_SKETCH_HASHES - 1) * 2**32 // smallest[-1],
            smallest,
        )


class SlotStats(NamedTuple):
    """Statistics for a text slot, aggregated over all pages that contain it.

    `constants` holds the hashes of texts present on every such page. Pages that differ only in boilerplate count once
    in `stories`, so that a heavily duplicated article is not mistaken for template text.
    """

    pages: int
    blocks: int
    chars: int
    link_chars: int
    constants: frozenset[int]
    texts: Distinct
    stories: Distinct


class Part(NamedTuple):
    """A wrapper node: an element with child `parts`, or a text slot with `evidence` and, for a single page, `blocks`.

    If `continues` is set, the part is in the same repeated group as its next sibling. All group members are optional.
    """

    label: Label
    parts: tuple["Part", ...] = ()
    optional: bool = False
    repeated: bool = False
    continues: bool = False
    evidence: SlotStats | None = None
    blocks: tuple[TextBlock, ...] = ()

    def walk(self) -> Iterator["Part"]:
        """Yield this part and its descendants in document order."""
        stack = [self]
        while stack:
            yield (part := stack.pop())
            stack.extend(reversed(part.parts))


CombineFn = Callable[[SlotStats, SlotStats], SlotStats]


def text_hash(block: TextBlock) -> int:
    """Return the hash that identifies a block's text in `SlotStats.constants`."""
    return zlib.crc32(block.text.encode(errors="replace"))


def _sum_sizes(first: SlotStats, second: SlotStats) -> tuple[int, int, int]:
    return (
        first.blocks + second.blocks,
        first.chars + second.chars,
        first.link_chars + second.link_chars,
    )


def _merge_stats_within_page(first: SlotStats, second: SlotStats) -> SlotStats:
    constants = first.constants | second.constants
    return SlotStats(
        1,
        *_sum_sizes(first, second),
        constants,
        first.texts.union(second.texts),
        first.stories,
    )


def _merge_stats_across_pages(first: SlotStats, second: SlotStats) -> SlotStats:
    sketches = first.texts.union(second.texts), first.stories.union(second.stories)
    return SlotStats(
        first.pages + second.pages,
        *_sum_sizes(first, second),
        first.constants & second.constants,
        *sketches,
    )


def _label_similarity(first: Part, second: Part) -> float:
    """Return the Jaccard similarity of two elements' child labels."""
    first_labels, second_labels = (
        {child.label for child in part.parts} for part in (first, second)
    )
    return (
        len(first_labels & second_labels) / len(first_labels | second_labels)
        if first_labels or second_labels
        else 1.0
    )


def _find_best_pairs(
    left: Sequence[Part], right: Sequence[Part]
) -> Iterator[tuple[int, int]]:
    """Yield the index pairs for `align`. Only equal labels are compared, so long lists take near-linear time."""
    indices_by_label: dict[Label, list[int]] = defaultdict(list)
    for j, part in enumerate(right):
        indices_by_label[part.label].append(j)
    # Fenwick tree of the best scores so far, indexed by the length of the suffix of `right` starting at the first pair.
    best_scores = [0.0] * (len(right) + 1)

    def get_best_suffix_score(j: int) -> float:
        score, tree_index = 0.0, len(right) - j
        while tree_index:
            score = max(score, best_scores[tree_index])
            tree_index = tree_index & (tree_index - 1)
        return score

    # Pairs that can start an alignment, keyed by total score, each with the score of the remaining alignment.
    pairs_by_score: dict[float, list[tuple[int, int, float]]] = defaultdict(list)
    for i in reversed(range(len(left))):
        for j in indices_by_label.get(left[i].label, ()):
            suffix_score, tree_index = get_best_suffix_score(j + 1), len(right) - j
            score = suffix_score + 1 + _label_similarity(left[i], right[j])
            pairs_by_score[score].append((i, j, suffix_score))
            while tree_index < len(best_scores):
                best_scores[tree_index] = max(best_scores[tree_index], score)
                tree_index += tree_index & -tree_index
    i, j, score = -1, -1, get_best_suffix_score(0)
    while score:
        # Break ties by skipping siblings in `left` before skipping any in `right`.
        candidates = [
            pair for pair in pairs_by_score[score] if pair[0] > i and pair[1] > j
        ]
        i, j, score = min(
            (pair for pair in candidates if pair[1] == j + 1), default=candidates[0]
        )
        yield i, j


def align(
    left: Sequence[Part], right: Sequence[Part]
) -> list[tuple[Part | None, Part | None]]:
    """Align two sibling lists in order, maximizing match count and similarity. Unmatched parts pair with `None`."""
    if [part.label for part in left] == [part.label for part in right]:
        return list(zip(left, right, strict=True))
    pairs: list[tuple[Part | None, Part | None]] = []
    i = j = 0
    for left_index, right_index in _find_best_pairs(left, right):
        pairs += [(part, None) for part in left[i:left_index]] + [
            (None, part) for part in right[j:right_index]
        ]
        pairs.append((left[left_index], right[right_index]))
        i, j = left_index + 1, right_index + 1
    return [
        *pairs,
        *((part, None) for part in left[i:]),
        *((None, part) for part in right[j:]),
    ]


def _merge_all(parts: Sequence[Part], combine: CombineFn) -> Part:
    """Merge parts by divide and conquer, so that a long list of repeats takes near-linear time."""
    if len(parts) == 1:
        return parts[0]
    mid = len(parts) // 2
    return merge(
        _merge_all(parts[:mid], combine), _merge_all(parts[mid:], combine), combine
    )


def _collapse_repeats(siblings: Sequence[Part], combine: CombineFn) -> tuple[Part, ...]:
    """Collapse repeating siblings into a single repeated part, grouped with any siblings between them."""
    if len({part.label for part in siblings}) == len(siblings):
        return tuple(siblings)
    runs: list[list[Part]] = []
    run_index_by_label: dict[Label, int] = {}
    continues_flags: list[bool] = []
    for part in siblings:
        ignore_position = (
            part.label.tag in PROSE_TAGS
            or part.label.name
            or len(siblings) > _MAX_POSITIONS
        )
        run_index = run_index_by_label.get(part.label)
        if run_index is not None and not ignore_position:
            first_in_run = runs[run_index][0]
            is_repeat = (
                run_index == len(runs) - 1
                and (part.optional or first_in_run.optional)
                and _label_similarity(part, first_in_run) == 1
            )
            run_index = run_index if is_repeat else None
        if run_index is None:
            run_index_by_label[part.label] = len(runs)
            runs.append([part])
            continues_flags.append(part.continues)
        else:
            runs[run_index].append(part)
            continues_flags[run_index:] = [True] * (len(runs) - run_index - 1) + [
                part.continues
            ]
    merged = (_merge_all(run, combine) for run in runs)
    return tuple(
        part._replace(repeated=part.repeated or len(run) > 1, continues=continues)
        for part, run, continues in zip(merged, runs, continues_flags, strict=True)
    )


def merge(
    first: Part, second: Part, combine: CombineFn = _merge_stats_across_pages
) -> Part:
    """Merge two parts with the same label into one that matches everything either of them matches."""
    flags = (
        first.optional or second.optional,
        first.repeated or second.repeated,
        first.continues,
    )
    if first.evidence is not None:
        return Part(
            first.label,
            (),
            *flags,
            combine(first.evidence, second.evidence),
            first.blocks + second.blocks,
        )
    siblings = []
    in_left_group = False
    in_right_group = False
    for left, right in align(first.parts, second.parts):
        part = (
            merge(left, right, combine)
            if left and right
            else (left or right)._replace(optional=True)
        )
        in_left_group = left.continues if left else in_left_group
        in_right_group = right.continues if right else in_right_group
        continues = in_left_group or in_right_group
        siblings.append(
            part if part.continues == continues else part._replace(continues=continues)
        )
    return Part(first.label, _collapse_repeats(siblings, combine), *flags)


def _content_hash(node: Element | TextBlock, running_hash: int = 0) -> int:
    """Hash the node's text, excluding boilerplate elements."""
    if isinstance(node, TextBlock):
        return zlib.crc32(node.text.encode(errors="replace"), running_hash)
    for child in node.children if node.role != Role.FURNITURE else ():
        running_hash = _content_hash(child, running_hash)
    return running_hash


def build_wrapper(page: Element, keep_blocks: bool = True) -> Part:
    """Build the wrapper for a single page, in which all text is initially constant."""
    content_sketch = Distinct(1, (_content_hash(page),))
    text_label = Label(TEXT)

    def build_part(node: Element | TextBlock) -> Part:
        if isinstance(node, Element):
            return Part(
                Label(node.tag, node.name, node.role),
                _collapse_repeats(
                    list(map(build_part, node.children)), _merge_stats_within_page
                ),
            )
        hashes = (text_hash(node),)
        stats = SlotStats(
            1,
            1,
            len(node.text),
            node.link_chars,
            frozenset(hashes),
            Distinct(1, hashes),
            content_sketch,
        )
        return Part(text_label, evidence=stats, blocks=(node,) if keep_blocks else ())

    return build_part(page)


def drop_named_elements(wrapper: Part, names: Container[str]) -> Part:
    """Return the wrapper without the elements whose name is in `names`."""
    children: list[Part] = []
    for part in wrapper.parts:
        if part.label.name not in names:
            children.append(drop_named_elements(part, names))
        elif children and not part.continues:
            children[-1] = children[-1]._replace(continues=False)
    return wrapper._replace(parts=tuple(children))


def with_host_stats(page_wrapper: Part, host_wrapper: Part) -> Part:
    """Return the page wrapper with the host wrapper's statistics in every slot that the two share."""
    if page_wrapper.evidence is not None:
        return page_wrapper._replace(evidence=host_wrapper.evidence)
    repeated_by_label = {
        part.label: part for part in host_wrapper.parts if part.repeated
    }
    pairs = (
        (page_part, host_part or repeated_by_label.get(page_part.label))
        for page_part, host_part in align(page_wrapper.parts, host_wrapper.parts)
        if page_part
    )
    parts = tuple(
        with_host_stats(page_part, host_part) if host_part else page_part
        for page_part, host_part in pairs
    )
    return page_wrapper._replace(
        parts=parts, repeated=page_wrapper.repeated or host_wrapper.repeated
    )


def to_regex(part: Part) -> str:
    """Render the wrapper as a regular expression over tokens such as `<div:post>`, `#text` and `</>`."""
    inner, group = "", []
    for child in part.parts:
        in_group = child.continues or bool(group)
        quantifier = ("", "+", "?", "*")[
            child.repeated + 2 * (child.optional or in_group)
        ]
        group.append(
            f"({to_regex(child)}){quantifier}" if quantifier else to_regex(child)
        )
        if not child.continues:
            inner = inner + (f"({''.join(group)})+" if in_group else group[0])
            group = []
    tag, name, _ = part.label
    return (
        TEXT
        if part.evidence is not None
        else f"<{tag}{':' if name else ''}{name}>{inner}</>"
    )


def to_json(wrapper: Part, final: bool = False) -> str:
    """Serialize a wrapper and its statistics for a shuffle or table. `final` output is smaller but not mergeable."""

    def serialize_stats(stats: SlotStats) -> list[Any]:
        *sizes, constants, texts, stories = stats
        return [
            sizes,
            sorted(constants),
            *([count, () if final else hashes] for count, hashes in (texts, stories)),
        ]

    def serialize_part(part: Part) -> list[Any]:
        serialized_stats = part.evidence and serialize_stats(part.evidence)
        return [
            part.label,
            list(map(serialize_part, part.parts)),
            +part.optional,
            +part.repeated,
            +part.continues,
            serialized_stats,
        ]

    return json.dumps(serialize_part(wrapper), separators=(",", ":"))


def from_json(text: str) -> Part:
    """Deserialize a wrapper produced by `to_json`."""

    def deserialize_stats(
        sizes: list[int], constants: list[int], *sketches: list[Any]
    ) -> SlotStats:
        return SlotStats(
            *sizes,
            frozenset(constants),
            *(Distinct(count, tuple(hashes)) for count, hashes in sketches),
        )

    def deserialize_part(label: list[Any], parts: list[Any], *rest: Any) -> Part:
        *flags, serialized_stats = rest
        stats = serialized_stats and deserialize_stats(*serialized_stats)
        return Part(
            Label(*label),
            tuple(deserialize_part(*child) for child in parts),
            *map(bool, flags),
            stats,
        )

    return deserialize_part(*json.loads(text))
