"""Resolve each element's CSS layout properties from embedded style sheets and inline styles.

Supports tag, class, id and attribute selectors with descendant and child combinators. Other selectors, such as
``:hover``, and conditional rules, such as ``@media print``, are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from modelmill.llm.pages.tree import Element

PROPERTY = re.compile(
    r"""(?:^|;) \s*+ (display|visibility|opacity|white-space|list-style) (?:-type)? \s*+ : \s*+ ([\w.-]++)
        [^;!]*+ (!\s*+important)?""",
    re.IGNORECASE | re.VERBOSE,
)
COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
SCREEN_MEDIA_QUERY = re.compile(r"@media\s++(?:only\s++)?(?:screen|all)", re.IGNORECASE)
ARGUMENTS = re.compile(r"\([^()]*+\)")
SIMPLE_SELECTOR = re.compile(
    r"""\*|[.#]?[\w-]++|\[[\w-]++(?:=(?:"[^"]*+"|'[^']*+'|[\w-]++))?\]"""
)
COMPOUND_SELECTOR = re.compile(rf"\s*+(>?)\s*+((?:{SIMPLE_SELECTOR.pattern})++)")
SELECTOR = re.compile(rf"(?!>)(?:\s*+>?\s*+(?:{SIMPLE_SELECTOR.pattern})++)++")
# Specificity counts inline styles, then ids, then classes and attributes, then tags.
INLINE_SPECIFICITY = (1, 0, 0, 0)


class _Declaration(NamedTuple):
    """A CSS declaration. For a given property, the declaration that sorts last takes precedence."""

    is_important: bool
    specificity: tuple[int, ...]
    order: tuple[int, int]
    name: str
    value: str


@dataclass(frozen=True, eq=False)
class _SelectorStep:
    """A compound selector that one element must match. The last step of a selector holds its declarations."""

    traits: frozenset[str]
    is_child: bool
    following: _SelectorStep | None
    declarations: tuple[_Declaration, ...]


class Cascade:
    """Resolves element styles during a depth-first traversal.

    Each pending step is indexed by one of its simple selectors. A match activates the next step until the traversal
    leaves the matching element. Elements are checked only against active steps, so ancestors are never searched.
    """

    def __init__(self, style_sheets: Iterable[str]) -> None:
        self.waiting: dict[tuple[str, int | None], set[_SelectorStep]] = defaultdict(
            set
        )
        self.added_by_open: list[list[tuple[set[_SelectorStep], _SelectorStep]]] = []
        for selector, declarations in _parse_rules(style_sheets).items():
            first_step = _compile_selector(selector, declarations)
            self._queue(first_step, None).add(first_step)

    def enter(self, element: Element) -> dict[str, str]:
        """Enter a child of the innermost open element and return its resolved properties."""
        depth, added_steps, declarations = len(self.added_by_open), [], []
        for step in self._matching(element, depth) if self.waiting else ():
            declarations += step.declarations
            if next_step := step.following:
                queue = self._queue(
                    next_step, depth + 1 if next_step.is_child else None
                )
                if next_step not in queue:
                    queue.add(next_step)
                    added_steps.append((queue, next_step))
        self.added_by_open.append(added_steps)
        if "style" in element.attributes:
            declarations += _parse_declarations(
                element.attributes["style"], 0, INLINE_SPECIFICITY
            )
        return {decl.name: decl.value for decl in sorted(declarations)}

    def leave(self) -> None:
        for queue, step in self.added_by_open.pop():
            queue.remove(step)

    def _matching(self, element: Element, depth: int) -> list[_SelectorStep]:
        selectors = _simple_selectors(element)
        queues = (
            self.waiting.get((selector, step_depth), ())
            for selector in selectors
            for step_depth in (None, depth)
        )
        return [step for queue in queues for step in queue if step.traits <= selectors]

    def _queue(self, step: _SelectorStep, depth: int | None) -> set[_SelectorStep]:
        # Ids, classes and attributes sort before tags and make more selective index keys.
        return self.waiting[min(step.traits, default="*"), depth]


def _simple_selectors(element: Element) -> set[str]:
    attributes = element.attributes
    selectors = {"*", element.tag, f"#{attributes.get('id', '')}"}
    selectors.update(f".{name}" for name in attributes.get("class", "").split())
    for name, value in attributes.items():
        selectors.update((f"[{name}]", f"[{name}={value}]"))
    return selectors


def _parse_rules(style_sheets: Iterable[str]) -> dict[str, list[_Declaration]]:
    """Map each supported selector to its layout declarations. Specificity is assigned later."""
    rules, prelude_stack = defaultdict(list), []
    parts = re.split(
        r"([{}])", "".join(COMMENT.sub("", sheet) for sheet in style_sheets)
    )
    for order, (content, brace) in enumerate(zip(parts[::2], parts[1::2])):
        if brace == "{":
            applies = not prelude_stack or SCREEN_MEDIA_QUERY.fullmatch(
                prelude_stack[-1]
            )
            prelude_stack.append(content.rpartition(";")[2].strip() if applies else "")
        elif (
            prelude_stack
            and (prelude := prelude_stack.pop())
            and (
                declarations := _resolve_declarations(
                    _parse_declarations(content, order)
                )
            )
        ):
            for selector in filter(
                SELECTOR.fullmatch,
                map(str.strip, ARGUMENTS.sub("()", prelude).split(",")),
            ):
                rules[selector] += declarations
    return rules


def _compile_selector(selector: str, declarations: list[_Declaration]) -> _SelectorStep:
    """Compile a selector into a linked list of steps and return the first step."""
    compounds = [
        (
            bool(combinator),
            list(map(_normalize_simple_selector, SIMPLE_SELECTOR.findall(text))),
        )
        for combinator, text in COMPOUND_SELECTOR.findall(selector)
    ]
    prefixes = [
        simple_selector[0]
        for _, simple_selectors in compounds
        for simple_selector in simple_selectors
    ]
    specificity = (
        0,
        prefixes.count("#"),
        prefixes.count(".") + prefixes.count("["),
        sum(map(str.isalpha, prefixes)),
    )
    step = None
    resolved = _resolve_declarations(
        decl._replace(specificity=specificity) for decl in declarations
    )
    for is_child, simple_selectors in reversed(compounds):
        step = _SelectorStep(
            frozenset(simple_selectors) - {"*"},
            is_child,
            step,
            () if step else resolved,
        )
    return step


def _normalize_simple_selector(written: str) -> str:
    return (
        re.sub(r"""=["'](.*).\]""", r"=\1]", written)
        if written[0] in "#.["
        else written.lower()
    )


def _resolve_declarations(
    declarations: Iterable[_Declaration],
) -> tuple[_Declaration, ...]:
    return tuple({decl.name: decl for decl in sorted(declarations)}.values())


def _parse_declarations(
    block: str, order: int, specificity: tuple[int, ...] = ()
) -> Iterator[_Declaration]:
    for position, (name, value, important) in enumerate(PROPERTY.findall(block)):
        yield _Declaration(
            bool(important), specificity, (order, position), name.lower(), value.lower()
        )
