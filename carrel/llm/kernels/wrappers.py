"""Wrapper induction: infer a union-free regular expression that matches all pages of a site.

The first page's token stream is the initial wrapper, which is generalized by aligning it with each
remaining page. Differing texts become a slot, repeated sequences become a group ``( )+``, and terms present
on only one side become optional, ``( )?`` (Crescenzi et al., "RoadRunner: towards automatic data extraction
from large web sites", 2001). Tags are balanced first, so streams can be aligned level by level.
"""

import html
import re
from difflib import SequenceMatcher

TEXT_NODE_KEY = "#text"

# Block-level elements. All others, such as <b> and <span>, are treated as inline with the surrounding text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav ol p pre section select summary "
    "table td th tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_TOKEN_PATTERN = re.compile(
    r"""(?P<text>[^<]+|<(?![a-z/!?]))
      | <!--.*?(?:-->|\Z)
      | <(?P<unseen>script|style|title|noscript|template|textarea|iframe|svg)(?=[\s>])
        (?:[^<>]*/>|.*?(?:</(?P=unseen)\s*>|\Z))
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | <[^>]*>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_NAMING_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN_PATTERN = re.compile(
    r"""\shidden(?:\s*$|\s+[\w-]+=|=)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""",
    re.IGNORECASE,
)

# As in browsers, elements nested deeper than this are flattened into their parent, keeping their text.
_MAX_DEPTH = 96
_MAX_PERIOD = 4


class Term:
    """A node of a wrapper expression: a text slot, an element enclosing ``body``, or a group of the terms in ``body``.

    Terms with equal ``key`` can be aligned. ``merged_into`` points to the term that this one was merged into.
    """

    __slots__ = (
        "key",
        "body",
        "text",
        "linked_chars",
        "optional",
        "repeated",
        "merged_into",
        "children",
    )

    def __init__(self, key: str | tuple, text: str = "", linked_chars: int = 0):
        self.key = key
        self.text = text
        self.linked_chars = linked_chars
        self.children: list[Term] = []
        self.body: list[Term] = []
        self.optional = self.repeated = False
        self.merged_into: Term | None = None

    def in_wrapper(self) -> "Term":
        """Return the wrapper term that matches this page term."""
        term = self
        while term.merged_into is not None:
            term = term.merged_into
        return term

    def __str__(self) -> str:
        body = "".join(map(str, self.body))
        if isinstance(self.key, str):
            body = (
                TEXT_NODE_KEY
                if self.key == TEXT_NODE_KEY
                else f"<{self.key}>{body}</{self.key.split()[0]}>"
            )
        quantifier = ["", "?", "+", "*"][self.optional + 2 * self.repeated]
        return f"({body}){quantifier}" if quantifier else body


def read_page(source: str) -> Term:
    """Parse HTML into a tree of block elements and text nodes, linked through ``children``.

    An element's key is its tag followed by its class, id and role names, plus ``hidden`` if it is hidden.
    """
    stack, open_tags = [Term("html")], ["html"]
    text_parts: list[str] = []
    linked_chars, in_link = 0, False
    for text, _, is_end_tag, tag, attributes in [
        *_TOKEN_PATTERN.findall(source),
        ("", "", "", "br", ""),
    ]:
        tag = tag.lower()
        if text:
            text_parts.append(html.unescape(text))
            linked_chars += len(text_parts[-1].strip()) if in_link else 0
        elif tag == "a":
            in_link = not is_end_tag and "href" in attributes.lower()
        elif tag in BLOCK_TAGS or tag in ("br", "hr"):
            if block_text := " ".join("".join(text_parts).split()):
                stack[-1].children.append(
                    Term(TEXT_NODE_KEY, block_text, min(linked_chars, len(block_text)))
                )
                in_link = False
            text_parts, linked_chars = [], 0
            if tag in BLOCK_TAGS:
                depth = _depth_after(open_tags, tag, bool(is_end_tag))
                del stack[depth:], open_tags[depth:]
                if not is_end_tag and depth < _MAX_DEPTH:
                    stack[-1].children.append(Term(_element_key(tag, attributes)))
                    stack.append(stack[-1].children[-1])
                    open_tags.append(tag)
    return stack[0]


def infer_wrapper(pages: list[Term]) -> Term:
    """Generalize the first page in place into a wrapper that matches all ``pages``."""
    for page in pages:
        _collapse_tandem_repeats(page)
    for page in pages[1:]:
        _merge_terms(pages[0], page)
    return pages[0]


def _element_key(tag: str, attributes: str) -> str:
    if not attributes:
        return tag
    names = re.findall(
        r"[A-Za-z][A-Za-z_-]*", " ".join(_NAMING_ATTRIBUTE_PATTERN.findall(attributes))
    )
    return " ".join(
        [tag, *names, *["hidden"] * bool(_HIDDEN_PATTERN.search(attributes))]
    )


def _depth_after(open_tags: list[str], tag: str, is_end_tag: bool) -> int:
    """Return how many of ``open_tags`` remain open after ``tag``. Unmatched end tags are ignored."""
    depth = len(open_tags)
    if is_end_tag:
        return depth - 1 - open_tags[::-1].index(tag) if tag in open_tags else depth
    while open_tags[depth - 1] == "p" or open_tags[
        depth - 1
    ] in _IMPLICITLY_CLOSED_BY.get(tag, ()):
        depth -= 1
    return depth


def _collapse_tandem_repeats(element: Term) -> None:
    """Recursively set each element's ``body`` to its children, with consecutive repeats collapsed."""
    for child in element.children:
        if child.children:
            _collapse_tandem_repeats(child)
    terms = _collapse_adjacent_terms(element.children)
    for period in range(2, min(_MAX_PERIOD, len(terms) // 2) + 1):
        keys = [term.key for term in terms]
        windows = list(zip(*(keys[shift:] for shift in range(period))))
        for pattern in dict.fromkeys(
            window
            for window, next_window in zip(windows, windows[period:])
            if window == next_window
        ):
            terms = _group_repeats(terms, pattern)
    element.body = terms


def _collapse_adjacent_terms(terms: list[Term]) -> list[Term]:
    """Merge adjacent terms with the same key into one repeated term."""
    collapsed = terms[:1]
    for term in terms[1:]:
        if term.key == collapsed[-1].key:
            _merge_terms(collapsed[-1], term)
            collapsed[-1].repeated = True
        else:
            collapsed.append(term)
    return collapsed


def _group_repeats(terms: list[Term], pattern: tuple) -> list[Term]:
    """Replace each sequence of terms whose keys match ``pattern`` with a group."""
    grouped, pos = [], 0
    while pos < len(terms):
        window = terms[pos : pos + len(pattern)]
        if (
            window[0].key == pattern[0]
            and tuple(term.key for term in window) == pattern
        ):
            grouped.append(Term(pattern))
            grouped[-1].body = window
            pos += len(pattern)
        else:
            grouped.append(terms[pos])
            pos += 1
    return _collapse_adjacent_terms(grouped)


def _merge_terms(target: Term, incoming: Term) -> None:
    """Generalize ``target`` in place to also match ``incoming``, which must have the same key."""
    incoming.merged_into = target
    target.optional |= incoming.optional
    target.repeated |= incoming.repeated
    if target.body or incoming.body:
        target.body = _align_terms(target.body, incoming.body)


def _align_terms(target: list[Term], incoming: list[Term]) -> list[Term]:
    """Align two term sequences, resolving mismatches as repetitions of a group if possible, else as optional terms."""
    if [term.key for term in target] == [term.key for term in incoming]:
        for pair in zip(target, incoming):
            _merge_terms(*pair)
        return target

    for pattern in dict.fromkeys(
        term.key for term in target + incoming if isinstance(term.key, tuple)
    ):
        target, incoming = _group_repeats(target, pattern), _group_repeats(
            incoming, pattern
        )
    aligned = []
    matcher = SequenceMatcher(
        None, [term.key for term in target], [term.key for term in incoming]
    )
    for (
        opcode,
        target_start,
        target_end,
        incoming_start,
        incoming_end,
    ) in matcher.get_opcodes():
        target_slice = target[target_start:target_end]
        incoming_slice = incoming[incoming_start:incoming_end]
        if opcode == "equal":
            aligned += _align_terms(target_slice, incoming_slice)
        else:
            for term in target_slice + incoming_slice:
                term.optional = True
                aligned.append(term)
    return aligned
