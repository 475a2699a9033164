"""Parse an HTML page into its text blocks and a pattern that matches only that page.

Only block-level tags contribute to the pattern. Inline markup is flattened, so each block is a single string.
"""

import re
from collections import Counter
from itertools import groupby

import xxhash

from touchline.functions.entities import unescape
from touchline.functions.markup import ATTRIBUTES_PATTERN
from touchline.llm.wrappers import (
    GROUP,
    TEXT,
    Pattern,
    make_unordered_group,
    fold_repeats,
)

# Element roles declared by the markup. FURNITURE marks boilerplate.
FURNITURE = "furniture"
COMMENTS = "comments"
BANNER = "banner"
MAIN = "main"
ARTICLE = "article"
# Roles inferred from class names and ids: likely and possible boilerplate. The wrapper makes the final decision.
SUSPECT, DOUBTFUL = "suspect", "doubtful"

_TOKEN = re.compile(
    r"(?is)<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    rf"|(script|style|title|textarea|noscript|iframe)(?=[\s>]){ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({ATTRIBUTES_PATTERN})>?)"
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME = re.compile(r"[0-9][A-Za-z]")
_INVISIBLE = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")

# HTML tags grouped by their function in a page.
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = HEADINGS | set(
    "blockquote caption dd dl dt figcaption figure li ol p pre ul".split()
)
_CONTAINER_TAGS = set(
    "address center details div fieldset hgroup section summary table td th tr".split()
)
_BREAK_TAGS = set("body br head hr html tbody tfoot thead".split())
_CONTROL_TAGS = set("audio button canvas object select svg video".split())
_VOID_TAGS = set("area base col embed img input link meta source track wbr".split())
_ROLE_BY_TAG = dict.fromkeys(
    "aside dialog footer menu nav template".split(), FURNITURE
) | {
    "form": SUSPECT,
    "header": BANNER,
    "main": MAIN,
    "article": ARTICLE,
}
_BLOCK_TAGS = _PROSE_TAGS | _CONTAINER_TAGS | _ROLE_BY_TAG.keys()
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# ARIA roles of the boilerplate around an article.
_BOILERPLATE_ROLES = set(
    "alert alertdialog complementary contentinfo dialog menu menubar navigation search".split()
)
# Keywords in class names and ids: reader comments, other boilerplate, and ambiguous ones also used within articles.
_COMMENT_WORDS = {"comment", "commentlist", "comments", "replies"}
_BOILERPLATE_WORDS = set("""
    ad ads advert adverts advertisement advertising breadcrumb breadcrumbs consent cookie cookies footer gdpr nav navbar
    navigation newsletter pager pagination popup promo sidebar signup sponsor sponsored subscribe toolbar topbar
    """.split())
_AMBIGUOUS_WORDS = set(
    "alert banner copyright dialog foot menu modal notice related reply share sharing social widget".split()
)
_BANNER_WORDS = {"header", "masthead"}
# A name such as "has-sidebar" or "tag-cookies" describes the page rather than the element it is set on.
_STATE_WORDS = set(
    "category closed disabled enabled has no open tag with without".split()
)


def parse_page(html: str) -> tuple[Pattern, list[str]]:
    """Return the page's pattern and its non-empty text blocks in order, unescaped and whitespace-normalised."""
    parser = _PageParser()
    tokens = _TOKEN.split(html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
    parser.add_text(tokens[0])
    for slash, tag, attributes, text in zip(
        tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
    ):
        if slash:
            parser.end_tag(tag.lower())
        elif tag:
            parser.start_tag(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    return parser.finish(), parser.blocks


def is_prose(node: Pattern) -> bool:
    """Return whether the node is prose: a text node, or a paragraph, heading or list without a role or class."""
    tag, role, names = node.label
    return node.label == TEXT or (tag in _PROSE_TAGS and not role and not names)


class _PageParser:
    def __init__(self):
        self.blocks = []
        self.open = [Pattern(GROUP)]
        self.open_tags = Counter()
        self.pieces = []
        self.link_chars = 0
        self.in_link = False
        self.in_code = False
        # Tag of the inline element whose text is being skipped, with one entry per nesting level.
        self.muted = []

    def add_text(self, text: str) -> None:
        if not self.muted:
            self.pieces.append(text)
            self.link_chars += self.in_link and len(text)

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self.open[-1].label[0] in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._close()
            self.open.append(Pattern(_label_element(tag, attributes, self._is_code())))
            self.open_tags[tag] += 1
        elif tag in _BREAK_TAGS:
            self._end_block()
        elif tag == "a":
            self.in_link = "href" in attributes.lower()
        elif self.muted:
            self.muted += [tag] * (tag == self.muted[0])
        elif tag not in _VOID_TAGS and not attributes.endswith("/"):
            role = _label_element(tag, attributes, self._is_code())[1]
            self.muted += [tag] * (tag in _CONTROL_TAGS or role in (FURNITURE, SUSPECT))
            self.in_code |= tag == "code"

    def end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            self._end_block()
            self.muted.clear()
            target_depth = self.open_tags[tag] - 1
            while self.open_tags[tag] > max(target_depth, 0):
                self._close()
        elif tag == "a":
            self.in_link = False
        elif self.muted and tag == self.muted[0]:
            self.muted.pop()
        elif tag == "code":
            self.in_code = False

    def finish(self) -> Pattern:
        self._end_block()
        while len(self.open) > 1:
            self._close()
        return _collapse_children(self.open[0])

    def _is_code(self) -> bool:
        return self.in_code or self.open_tags["pre"] > 0

    def _close(self) -> None:
        element = self.open.pop()
        tag, _, names = element.label
        self.open_tags[tag] -= 1
        if (
            tag in ("ul", "ol")
            and len(element.children) > 1
            and element.chars == element.link_chars
        ):
            element.label = tag, FURNITURE, names
        self.open[-1].adopt(_collapse_children(element))

    def _end_block(self) -> None:
        if self.pieces and (text := " ".join(unescape("".join(self.pieces)).split())):
            text_node = Pattern(
                TEXT,
                chars=len(text),
                link_chars=min(self.link_chars, len(text)),
                wordings=1,
                sightings=1,
            )
            text_node.checksums, text_node.blocks = [
                xxhash.xxh32_intdigest(text.encode())
            ], [len(self.blocks)]
            self.open[-1].adopt(text_node)
            self.blocks.append(text)
        self.pieces, self.link_chars = [], 0


def _collapse_children(element: Pattern) -> Pattern:
    """Merge consecutive prose children into unordered groups, then collapse repeats.

    Paragraphs, headings and lists can appear in any order, so alignment should ignore their order.
    """
    if len(element.children) != 1 or element.children[0].label != TEXT:
        runs = groupby(element.children, is_prose)
        element.children = fold_repeats(
            [
                n
                for prose, run in runs
                for n in ([make_unordered_group(list(run))] if prose else run)
            ]
        )
    return element


def _label_element(tag: str, attributes: str, is_code: bool) -> tuple[str, str, str]:
    """Return the element's ``(tag, role, names)`` label.

    Roles are not inferred inside code, where class names describe program syntax rather than page structure.
    """
    role = _ROLE_BY_TAG.get(tag, "")
    if not attributes:
        return tag, role, ""
    values = {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(attributes))
    }
    classes = values.get("class", "").split()
    aria_role = values.get("role", "")
    if (
        "hidden" in values
        or aria_role in _BOILERPLATE_ROLES
        or _INVISIBLE.search(values.get("style", ""))
    ):
        role = FURNITURE
    elif aria_role in (MAIN, ARTICLE, BANNER):
        role = aria_role
    if role not in (FURNITURE, MAIN) and not is_code:
        inferred_role = _infer_role(tag, classes, values.get("id", ""))
        role = (
            (role or inferred_role)
            if inferred_role == DOUBTFUL
            else (inferred_role or role)
        )
    # Numeric suffixes and the ids of prose elements are usually page-specific rather than part of the template.
    stable_names = (
        classes
        if tag in _PROSE_TAGS
        else [*classes, *values.get("id", "").split(), *aria_role.split()]
    )
    return (
        tag,
        role,
        " ".join(sorted({re.sub(r"[-_][0-9]+$", "", name) for name in stable_names})),
    )


def _infer_role(tag: str, classes: list[str], element_id: str) -> str:
    """Infer an element's role from its class names and id, or return an empty string if none applies."""
    words = {word for name in classes for word in _tokenize_name(name)}
    id_words = _tokenize_name(element_id)
    # The id of a heading or a section is usually its title, which may contain any word.
    is_title = tag in HEADINGS or (
        tag == "section" and len(id_words) > (2 if id_words & _COMMENT_WORDS else 1)
    )
    words |= set() if is_title else id_words
    if words & _COMMENT_WORDS:
        return COMMENTS
    if words & _BOILERPLATE_WORDS:
        return SUSPECT
    if words & _AMBIGUOUS_WORDS or id_words & (
        _COMMENT_WORDS | _BOILERPLATE_WORDS | _AMBIGUOUS_WORDS
    ):
        return DOUBTFUL
    return BANNER if words & _BANNER_WORDS and tag not in _PROSE_TAGS else ""


def _tokenize_name(name: str) -> set[str]:
    words = (
        set()
        if _GENERATED_NAME.search(name)
        else set(map(str.lower, _NAME_WORD.findall(name)))
    )
    return set() if words & _STATE_WORDS else words
