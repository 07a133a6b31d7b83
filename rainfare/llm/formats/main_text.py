"""Extract the main text of a web page by scoring its element tree.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors with a weight that
decays with distance. A container's score is discounted by its link density. The highest-scoring container is selected
together with any siblings that appear to continue the article.

Boilerplate is excluded from scoring. It is detected by tag, class, id or role, falling back to heading or structure.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from rainfare.llm.core.words import map_texts

# Unterminated markup extends to the end of the page, as in a browser, so that no input fails or takes quadratic time.
_MARKUP = re.compile(
    r"""<!-(?=-).*?(?:-->|\Z)
    | <(?P<raw>script|style|textarea|title)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_HUGE_REFERENCE = re.compile("&#[0-9]{100,}")
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")

# HTML tags grouped by category.
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PARAGRAPH_TAGS = _HEADING_TAGS | {"p", "pre"}
_PROSE_TAGS = _PARAGRAPH_TAGS | {"blockquote", "dl", "figure", "ol", "table", "ul"}
_BLOCK_TAGS = _PARAGRAPH_TAGS | set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr li main menu nav ol section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = {"html", "head", "body"}
_NON_CONTENT_TAGS = set(
    "aside audio button canvas dialog footer iframe menu nav noscript object select svg template video".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_TAGS["tr"] = {"tr", "td", "th"}

# Keywords in an element's class, id or role that indicate boilerplate or main content.
_BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog discussion footer gdpr header masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar "
    "signup social sponsor sponsored subscribe widget".split()
)
_CONTENT_WORDS = set("article body content entry main post story text".split())
# Names such as "has-sidebar" or "tag-advertising" describe the page or its topic rather than the element.
_DESCRIPTIVE_NAME = re.compile(
    r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*", re.IGNORECASE
)
# Headings of comment, ad and related-article sections, in English, German, Spanish and French.
_BOILERPLATE_HEADING = re.compile(
    r"""[\W\d]*+(?:(?:readers?'?\ |user\ )?comments | replies | leave\ a\ (?:comment|reply) | advertisement | sponsored
    | related\ (?:articles|posts|stories) | most\ (?:popular|read)
    | (?:leser)?kommentare | anzeige | comentarios | publicidad | commentaires | publicité)[\W\d]*+""",
    re.IGNORECASE | re.VERBOSE,
)
_HINT_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_FULL_PARAGRAPH_CHARS = 25
_ARTICLE_POINTS, _CONTENT_WORD_POINTS = 25, 5
_SIBLING_SHARE, _SIBLING_POINTS = 0.2, 10
_MENU_LINK_DENSITY = 0.8
_PROSE_LINK_DENSITY = 0.25
_BYLINE_CHARS = 60


@dataclass(slots=True, eq=False)
class _Node:
    """An HTML element, or a text node, which has ``text`` and an empty tag."""

    tag: str
    parent: "_Node | None"
    hints: frozenset[str] = frozenset()
    text: str = ""
    children: list["_Node"] = field(default_factory=list)
    hidden: bool = False
    suspect: bool = False
    holds_title: bool = False
    chars: int = 0
    link_chars: int = 0
    points: float = 0

    @property
    def link_density(self) -> float:
        return min(1, self.link_chars / max(self.chars, 1))

    @property
    def score(self) -> float:
        if not self.points:
            return 0
        bonus = _ARTICLE_POINTS * (self.tag == "article")
        bonus += _CONTENT_WORD_POINTS * (
            self.tag == "main" or not self.hints.isdisjoint(_CONTENT_WORDS)
        )
        return (self.points + bonus) * (1 - self.link_density)

    @property
    def is_clutter(self) -> bool:
        """Whether the node is flagged as boilerplate (e.g. a form or by class name) and does not wrap the article."""
        return self.suspect and not self.holds_title

    @property
    def is_header(self) -> bool:
        return self.tag == "header" or not self.hints.isdisjoint(
            ("banner", "header", "masthead")
        )

    @property
    def is_menu(self) -> bool:
        return (
            self.tag in ("div", "ol", "section", "ul")
            and self.link_density > _MENU_LINK_DENSITY
        )

    @property
    def is_post(self) -> bool:
        """Whether the container starts with a byline: a short line with a link that is not a heading or sentence."""
        if (
            self.tag not in ("article", "div", "li")
            or self.holds_title
            or len(self.children) < 2
        ):
            return False
        line = self.children[0]
        line = (
            line.children[0]
            if line.children and line.tag not in _HEADING_TAGS
            else line
        )
        return (
            bool(line.link_chars)
            and 0 < len(line.text) <= _BYLINE_CHARS
            and not line.text.endswith(".")
        )

    @property
    def is_announced_as_clutter(self) -> bool:
        heading = self.children[0] if self.children else self
        lines = heading.children if heading.tag in _HEADING_TAGS else ()
        return any(_BOILERPLATE_HEADING.fullmatch(line.text) for line in lines)

    def thread(self) -> list["_Node"]:
        """Return the children that are posts, or an empty list if there are fewer than two."""
        posts = [child for child in self.children if child.is_post]
        return posts if len(posts) > 1 else []

    def ancestors(self) -> Iterator["_Node"]:
        node = self
        while node := node.parent:
            yield node

    def walk(self, skip_menus: bool = False) -> Iterator["_Node"]:
        """Yield this node and its descendants in document order, skipping boilerplate subtrees."""
        stack = [self]
        while stack:
            node = stack.pop()
            if not (node.is_clutter or skip_menus and node.is_menu):
                yield node
                stack += reversed(node.children)


class _TreeBuilder:
    """Parses HTML into a tree of visible block elements, implicitly closing open elements as a browser would."""

    def __init__(self) -> None:
        self._root = self._block = _Node("body", None)
        self._open: list[_Node] = []
        self._open_tags: Counter[str] = Counter()
        self._hidden_depth, self._link_chars = 0, 0
        self._pieces: list[str] = []

    def read(self, html: str) -> _Node:
        position = 0
        for match in _MARKUP.finditer(html):
            self._add_text(html[position : match.start()])
            position, (_, is_end_tag, tag, attributes) = match.end(), match.groups()
            if tag and not is_end_tag:
                self._start(tag.lower(), attributes)
            if tag and (is_end_tag or attributes[-2:] in ("/", " /", '"/')):
                self._end(tag.lower())
        self._add_text(html[position:])
        self._end_text()
        return self._root

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag == "br":
            if not self._hidden_depth:
                self._end_text()
            while tag != "br" and (
                self._block.tag == "p"
                or self._block.tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ())
            ):
                self._end(self._block.tag)
        if tag in _VOID_TAGS or tag in _IMPLIED_TAGS:
            return
        is_page_header = tag == "header" and not self._open_tags["article"]
        node = _Node(
            tag,
            self._block,
            hidden=is_page_header or tag in _NON_CONTENT_TAGS,
            suspect=tag in ("form", "header"),
        )
        if attributes:
            self._read_attributes(node, attributes)
        self._open.append(node)
        self._open_tags[tag] += 1
        self._hidden_depth += node.hidden
        if tag in _BLOCK_TAGS:
            self._block.children.append(node)
            self._block = node
        if tag in ("h1", "main") and not self._hidden_depth:
            self._mark_wrappers(node)

    @staticmethod
    def _read_attributes(node: _Node, attributes: str) -> None:
        values = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attributes)
        }
        if names := " ".join(filter(None, map(values.get, ("class", "id", "role")))):
            node.hints = frozenset(
                map(str.lower, _HINT_WORD.findall(_DESCRIPTIVE_NAME.sub("", names)))
            )
            node.suspect |= not node.hints.isdisjoint(_BOILERPLATE_WORDS)
        node.hidden |= "hidden" in values or values.get("aria-hidden") == "true"
        node.hidden |= (
            bool(_HIDDEN_STYLE.search(values.get("style", "")))
            or node.suspect
            and node.tag not in _BLOCK_TAGS
        )

    def _mark_wrappers(self, node: _Node | None) -> None:
        """Set ``holds_title`` up the tree, stopping at a header outside an article, whose heading is the site name."""
        while (
            node
            and not node.holds_title
            and (self._open_tags["article"] or not node.is_header)
        ):
            node.holds_title, node = True, node.parent

    def _end(self, tag: str) -> None:
        if tag in _HEADING_TAGS and self._block.tag in _HEADING_TAGS:
            tag = self._block.tag
        while self._open_tags[tag]:
            node = self._open.pop()
            if node is self._block:
                if not self._hidden_depth:
                    self._end_text()
                self._block = node.parent
            self._open_tags[node.tag] -= 1
            self._hidden_depth -= node.hidden
            if node.tag == tag:
                break

    def _add_text(self, text: str) -> None:
        if text and not self._hidden_depth:
            self._pieces.append(
                unescape(_HUGE_REFERENCE.sub("&#0", text)) if "&" in text else text
            )
            self._link_chars += (
                len(self._pieces[-1].strip()) if self._open_tags["a"] else 0
            )

    def _end_text(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self._block.children.append(
                _Node(
                    "",
                    self._block,
                    text=text,
                    chars=len(text),
                    link_chars=self._link_chars,
                )
            )
        self._pieces, self._link_chars = [], 0


def _mark_structural_boilerplate(root: _Node) -> None:
    """Flag non-title content in article headers, and comment threads and boilerplate sections after the body text.

    Posts that precede any body text are treated as the main content, as on a forum page.
    """
    seen_body_text = False
    for node in root.walk():
        seen_body_text |= (
            node.chars - node.link_chars > _BYLINE_CHARS
            and node.parent.tag not in _HEADING_TAGS
        )
        if node.is_header and node.parent.tag == "article":
            for child in node.children:
                child.suspect = True
        elif seen_body_text and not node.holds_title:
            for child in (
                node.children if node.is_announced_as_clutter else node.thread()
            ):
                child.suspect = True


def _find_best_container(root: _Node) -> _Node:
    nodes = list(root.walk())
    for node in reversed(nodes[1:]):
        node.parent.chars += node.chars
        node.parent.link_chars += node.link_chars
        if node.text:
            points = 1 + sum(map(node.text.count, ",，、،")) + min(node.chars / 100, 3)
            points *= min(1, node.chars / _FULL_PARAGRAPH_CHARS)
            paragraph = node.parent if node.parent.tag in _PARAGRAPH_TAGS else node
            for weight, ancestor in zip(_ANCESTOR_SCORE_WEIGHTS, paragraph.ancestors()):
                ancestor.points += weight * points
    best = max(nodes, key=lambda node: node.score)
    # A section, list or blockquote can score highest while being only part of the article, so use the enclosing one.
    if article := next(
        (node for node in (best, *best.ancestors()) if node.tag == "article"), None
    ):
        return article
    while best.parent and (
        best.parent.chars == best.chars
        or best.tag in ("blockquote", "li", "ol", "section", "ul")
    ):
        best = best.parent
    return best


def _is_article_continuation(sibling: _Node, best: _Node) -> bool:
    """Return whether a sibling of the best container is also part of the article."""
    same_tag_and_hints = (sibling.tag, sibling.hints) == (best.tag, best.hints)
    if best.tag == "article":
        return (
            same_tag_and_hints
            and sibling.points * (1 - sibling.link_density)
            >= _SIBLING_SHARE * best.points
        )
    if sibling.tag in _PARAGRAPH_TAGS:
        is_prose = sibling.chars > 80 or any(
            child.text.endswith(".") for child in sibling.children
        )
        return sibling.link_density < _PROSE_LINK_DENSITY and (
            is_prose or sibling.tag == "h1"
        )
    threshold = (
        0
        if same_tag_and_hints and best.hints
        else max(_SIBLING_POINTS, _SIBLING_SHARE * best.score)
    )
    return sibling.score > threshold


def _expand_to_siblings(best: _Node) -> list[_Node]:
    """Return the best container, the siblings that continue it, and any prose elements between them."""
    siblings = best.parent.children if best.parent else [best]
    selected_indices = {
        i
        for i, node in enumerate(siblings)
        if node is best or _is_article_continuation(node, best)
    }
    index_range = range(min(selected_indices), max(selected_indices) + 1)
    return [
        siblings[i]
        for i in index_range
        if i in selected_indices or siblings[i].tag in _PROSE_TAGS
    ]


def extract_main_text(html: str | None) -> str:
    """Extract the main text of an HTML page, with one block per line."""
    root = _TreeBuilder().read(html or "")
    _mark_structural_boilerplate(root)
    content_nodes = _expand_to_siblings(_find_best_container(root))
    return "\n".join(
        node.text
        for subtree in content_nodes
        for node in subtree.walk(skip_menus=True)
        if node.text
    )


def with_main_text(
    pages_df: DataFrame, html_column: str = "html", text_column: str = "text"
) -> DataFrame:
    """Add each page's main text, excluding menus, headers, footers, sidebars, notices, ads, forms and comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    Null, empty and content-free pages produce an empty string. Malformed markup is parsed best-effort, with no length
    or depth limit. All rows (including duplicates) and columns are preserved; an existing ``text_column`` is replaced.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        pages = html_batch.cast(pa.binary()).fill_null(b"").to_pylist()
        return pa.array(
            [extract_main_text(page.decode(errors="replace")) for page in pages],
            pa.string(),
        )

    return pages_df.withColumn(
        text_column, map_texts(extract_batch, html_column, "string")
    )
