"""Extract the main text of web pages by inferring each host's template (Arasu and Garcia-Molina).

A token is an element or a text block, together with its DOM path. Its occurrence vector holds its
count on each page of its host. Tokens generated by the same part of a template have the same
vector, so they form an equivalence class:

1. Spark aggregates a fingerprint of each token's vector over all pages of its host, and keeps the
   frequent tokens. Regardless of host size, their number is about the token count of one page.
2. The frequent tokens are grouped by vector. A class is valid if it nests in a single slot of the
   enclosing classes. Text in a valid class is static template text.
3. The slot with most of the remaining prose is the article. The text in that slot is extracted from
   each page, excluding template text and elements marked as boilerplate by tag or exact name.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, nvl, regexp_extract, xxhash64

from wickline.llm.markup import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    BoilerplateLevel,
    PageNode,
    parse_html,
)
from wickline.llm.rows import unwrap_row, wrap_row
from wickline.llm.tasks import Rows, map_groups, map_rows, make_row_udf, sanitize_utf8
from wickline.operators.lookup import lookup_join

_HOST_PATTERN = r"^\s*(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_ROOT_TOKEN = 0
_ARTICLE_TAGS = ("main", "article")
_MIN_PAGES_FOR_TEMPLATE_TEXT = 4
# Minimum share of a slot's prose that a nested slot needs to be selected as the article. "Marked"
# slots have an article tag or a headline; "unmarked" slots have neither.
_MARKED_SHARE, _UNMARKED_SHARE = 0.3, 0.65


class TokenStats(NamedTuple):
    """Statistics for one token across a host's pages. `prose` and `position` are sums."""

    token: int
    parent: int
    tag: str
    vector: int
    n_pages: int
    n_occurrences: int
    prose: int
    n_headlines: int
    position: int


def extract_main_text(pages: DataFrame, min_support: float = 0.3) -> DataFrame:
    """Add a `text` column with each page's article blocks in document order, one per line.

    `pages` must have `page_id`, `url` and `html`. Character references are decoded, and whitespace
    within a block is collapsed. A token is frequent if it occurs on at least two pages and at least
    the `min_support` fraction of its host's pages. If a page lacks its host's article slot (e.g. it
    is the host's only page or has no URL), a template is inferred from that page alone. Paragraphs
    shared by only some pages are kept, as are link lists that vary between pages. Ties between
    slots with equal prose go to the earlier slot.

    Null or empty HTML yields an empty string. Long and truncated pages are parsed in full, and
    invalid UTF-8 bytes become replacement characters. All rows are preserved, including duplicates,
    empty input yields empty output, and an existing `text` column is overwritten.
    """
    host = lower(regexp_extract(nvl(sanitize_utf8("url"), lit("")), _HOST_PATTERN, 1))
    rows = wrap_row(
        pages, "page_id", host.alias("host"), sanitize_utf8("html").alias("html")
    )
    templates = learn_host_templates(rows.where("host != ''").drop("row"), min_support)

    def extract(
        html: str | None, article: int | None, wording: list[list[int]] | None
    ) -> str:
        return Template(article, wording or []).main_text(parse_html(html))

    text = make_row_udf(lambda: extract, "string")("html", "article", "wording")
    weight = "1 + size(flatten(wording)) div 8"
    joined = lookup_join(
        rows, templates, ["host"], "left", spread_by=["page_id"], row_weight=weight
    )
    return unwrap_row(joined, text=text)


def learn_host_templates(pages: DataFrame, min_support: float) -> DataFrame:
    """Infer `article` and `wording` for each `host` with at least two pages, using all of them."""

    def infer_template(key: tuple, rows: Rows) -> Iterator[tuple]:
        template = Template.of([TokenStats(*row) for row in rows])
        yield *key, template.article, template.wording

    schema = "host string, article long, wording array<array<long>>"
    return map_groups(
        find_frequent_tokens(pages, min_support), ["host"], infer_template, schema
    )


def find_frequent_tokens(pages: DataFrame, min_support: float) -> DataFrame:
    """Return `host` and the `TokenStats` fields for tokens that meet `min_support` on that host."""

    def tokenize_pages(rows: Rows) -> Iterator[tuple]:
        for host, page, html in rows:
            yield host, page, extract_page_tokens(parse_html(html))

    fields = ", ".join(
        f"{name}: {'string' if name == 'tag' else 'long'}"
        for name in TokenStats._fields
    )
    sums = (F.sum(name).alias(name) for name in TokenStats._fields[4:])
    tokens = (
        map_rows(
            pages.select("host", xxhash64("page_id", "html"), "html"),
            tokenize_pages,
            f"host string, page long, tokens array<struct<{fields}>>",
        )
        .selectExpr("host", "page", "inline(tokens)")
        .groupBy("host", "token", "parent", "tag")
        .agg(F.sum(F.hash("page", "n_occurrences")).alias("vector"), *sums)
        .where("n_pages > 1")
    )
    page_counts = pages.groupBy("host").agg(count("*").alias("n_host_pages"))
    frequent = lookup_join(
        tokens, page_counts, ["host"], "inner", spread_by=["token"]
    ).where(col("n_pages") >= min_support * col("n_host_pages"))
    return frequent.select("host", *TokenStats._fields)


def extract_page_tokens(nodes: Sequence[PageNode]) -> list[TokenStats]:
    """Return one page's token statistics, skipping `NAMED` boilerplate text (never extracted)."""
    nodes_by_token = defaultdict(list)
    for node in nodes:
        if node.tag or node.marking != BoilerplateLevel.NAMED:
            nodes_by_token[node.token].append(node)
    return [
        TokenStats(
            token,
            occurrences[0].parent.token if occurrences[0].parent else -1,
            occurrences[0].tag,
            vector=len(occurrences),
            n_pages=1,
            n_occurrences=len(occurrences),
            prose=sum(node.prose for node in occurrences),
            n_headlines=int(any(node.has_headline for node in occurrences)),
            position=position,
        )
        for position, (token, occurrences) in enumerate(nodes_by_token.items())
    ]


@dataclass(frozen=True)
class Template:
    """A page template: the article slot's token and the valid classes that contain static text.

    Each class in `wording` lists its tokens in the order in which they must appear on a page.
    """

    article: int | None
    wording: list[list[int]]

    @classmethod
    def of(cls, tokens: Sequence[TokenStats]) -> Template:
        """Infer a template from a host's frequent tokens, or from all tokens of a single page."""
        by_id = {token.token: token for token in tokens}
        classes = [
            group
            for group in find_equivalence_classes(by_id)
            if _is_template_text(group, by_id)
        ]
        prose = Counter({token.token: token.prose for token in tokens})
        for text in (token for group in classes for token in group if not token.tag):
            prose.subtract(
                dict.fromkeys((a.token for a in _ancestors(text, by_id)), text.prose)
            )
        wording = [[token.token for token in group] for group in classes]
        return cls(_find_article_slot(by_id, prose), sorted(wording))

    def main_text(self, nodes: Sequence[PageNode]) -> str:
        """Extract the text in a page's article slot.

        Boilerplate hints and link density are used only as a fallback: when the slot is the whole
        page, or when the page does not match its host's template and has no article element.
        """
        tokens = [node.token for node in nodes]
        matches_template = self.article in tokens
        article = (
            self if matches_template else Template.of(extract_page_tokens(nodes))
        ).article
        has_article_tag = nodes[tokens.index(article)].tag in _ARTICLE_TAGS
        is_trusted = article != _ROOT_TOKEN and (matches_template or has_article_tag)
        drop_level = BoilerplateLevel.NAMED if is_trusted else BoilerplateLevel.HINTED
        static_tokens = {
            token
            for group in self.wording
            if _is_ordered(group, tokens)
            for token in group
        }
        article_nodes, blocks = set(), []
        for node in nodes:
            if node.token == article or node.parent in article_nodes:
                article_nodes.add(node)
                if (
                    node.text
                    and node.marking < drop_level
                    and node.token not in static_tokens
                ):
                    blocks.append(node)
        link_lists = set() if is_trusted else _find_link_lists(blocks)
        return "\n".join(
            block.text for block in blocks if block.parent.token not in link_lists
        )


def _ancestors(token: TokenStats, by_id: dict[int, TokenStats]) -> Iterator[TokenStats]:
    while token := by_id.get(token.parent):
        yield token


def find_equivalence_classes(
    by_id: dict[int, TokenStats],
) -> Iterable[list[TokenStats]]:
    """Group tokens into equivalence classes, each in page order and confined to a single slot.

    A token is grouped with its outermost ancestor that has the same vector. This separates tokens
    in different slots whose vectors match by coincidence, so the classes form a tree.
    """
    children = defaultdict(list)
    for token in by_id.values():
        children[token.parent].append(token)
    classes = defaultdict(list)
    stack = [(token, {}) for token in children[-1]]
    while stack:
        token, slot_by_vector = stack.pop()
        if token.vector not in slot_by_vector:
            slot_by_vector = {**slot_by_vector, token.vector: token.parent}
        classes[token.vector, slot_by_vector[token.vector]].append(token)
        stack.extend((child, slot_by_vector) for child in children[token.token])
    return (
        sorted(group, key=attrgetter("position", "token")) for group in classes.values()
    )


def _is_template_text(
    members: Sequence[TokenStats], by_id: dict[int, TokenStats]
) -> bool:
    """Check whether a class holds static template text rather than a widely duplicated article.

    Template text is enclosed by markup of the same class, contains no article headline, and amounts
    to less than half of an average page's prose.
    """
    texts = [token for token in members if not token.tag]
    root = by_id[_ROOT_TOKEN]
    if not texts or texts[0].n_pages < _MIN_PAGES_FOR_TEMPLATE_TEXT:
        return False
    is_enclosed = all(
        any(ancestor.vector == text.vector for ancestor in _ancestors(text, by_id))
        for text in texts
    )
    has_headline = any(
        by_id[text.parent].tag == "h1" and _is_in_article(text, by_id) for text in texts
    )
    prose_per_page = sum(text.prose for text in texts) / texts[0].n_pages
    return (
        is_enclosed
        and not has_headline
        and 2 * prose_per_page < root.prose / root.n_pages
    )


def _is_in_article(token: TokenStats, by_id: dict[int, TokenStats]) -> bool:
    return any(ancestor.tag in _ARTICLE_TAGS for ancestor in _ancestors(token, by_id))


def _find_article_slot(by_id: dict[int, TokenStats], prose: Counter[int]) -> int:
    """Descend from the root to the slot with the headline and most of the non-template prose."""
    slots = [
        t
        for t in by_id.values()
        if t.tag in CONTAINER_TAGS and t.n_occurrences == t.n_pages
    ]
    slots.sort(key=lambda slot: (-prose[slot.token], slot.position, slot.token))
    current = by_id[_ROOT_TOKEN]
    for tag in _ARTICLE_TAGS:
        for slot in (slot for slot in slots if slot.tag == tag and slot.prose):
            if (
                slot.n_headlines
                or prose[slot.token] >= _MARKED_SHARE * prose[current.token]
            ):
                current = slot
                break
    children = defaultdict(list)
    for slot in slots:
        children[slot.parent].append(slot)

    def contains_article(child: TokenStats) -> bool:
        share = prose[child.token] / max(prose[current.token], 1)
        if 2 * child.n_headlines > child.n_pages:
            return share >= _MARKED_SHARE
        loses_headline = (
            2 * current.n_headlines > current.n_pages and current.token != _ROOT_TOKEN
        )
        return share >= _UNMARKED_SHARE and not loses_headline

    while current.tag != "article" and any(
        map(contains_article, children[current.token])
    ):
        current = next(filter(contains_article, children[current.token]))
    return current.token


def _is_ordered(members: Sequence[int], tokens: Iterable[int]) -> bool:
    """Check whether a class's tokens appear on a page in order, as zero or more full repeats."""
    observed = list(filter(set(members).__contains__, tokens))
    return observed == list(members) * (len(observed) // len(members))


def _find_link_lists(blocks: Sequence[PageNode]) -> set[int]:
    """Return the tokens of elements with high link density, excluding paragraphs and headings."""
    text_lengths, prose_lengths = Counter(), Counter()
    for block in blocks:
        if block.parent.tag != "p" and block.parent.tag not in HEADING_TAGS:
            text_lengths[block.parent.token] += len(block.text)
            prose_lengths[block.parent.token] += block.prose
    return {
        token
        for token, length in text_lengths.items()
        if 3 * prose_lengths[token] < length
    }
