"""Extract the main text of web pages by wrapper induction over the pages of each host.

Each host's pages are split into shards of bounded size, so that very large hosts do not cause data skew.
A wrapper is inferred from all pages of a shard, and each slot is classified by its values across those pages:
constant text is template, links are navigation, and the element whose slots hold the most varying prose is
the article. Tags and class names such as "sidebar" or "comments" are trusted as boilerplate markers.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    xxhash64,
)

from carrel.llm.kernels.batches import iter_row_chunks
from carrel.llm.kernels.wrappers import (
    HEADING_TAGS,
    TEXT_NODE_KEY,
    Term,
    infer_wrapper,
    read_page,
)
from carrel.operators.joins import ROW_BYTES, lookup
from carrel.scratch import write_scratch_with_metrics

# Target number of pages per inferred wrapper, and the size in bytes at which a shard is split early.
SHARD_PAGES, SHARD_BYTES = 128, 8 << 20

# A slot is treated as template text if its value is constant and it appears in at least this many distinct articles.
_MIN_TEMPLATE_ARTICLES = 3

# Tags, and tokens in class names, ids and roles, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog fieldset footer form header label menu nav select".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies discussion disqus foot footer hidden masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share side sidebar social sponsor sponsored "
    "subscribe toolbar widget".split()
)

# Paragraph-level elements, which are part of an article rather than candidate containers for one.
_PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)

_Page = tuple[int | None, str | None, Term]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` of the full ``html``, and its ``n_chars`` for every row.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are
    joined with newlines in document order. Null or empty html, or a page without an article, yields an empty
    string. Pages whose url is null or has no host are grouped as one host, and a host's only page is extracted
    from its own markup alone. Duplicate rows and null ids are allowed. Other columns are ignored, and an empty
    input yields an empty result. The result does not depend on the partitioning.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, shard in _iter_shards(batches):
            page_ids, urls, trees = map(list, zip(*shard))
            infer_wrapper(trees)
            columns = (
                pa.array(page_ids, pa.int64()),
                pa.array(urls, pa.string()),
                _SiteProfile(trees).main_texts(),
            )
            yield pa.record_batch(list(columns), ["page_id", "url", "text"])

    extracted = _partition_by_host(pages).mapInArrow(
        extract_partition, "page_id bigint, url string, text string"
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def infer_host_wrappers(pages: DataFrame) -> DataFrame:
    """Return ``host``, ``n_pages`` and ``wrapper`` for each wrapper used by ``extract_main_text``, for inspection."""

    def describe_wrappers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for host, shard in _iter_shards(batches):
            wrapper = infer_wrapper([tree for _, _, tree in shard])
            yield pa.record_batch(
                {"host": [host], "n_pages": [len(shard)], "wrapper": [str(wrapper)]}
            )

    return _partition_by_host(pages).mapInArrow(
        describe_wrappers, "host string, n_pages bigint, wrapper string"
    )


def _partition_by_host(pages: DataFrame) -> DataFrame:
    host = coalesce(
        lower(
            regexp_extract("url", r"^\s*(?:[\w+.-]*:?//)?(?:[^/?#@]*@)?([^/?#:]*)", 1)
        ),
        lit(""),
    )
    pages = pages.select(
        col("page_id").cast("bigint"), "url", host.alias("host"), "html"
    )
    large_hosts, metrics = write_scratch_with_metrics(
        pages.groupBy("host")
        .agg(ceil(F.count("*") / SHARD_PAGES).alias("shards"))
        .filter("shards > 1"),
        size=coalesce(F.sum(ROW_BYTES + octet_length("host")), lit(0)),
    )
    shard = pmod(xxhash64("page_id", "url"), coalesce("shards", lit(1)))
    return (
        lookup(pages, large_hosts, "host", max_bytes=metrics["size"])
        .withColumn("shard", shard)
        .repartition("host", "shard")
        .sortWithinPartitions("host", "shard", "page_id", "url", "html")
    )


def _iter_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, list[_Page]]]:
    """Yield the host and parsed pages of each shard in a sorted partition."""
    rows = (
        row
        for chunk, html_docs in iter_row_chunks(batches, "html")
        for row in zip(
            *(chunk[name].to_pylist() for name in ("host", "shard", "page_id", "url")),
            html_docs,
        )
    )
    for (host, _), group in groupby(rows, key=lambda row: row[:2]):
        shard, shard_bytes = [], 0
        for _, _, page_id, url, html in group:
            if shard_bytes > SHARD_BYTES:
                yield host, shard
                shard, shard_bytes = [], 0
            shard.append(
                (page_id, url, read_page(html.decode("utf-8-sig", errors="replace")))
            )
            shard_bytes += len(html) + ROW_BYTES
        yield host, shard


class _SiteProfile:
    """Content statistics for each term of a wrapper, across the pages it was inferred from."""

    def __init__(self, pages: list[Term]):
        self.pages = pages
        self.uses: Counter[Term] = Counter()
        self.fillings: dict[Term, list[Term]] = defaultdict(list)
        self.headlines: set[Term] = set()
        self.named_boilerplate: dict[str, bool] = {}
        for page in pages:
            self._count(page)
        self.links = {
            slot
            for slot, nodes in self.fillings.items()
            if 2 * sum(node.linked_chars for node in nodes)
            > sum(len(node.text) for node in nodes)
        } - self.headlines
        self.prose: Counter[Term] = Counter()
        seen: set[tuple[Term, str]] = set()
        for page in pages:
            self._weigh(page, seen)

    def main_texts(self) -> list[str]:
        """Return the article text of each page, excluding template slots that are constant across articles."""
        articles = [list(self._article(page)) for page in self.pages]
        distinct_articles = {
            tuple(node.text for node in article): article for article in articles
        }.values()
        slot_counts = Counter(
            slot
            for article in distinct_articles
            for slot in {node.in_wrapper() for node in article}
        )
        template_slots = {
            slot
            for slot, count in slot_counts.items()
            if count >= _MIN_TEMPLATE_ARTICLES
            and len({node.text for node in self.fillings[slot]}) == 1
        } - self.headlines
        return [
            "\n".join(
                node.text for node in article if node.in_wrapper() not in template_slots
            )
            for article in articles
        ]

    def _count(self, element: Term) -> None:
        self.uses[element.in_wrapper()] += 1
        for child in element.children:
            if child.key == TEXT_NODE_KEY:
                self.fillings[child.in_wrapper()].append(child)
                if _get_tag(element) == "h1":
                    self.headlines.add(child.in_wrapper())
            else:
                self._count(child)

    def _weigh(self, element: Term, seen: set[tuple[Term, str]]) -> float:
        """Score an element by its unseen prose, weighting paragraphs and sections fully and other containers by half."""
        score = 0.0
        for child in element.children:
            if child.key != TEXT_NODE_KEY:
                child_score = self._weigh(child, seen)
                if not self._is_boilerplate(child) and not self._is_record(child):
                    score += (
                        child_score
                        if _get_tag(child) in _PARAGRAPH_TAGS or self._is_section(child)
                        else child_score / 2
                    )
            elif (
                slot_value := (child.in_wrapper(), child.text)
            ) not in seen and slot_value[0] not in self.links:
                seen.add(slot_value)
                score += len(child.text) - child.linked_chars
        self.prose[element.in_wrapper()] += score
        return score

    def _article(self, page: Term) -> Iterator[Term]:
        """Return the text nodes of the container with the best average prose score, or of its enclosing <article>."""
        path = max(self._containers([page], 1.0), key=lambda candidate: candidate[0])[1]
        article_depths = [
            depth
            for depth, element in enumerate(path)
            if _get_tag(element) == "article"
        ]
        if article_depths:
            return self._texts(path[article_depths[-1]], path)
        siblings = path[-2].children if len(path) > 1 else path
        preceding_siblings = siblings[: siblings.index(path[-1])]
        headline = [
            element for element in preceding_siblings if _get_tag(element) == "h1"
        ][-1:]
        return (
            node
            for element in [*headline, path[-1]]
            for node in self._texts(element, path)
        )

    def _containers(
        self, path: list[Term], boost: float
    ) -> Iterator[tuple[float, list[Term]]]:
        """Yield each container's score and path. Boilerplate is skipped unless it contains a <main> or <h1>."""
        term = path[-1].in_wrapper()
        yield boost * self.prose[term] / self.uses[term], path
        for child in path[-1].children:
            tag = _get_tag(child)
            if (
                tag != TEXT_NODE_KEY
                and tag not in _PARAGRAPH_TAGS
                and (not self._is_boilerplate(child) or _contains_main_content(child))
            ):
                yield from self._containers(
                    [*path, child], boost * (4 if tag in ("article", "main") else 1)
                )

    def _texts(self, element: Term, kept: list[Term]) -> Iterator[Term]:
        for child in element.children:
            if child.key == TEXT_NODE_KEY:
                if child.in_wrapper() not in self.links:
                    yield child
            elif child in kept or not self._is_boilerplate(child):
                yield from self._texts(child, kept)
            elif _get_tag(child) == "header" and _get_tag(element) == "article":
                for heading in child.children:
                    yield from (
                        self._texts(heading, kept)
                        if _get_tag(heading) in HEADING_TAGS
                        else ()
                    )

    def _is_boilerplate(self, element: Term) -> bool:
        if element.key not in self.named_boilerplate:
            tag, _, names = element.key.partition(" ")
            tokens = {
                token.lower() for token in re.findall("[A-Z]?[a-z]+|[A-Z]+", names)
            }
            self.named_boilerplate[element.key] = tag in _BOILERPLATE_TAGS or bool(
                tokens & _BOILERPLATE_NAMES
            )
        return self.named_boilerplate[element.key]

    @staticmethod
    def _is_section(element: Term) -> bool:
        """Return whether the element is a <section> or one of several repeated containers that form one text."""
        return element.in_wrapper().repeated or _get_tag(element) == "section"

    @staticmethod
    def _is_record(element: Term) -> bool:
        """Return whether the element is a repeated record with multiple fields, such as a comment or teaser."""
        term = element.in_wrapper()
        return (
            term.repeated
            and len(term.body) > 1
            and _get_tag(element) in ("div", "article")
        )


def _get_tag(element: Term) -> str:
    return element.key.partition(" ")[0]


def _contains_main_content(element: Term) -> bool:
    """Return whether an element that looks like boilerplate, such as a form, actually wraps the main content."""
    child_tags = {_get_tag(child) for child in element.children}
    return _get_tag(element) != "header" and (
        bool({"main", "h1"} & child_tags)
        or any(map(_contains_main_content, element.children))
    )
