"""Classify a page's text blocks as main content or boilerplate, using host templates and markup hints.

Repetition across a host is the primary signal. Explicit boilerplate markup is also trusted, since a small host has too
few pages to compare. A class or id that only contains a boilerplate keyword requires further evidence.
"""

from collections.abc import Callable, Iterable, Sequence, Set
from itertools import accumulate, compress

from cartwake.llm.html_outline import Element, BoilerplateHint, Outline

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Prose elements. Articles quote each other, so these count as template only if they appear on nearly every page.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th tr".split()
)

# Minimum sentence length. Shorter blocks are treated as labels, such as dates or counters.
_SENTENCE_CHARS = 40
# When selecting content roots, a block's weight is multiplied by this for each enclosing boilerplate element.
_BOILERPLATE_DISCOUNT = 0.2


class PageContent:
    """Per-block masks for a page: `kept` marks main text and `in_template` marks the host's template.

    `recurring` and `sitewide` are the hashes of the host's template subtrees.
    """

    def __init__(
        self,
        outline: Outline,
        recurring: Set[int] = frozenset(),
        sitewide: Set[int] = frozenset(),
    ):
        self._outline = outline
        self._recurring = recurring
        self._sizes = list(map(len, outline.blocks))
        containers = [
            element
            for element in outline.elements
            if element.digest in recurring and element.tag not in PROSE_TAGS
        ]
        sitewide_elements = [
            element for element in outline.elements if element.digest in sitewide
        ]
        self._roots = self._story_roots(self._covered(containers + sitewide_elements))
        candidate_mask = (
            self._covered(self._roots)
            if self._roots
            else [not is_link for is_link in outline.is_link]
        )
        content_mask = _exclude_blocks(candidate_mask, self._covered(self._furniture()))
        self.in_template = self._covered(
            self._template(content_mask, containers, sitewide_elements)
        )
        self.kept = _exclude_blocks(content_mask, self.in_template)

    def identity(self) -> str:
        """Return the near-duplicate key: the main text, excluding labels if it consists mostly of sentences."""
        blocks = list(compress(self._outline.blocks, self.kept))
        sentences = [block for block in blocks if len(block) >= _SENTENCE_CHARS]
        return "\n".join(
            sentences
            if sum(map(len, sentences)) >= 0.8 * sum(map(len, blocks))
            else blocks
        )

    def _depths(self, elements: Iterable[Element]) -> list[int]:
        """Count how many of `elements` contain each block."""
        deltas = [0] * (len(self._sizes) + 1)
        for element in elements:
            deltas[element.first] += 1
            deltas[element.end] -= 1
        return list(accumulate(deltas[:-1]))

    def _covered(self, elements: Iterable[Element]) -> list[bool]:
        return list(map(bool, self._depths(elements)))

    def _tagged(self, tags: Set[str]) -> list[bool]:
        return self._covered(
            element for element in self._outline.elements if element.tag in tags
        )

    def _story_roots(self, repeated_mask: list[bool]) -> list[Element]:
        """Return the article or main elements that contain the main content, highest weight first.

        Articles, main elements and the rest of the page are each weighted by their own text. The result is empty if
        most of the content is outside such elements.
        """
        elements = self._outline.elements
        articles = [element for element in elements if element.tag == "article"]
        main_elements = [element for element in elements if element.is_main]
        if not articles and not main_elements:
            return []
        depths = self._depths(
            element for element in elements if element.hint > BoilerplateHint.MENTIONED
        )
        weights = [
            size * _BOILERPLATE_DISCOUNT**depth
            for size, depth in zip(self._sizes, depths, strict=True)
        ]
        weights = _apply_mask(
            weights, _exclude_blocks([True] * len(weights), self._outline.is_link)
        )
        sum_weights = _build_range_sum(weights)
        count_titles = _build_range_sum(self._tagged({"h1"}))
        non_article_weights = _apply_mask(
            weights,
            _exclude_blocks(
                [not is_repeated for is_repeated in repeated_mask],
                self._covered(articles),
            ),
        )
        in_main = self._covered(main_elements)
        if any(in_main[article.first] for article in articles):
            articles = [article for article in articles if in_main[article.first]]
        articles.sort(
            key=lambda article: sum_weights(article)
            * (3 if count_titles(article) else 1),
            reverse=True,
        )

        non_article_score = (
            sum(compress(non_article_weights, in_main))
            if main_elements
            else sum(compress(non_article_weights, self._tagged({"p"}))) / 3
        )
        if (
            not articles
            or not count_titles(articles[0])
            and non_article_score > sum(compress(weights, self._covered(articles)))
        ):
            return sorted(main_elements, key=sum_weights, reverse=True)
        primary, *rest = articles
        # A short article that starts with a link is a teaser for another page.
        return [
            primary,
            *(
                article
                for article in rest
                if not self._outline.is_link[article.first]
                or 2 * sum_weights(article) > sum_weights(primary)
            ),
        ]

    def _furniture(self) -> list[Element]:
        """Return the boilerplate elements identified by markup hints, excluding any that contain the primary root."""
        candidates = [element for element in self._outline.elements if element.hint]
        if self._roots:
            count_root_blocks = _build_range_sum(self._covered(self._roots))
            candidates = [
                element
                for element in candidates
                if count_root_blocks(element) and not element.holds(self._roots[0])
            ]
        if not candidates:
            return []
        count_chars = _build_range_sum(self._sizes)
        count_link_chars = _build_range_sum(
            _apply_mask(self._sizes, self._outline.is_link)
        )
        is_heading = self._tagged(HEADING_TAGS)
        count_headings = _build_range_sum(is_heading)
        count_heading_chars = _build_range_sum(_apply_mask(self._sizes, is_heading))
        count_sentences = _build_range_sum(
            _apply_mask(
                [size >= _SENTENCE_CHARS for size in self._sizes],
                self._tagged(PROSE_TAGS),
            )
        )
        page_size = sum(self._sizes)

        def is_boilerplate(element: Element) -> bool:
            is_menu = 2 * (
                count_link_chars(element)
                - count_heading_chars(element) * element.is_header
            ) >= count_chars(element)
            if not self._roots:
                # Some sites wrap the whole page in a form, or in a container named after boilerplate it also contains.
                covers_most_text = (
                    2 * count_chars(element) > page_size and not element.is_header
                )
                content_signals = (
                    covers_most_text,
                    count_headings(element) > 0,
                    count_sentences(element) > 0
                    and element.hint < BoilerplateHint.DECLARED,
                )
                return is_menu or sum(content_signals) < 2
            if is_menu or element.is_header:
                return is_menu
            is_label = element.hint == BoilerplateHint.NAMED and not count_sentences(
                element
            )
            is_small_recurring = element.digest in self._recurring and 2 * count_chars(
                element
            ) <= count_chars(self._roots[0])
            return (
                element.hint == BoilerplateHint.DECLARED
                or is_label
                or is_small_recurring
            )

        return list(filter(is_boilerplate, candidates))

    def _template(
        self,
        content_mask: list[bool],
        containers: list[Element],
        sitewide_elements: list[Element],
    ) -> list[Element]:
        """Return the template subtrees to remove, excluding repeated subtrees that are the page's main content."""
        if sitewide_elements and any(content_mask):
            root = self._story(content_mask)
            sizes = _apply_mask(self._sizes, content_mask)
            remaining_chars = sum(
                _apply_mask(
                    sizes,
                    [
                        not is_repeated
                        for is_repeated in self._covered(sitewide_elements)
                    ],
                )
            )
            # Pages with this little unique text are the same article published under multiple URLs.
            if remaining_chars * (2 if self._roots else 4) < _build_range_sum(sizes)(
                root
            ):
                sitewide_elements = [
                    element
                    for element in sitewide_elements
                    if element.end <= root.first or root.end <= element.first
                ]
        if not containers:
            return sitewide_elements
        content_sizes = _apply_mask(
            self._sizes, _exclude_blocks(content_mask, self._covered(sitewide_elements))
        )
        # Without an <article> root, treat a container with most of the non-sitewide content as the article.
        max_chars = (
            0
            if self._roots and self._roots[0].tag == "article"
            else sum(content_sizes) / 2
        )
        count_chars = _build_range_sum(content_sizes)
        return sitewide_elements + [
            container for container in containers if count_chars(container) <= max_chars
        ]

    def _story(self, content_mask: list[bool]) -> Element:
        """Return the primary content root, falling back to the innermost container of the longest content block."""
        if self._roots:
            return self._roots[0]
        longest_index = max(
            compress(range(len(content_mask)), content_mask),
            key=self._sizes.__getitem__,
        )
        containers = (
            element
            for element in self._outline.elements
            if element.first <= longest_index < element.end
            and element.tag not in PROSE_TAGS
        )
        return next(containers, Element("", 0, len(content_mask)))


def _exclude_blocks(mask: Sequence[bool], exclude_mask: Sequence[bool]) -> list[bool]:
    return [
        is_selected and not is_excluded
        for is_selected, is_excluded in zip(mask, exclude_mask, strict=True)
    ]


def _apply_mask(values: Sequence[float], mask: Sequence[bool]) -> list[float]:
    return [
        value * is_selected for value, is_selected in zip(values, mask, strict=True)
    ]


def _build_range_sum(values: Sequence[float]) -> Callable[[Element], float]:
    """Return a function that sums per-block `values` over an element, using prefix sums."""
    prefix_sums = [0, *accumulate(values)]
    return lambda element: prefix_sums[element.end] - prefix_sums[element.first]
