"""Pure-Python reference implementation of the crawl queries, using the standard library's HTML parser."""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass, field
from html.parser import HTMLParser

SITE = "https://squads.example"
_VOID_TAGS = {"br", "hr", "img", "input", "link", "meta"}


@dataclass(eq=False)
class Element:
    tag: str
    attributes: dict
    opening: str = ""
    parent: Element | None = None
    children: list = field(default_factory=list)

    def walk(self):
        for child in self.children:
            yield child
            if isinstance(child, Element):
                yield from child.walk()

    def find(
        self, tag: str, *classes: str, inside=None, **attributes: str
    ) -> list[Element]:
        matches = [
            node
            for node in self.walk()
            if isinstance(node, Element) and node.fits(tag, *classes, **attributes)
        ]
        return [
            node
            for node in matches
            if inside is None or any(map(inside, node.ancestors()))
        ]

    def fits(self, tag: str, *classes: str, **attributes: str) -> bool:
        has_classes = set(classes) <= set(self.attributes.get("class", "").split())
        return (
            self.tag == tag
            and has_classes
            and attributes.items() <= self.attributes.items()
        )

    def ancestors(self) -> list[Element]:
        return [self.parent, *self.parent.ancestors()] if self.parent else []

    @property
    def text(self) -> str:
        return "".join(node for node in self.walk() if isinstance(node, str))

    @property
    def markup(self) -> str:
        return "".join(
            node if isinstance(node, str) else node.opening for node in self.walk()
        )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Element("", {})

    def handle_starttag(self, tag, attrs):
        attributes = {name: value or "" for name, value in reversed(attrs)}
        element = Element(tag, attributes, self.get_starttag_text(), self.current)
        self.current.children.append(element)
        if tag not in _VOID_TAGS:
            self.current = element

    def handle_endtag(self, tag):
        for element in [self.current, *self.current.ancestors()]:
            if element.tag == tag:
                self.current = element.parent
                return

    def handle_data(self, data):
        if self.current.tag not in ("script", "style"):
            self.current.children.append(data)


def parse(html: str | None) -> Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def extract_links(page: Element, inside=None) -> list[tuple[str, Element]]:
    return [
        (link.attributes["href"], link)
        for link in page.find("a", inside=inside)
        if "href" in link.attributes
    ]


def extract_profile(page: Element) -> tuple[str, ...]:
    def remove_whitespace(node) -> str:
        return re.sub(
            r"[ \t\n\r\f\v]", "", node if isinstance(node, str) else node.text
        )

    def extract_name() -> str:
        children = page.find("h1", "data-header__headline-wrapper")[-1].children
        second_name = children[3] if isinstance(children[3], str) else children[3].text
        return f"{remove_whitespace(children[2]) or ' '} {second_name}"

    def extract_last_title(tag: str, span_class: str) -> str:
        return page.find(
            tag, inside=lambda ancestor: ancestor.fits("span", span_class)
        )[-1].attributes["title"]

    highlights = page.find(
        "a", "data-header__content", "data-header__content--highlight"
    )
    badges = page.find("div", "data-header__badge-container")
    extractors = [
        lambda: badges[-1].find("a")[0].attributes["href"].rsplit("/", 1)[1],
        extract_name,
        lambda: remove_whitespace(page.find("span", itemprop="birthDate")[-1])[:-4],
        lambda: page.find("span", itemprop="height")[-1].text[:-2].replace(",", ""),
        lambda: extract_last_title("img", "data-header__content"),
        lambda: remove_whitespace(highlights[0]),
        lambda: remove_whitespace(highlights[1:][-1]),
        lambda: extract_last_title("a", "data-header__club"),
    ]

    def extract_or_na(extractor) -> str:
        try:
            return extractor()
        except LookupError:
            return "NA"

    return (*map(extract_or_na, extractors), "NA")


def extract_table_rows(page: Element) -> list[tuple]:
    """Return a (row_no, cell_count, *cells) tuple, with six cells, for each data row of the first table."""
    tables = page.find("table")
    if not tables or len(tables[0].find("th")) < 6:
        return [(0, 6, *["NA"] * 6)]
    rows = [[cell.text for cell in row.find("td")] for row in tables[0].find("tr")]
    return [
        (row_no, len(cells), *(cells + [None] * 6)[:6])
        for row_no, cells in enumerate(rows)
        if row_no
    ]


def is_paginated_url(url: str) -> bool:
    return bool(re.search(r"/page/[0-9]+\Z", url))


class ReferenceCrawl:
    def __init__(self, fetches: list[dict]):
        sorted_fetches = sorted(
            fetches, key=lambda fetch: (fetch["fetched_at"], fetch["page_id"])
        )
        self.fetches = [
            fetch | {"page": parse(fetch["html"])} for fetch in sorted_fetches
        ]
        successful_fetches = [
            fetch for fetch in self.fetches if fetch["http_status"] == 200
        ]
        self.injury_fetches = [
            fetch for fetch in successful_fetches if "/verletzungen/" in fetch["url"]
        ]
        self.pages = {fetch["url"]: fetch["page"] for fetch in successful_fetches}
        self.leagues = sorted(
            url for url in self.pages if "/startseite/wettbewerb/" in url
        )

    def team_cells(self, league_url: str) -> list[tuple[str | None, str | None]]:
        """Return (name, URL) for each team link, with None for a missing name or URL."""
        cells = []
        exact_class = {"class": "hauptlink no-border-links"}
        for href, link in extract_links(
            self.pages[league_url], lambda ancestor: ancestor.fits("td", **exact_class)
        ):
            path = href.rsplit("/", 2)[0]
            cells.append(
                (
                    None if ".png" in link.markup else link.text,
                    None if path == "#" else SITE + path,
                )
            )
        return cells

    def teams(self) -> list[tuple]:
        team_links = []
        for league_url in self.leagues:
            cells = self.team_cells(league_url)
            team_links += zip(
                [name for name, _ in cells if name is not None],
                [url for _, url in cells if url],
            )
        return _add_row_numbers(team_links)

    def players(self) -> list[tuple]:
        player_links = []
        for _, _, url in self.teams():
            for href, link in extract_links(
                self.pages.get(url, parse("")),
                lambda ancestor: ancestor.fits("span", "show-for-small"),
            ):
                segments = href.split("/")
                if len(segments) > 3:
                    player_links.append(
                        (
                            link.text,
                            SITE
                            + "/".join([*segments[:-3], "verletzungen", *segments[3:]]),
                        )
                    )
        return _add_row_numbers(player_links)

    def numbered_urls(self, url: str) -> list[str]:
        paginators = (
            []
            if is_paginated_url(url) or url not in self.pages
            else self.pages[url].find("ul", "tm-pagination")
        )
        return (
            [
                f"{url}/page/{page_no}"
                for page_no in range(1, len(paginators[0].find("a")) - 1)
            ]
            if paginators
            else []
        )

    def injuries(self) -> list[tuple]:
        fetched_urls = [url for _, _, url in self.players() if url in self.pages]
        single_page_urls = [
            url
            for url in fetched_urls
            if not self.pages[url].find("ul", "tm-pagination")
        ]
        paginated_urls = [
            page_url
            for url in fetched_urls
            for page_url in reversed(self.numbered_urls(url))
        ]
        pages = [
            self.pages[url]
            for url in single_page_urls + paginated_urls
            if url in self.pages
        ]
        return _add_row_numbers(
            [
                extract_profile(page) + row[2:]
                for page in pages
                for row in extract_table_rows(page)
                if row[1] == 6
            ]
        )

    def link_depths(self) -> list[tuple]:
        outlinks = {}
        for url, page in self.pages.items():
            hrefs = [href.partition("#")[0] for href, _ in extract_links(page)]
            outlinks[url] = {
                SITE + href if href.startswith("/") else href for href in hrefs
            } & self.pages.keys() - {url}
        depths = dict.fromkeys(self.leagues, 0)
        queue = deque(self.leagues)
        while queue:
            url = queue.popleft()
            for target in outlinks[url] - depths.keys():
                depths[target] = depths[url] + 1
                queue.append(target)
        return [
            (url, depths.get(url), sum(url in targets for targets in outlinks.values()))
            for url in self.pages
        ]


def _add_row_numbers(rows: list[tuple]) -> list[tuple]:
    valid_rows = [row for row in rows if max(map(len, row)) <= 255]
    return [(row_no, *row) for row_no, row in enumerate(valid_rows, start=1)]
