"""Brute-force reference implementations of the page capture queries."""

import re
from collections import Counter
from collections.abc import Iterator

from rentlake.schemas import CARD_FIELDS, LISTING_COLUMNS
from tests.brute_force.markup import Node, parse
from tests.support import read_rows


def parse_card(texts: dict) -> dict | None:
    def extract_number(text: str, pattern: str, dtype: type, default=None):
        match = re.search(pattern, text.strip())
        value = dtype(match[1].replace(".", "")) if match else None
        return default if value is None or (dtype is int and value >= 2**63) else value

    if None in texts.values():
        return None
    price_pattern = r"R\$\s*([0-9]+\.*[0-9]+)"
    features = texts["features_text"]
    values = [
        *(
            extract_number(texts[name], price_pattern, float)
            for name in ("price_text", "condominium_text")
        ),
        *(texts[name].strip() for name in ("address_text", "neighborhood_text")),
        *(
            extract_number(features, rf"([0-9]+)\s*{unit}", int, default)
            for unit, default in [
                ("m²", None),
                ("quarto", None),
                ("ban.", 1),
                ("vaga", None),
            ]
        ),
    ]
    return None if values[0] is None else dict(zip(LISTING_COLUMNS, values))


class CrawlReference:
    """Reference crawl queries. Each public method yields the expected rows for the query of the same name."""

    def __init__(self, data_dir: str):
        self._data_dir = data_dir
        self._captures = read_rows(data_dir, "page_captures")
        sorted_captures = sorted(
            self._captures, key=lambda row: (row["fetched_at"], row["capture_id"])
        )
        self._pages = {
            (row["website"], row["run_date"], row["url"]): row
            for row in sorted_captures
            if row["html"] is not None
        }
        self._days = {(row["website"], row["run_date"]) for row in self._captures}
        configured_searches = {
            (row["website"], row["search_url"])
            for row in read_rows(data_dir, "searches")
        }
        self._searches = [
            {"website": website, "run_date": run_date, "search_url": url}
            for website, run_date in self._days
            for site, url in configured_searches
            if site == website
        ]
        self._defaults = {
            row["field_name"]: row["class_list"]
            for row in read_rows(data_dir, "selectors")
        }
        self._changes = read_rows(data_dir, "selector_changes")

    def parse_result_count(self) -> Iterator[dict]:
        for search in self._searches:
            if self._page(search, 1):
                yield {
                    **search,
                    "title": self._title(search),
                    "result_count": self._count(search)["result_count"],
                }

    def page_count(self) -> Iterator[dict]:
        return (
            {**search, **self._count(search)}
            for search in self._searches
            if self._page(search, 1)
        )

    def plan_pages(self) -> Iterator[dict]:
        for search in self._searches:
            for page_no in self._planned(search):
                yield {
                    **search,
                    "page_no": page_no,
                    "url": self._url(search, page_no),
                    **self._count(search),
                }

    def match_pages(self) -> Iterator[dict]:
        unmatched_pages = dict(self._pages)
        for search in self._searches:
            for page_no, page in self._planned(search).items():
                url = self._url(search, page_no)
                unmatched_pages.pop((search["website"], search["run_date"], url), None)
                match_result = {
                    "state": "matched" if page else "missing",
                    "capture_id": page and page["capture_id"],
                }
                yield {**search, "page_no": page_no, "url": url, **match_result}
        for page in unmatched_pages.values():
            capture_fields = {
                name: page[name]
                for name in ("website", "run_date", "url", "capture_id")
            }
            yield {
                **capture_fields,
                "search_url": None,
                "page_no": None,
                "state": "stray",
            }

    def explode_cards(self) -> Iterator[dict]:
        for (website, run_date, url), page in self._pages.items():
            for card_pos, texts in enumerate(self._cards(page)):
                yield {
                    "website": website,
                    "run_date": run_date,
                    "url": url,
                    "card_pos": card_pos,
                    **texts,
                }

    def select_text(self) -> Iterator[dict]:
        for page in read_rows(self._data_dir, "pages"):
            tree = parse(page["html"] or "")
            page_fields = {
                "page_id": page["page_id"],
                "heading": tree.text_of("<h1>"),
                "ad_text": tree.text_of("ad"),
            }
            for card_pos, item in enumerate(tree.select("<li>")):
                yield {
                    **page_fields,
                    "card_pos": card_pos,
                    "link_text": item.text_of("<a>"),
                }

    def extract_listings(self) -> Iterator[dict]:
        return (row for search in self._searches for row in self._listings(search))

    stream_extract_listings = extract_listings

    def extract_with_site_selectors(self) -> Iterator[dict]:
        for search in self._searches:
            yield from self._listings(
                search, self._in_force(search["website"], search["run_date"])
            )

    def extract_and_export(self) -> Iterator[dict]:
        for row in self.extract_listings():
            yield {
                "file_format": "parquet",
                **{name: row[name] for name in LISTING_COLUMNS},
            }
            yield {
                "file_format": "csv",
                **{
                    name: None if row[name] == "" else row[name]
                    for name in LISTING_COLUMNS
                },
            }

    def run_daily(self) -> Iterator[dict]:
        capture_keys = {
            (row["website"], row["run_date"], row["url"]) for row in self._captures
        }
        all_tried = [
            search
            for search in self._searches
            if tuple(search.values()) in capture_keys
        ]
        for website, run_date in self._days:
            tried = [
                search
                for search in all_tried
                if (search["website"], search["run_date"]) == (website, run_date)
            ]
            n_unreadable = sum(
                self._count(search)["result_count"] is None for search in tried
            )
            prices = [
                row["price"] for search in tried for row in self._listings(search)
            ]
            yield {
                "website": website,
                "run_date": run_date,
                "outcome": "failed" if n_unreadable else "published",
                "searches_tried": len(tried),
                "searches_unreadable": n_unreadable,
                "listings": None if n_unreadable else len(prices),
                "price_sum": None if n_unreadable else sum(prices),
            }

    def run_summary(self) -> Iterator[dict]:
        for search in self._searches:
            pages = [page for page in self._planned(search).values() if page]
            n_cards = sum(len(self._cards(page)) for page in pages)
            n_valid = len(list(self._listings(search)))
            metrics = {
                "pages_read": len(pages),
                "cards_seen": n_cards,
                "cards_kept": n_valid,
                "cards_rejected": n_cards - n_valid,
            }
            yield {**search, **self._count(search), **metrics}

    def stream_crawl_progress(self) -> Iterator[dict]:
        for search in self._searches:
            if self._count(search)["result_count"] is not None:
                planned_pages = self._planned(search)
                captured_pages = [page for page in planned_pages.values() if page]
                yield {
                    **search,
                    "total_pages": len(planned_pages),
                    "pages_captured": len(captured_pages),
                    "complete": len(captured_pages) == len(planned_pages),
                    "first_missing": next(
                        (
                            page_no
                            for page_no, page in planned_pages.items()
                            if not page
                        ),
                        None,
                    ),
                    "last_fetched_at": max(
                        page["fetched_at"]
                        for page in [self._page(search, 1), *captured_pages]
                    ),
                }

    def undercounted_searches(self) -> Iterator[dict]:
        for search in self._searches:
            parsed = self._count(search)
            full_count, full_pages = self._count(
                search, pattern=r"[0-9]+(\.[0-9]{3})*"
            ).values()
            if full_count is not None and full_count > parsed["result_count"]:
                pages_lost = full_pages - parsed["total_pages"]
                yield {
                    **search,
                    **parsed,
                    "full_count": full_count,
                    "full_pages": full_pages,
                    "pages_lost": pages_lost,
                }

    def repeated_pages(self) -> Iterator[dict]:
        for search in self._searches:
            page_contents = [
                page and self._cards(page) for page in self._planned(search).values()
            ]
            for page_no, cards in enumerate(page_contents, 1):
                if cards and page_contents.index(cards) + 1 < page_no:
                    first_page_no = page_contents.index(cards) + 1
                    yield {
                        **search,
                        "page_no": page_no,
                        "first_page_no": first_page_no,
                        "cards": len(cards),
                    }

    def selector_health(self) -> Iterator[dict]:
        for snapshot, selectors, trees in self._site_days():
            cards = [card for tree in trees for card in tree.select(selectors["card"])]
            for field, selector in selectors.items():
                nodes = trees if field in ("title", "card") else cards
                n_matched = sum(bool(node.select(selector)) for node in nodes)
                metrics = {
                    "checked": len(nodes),
                    "found": n_matched,
                    "broken": n_matched < len(nodes) / 2,
                }
                yield {**snapshot, "field_name": field, **metrics}

    def suggest_selectors(self) -> Iterator[dict]:
        for snapshot, selectors, trees in self._site_days():
            for field, selector in selectors.items():
                if any(tree.select(selector) for tree in trees):
                    continue
                candidates = (
                    node for tree in trees for node in tree.select(selector.split()[0])
                )
                counts = Counter(" ".join(sorted(node.classes)) for node in candidates)
                for rank, classes in enumerate(
                    sorted(counts, key=lambda x: (-counts[x], x))[:3], 1
                ):
                    suggestion = {
                        "choice": rank,
                        "class_list": classes,
                        "elements": counts[classes],
                    }
                    yield {**snapshot, "field_name": field, **suggestion}

    def _site_days(self) -> Iterator[tuple[dict, dict, list[Node]]]:
        for website, run_date in {key[:2] for key in self._pages}:
            trees = [
                parse(page["html"])
                for key, page in self._pages.items()
                if key[:2] == (website, run_date)
            ]
            yield {"website": website, "run_date": run_date}, self._in_force(
                website, run_date
            ), trees

    def _in_force(self, website: str, as_of) -> dict:
        selectors = dict(self._defaults)
        for change in sorted(
            self._changes, key=lambda row: (row["valid_from"], row["change_id"])
        ):
            if (
                change["website"] == website
                and change["valid_from"] <= as_of
                and change["field_name"] in selectors
            ):
                selectors[change["field_name"]] = change["class_list"]
        return selectors

    @staticmethod
    def _url(search: dict, page_no: int) -> str:
        url = search["search_url"]
        suffix_start = url.rfind(".html") if ".html" in url else len(url)
        return (
            url
            if page_no == 1
            else f"{url[:suffix_start]}-pagina-{page_no}{url[suffix_start:]}"
        )

    def _page(self, search: dict, page_no: int) -> dict | None:
        return self._pages.get(
            (search["website"], search["run_date"], self._url(search, page_no))
        )

    def _title(self, search: dict, selectors: dict | None = None) -> str | None:
        page = self._page(search, 1)
        return page and parse(page["html"]).text_of(
            (selectors or self._defaults)["title"]
        )

    def _count(
        self, search: dict, selectors: dict | None = None, pattern: str = "[0-9]+"
    ) -> dict:
        match = re.search(pattern, self._title(search, selectors) or "")
        count = match and int(match[0].replace(".", ""))
        if count is None or count >= 2**63:
            return {"result_count": None, "total_pages": None}
        return {"result_count": count, "total_pages": -(-count // 20)}

    def _planned(
        self, search: dict, selectors: dict | None = None
    ) -> dict[int, dict | None]:
        total_pages = self._count(search, selectors)["total_pages"] or 0
        return {
            page_no: self._page(search, page_no)
            for page_no in range(1, total_pages + 1)
        }

    def _cards(self, page: dict, selectors: dict | None = None) -> list[dict]:
        selectors = selectors or self._defaults
        cards = parse(page["html"]).select(selectors["card"])
        return [
            {f"{field}_text": card.text_of(selectors[field]) for field in CARD_FIELDS}
            for card in cards
        ]

    def _listings(self, search: dict, selectors: dict | None = None) -> Iterator[dict]:
        for page_no, page in self._planned(search, selectors).items():
            for card_pos, texts in enumerate(
                self._cards(page, selectors) if page else []
            ):
                if values := parse_card(texts):
                    yield {**search, "page_no": page_no, "card_pos": card_pos, **values}
