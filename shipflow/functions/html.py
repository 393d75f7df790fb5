"""A small HTML reader for stored product pages, used inside Arrow-batched pandas functions.

Selectors are simple ``tag.class`` (or ``tag`` / ``.class``) forms. Text content is what a browser
gives: entities decoded, tags removed, every descendant's text concatenated.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
             "track", "wbr"}


def parse_selector(selector: str) -> tuple[str | None, str | None]:
    selector = (selector or "").strip()
    if not selector:
        return None, None
    tag, _, cls = selector.partition(".")
    return (tag.lower() or None), (cls or None)


class _Collector(HTMLParser):
    def __init__(self, selectors: dict[str, str]):
        super().__init__(convert_charrefs=True)
        self.wanted = {name: parse_selector(sel) for name, sel in selectors.items() if sel and sel.strip()}
        self.found: dict[str, list[dict]] = {name: [] for name in selectors}
        self.open: list[tuple[str, list[dict]]] = []  # (tag, elements collecting text inside it)

    def _matches(self, tag: str, attrs: dict, sel: tuple[str | None, str | None]) -> bool:
        want_tag, want_cls = sel
        if want_tag and tag != want_tag:
            return False
        if want_cls and want_cls not in (attrs.get("class") or "").split():
            return False
        return True

    def handle_starttag(self, tag, attrs):
        attrs = {k: (v if v is not None else "") for k, v in attrs}
        started = []
        for name, sel in self.wanted.items():
            if self._matches(tag, attrs, sel):
                el = {"attrs": attrs, "text": []}
                self.found[name].append(el)
                started.append(el)
        if tag not in VOID_TAGS:
            self.open.append((tag, started))

    def handle_startendtag(self, tag, attrs):
        attrs = {k: (v if v is not None else "") for k, v in attrs}
        for name, sel in self.wanted.items():
            if self._matches(tag, attrs, sel):
                self.found[name].append({"attrs": attrs, "text": []})

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        for _, els in self.open:
            for el in els:
                el["text"].append(data)


def find_elements(html: str | None, selectors: dict[str, str]) -> dict[str, list[dict]]:
    """Per selector name, the matching elements in document order as {'attrs', 'text'}."""
    out = {name: [] for name in selectors}
    if not html:
        return out
    parser = _Collector(selectors)
    try:
        parser.feed(html)
        parser.close()
    except Exception:
        pass
    for name, els in parser.found.items():
        out[name] = [{"attrs": e["attrs"], "text": "".join(e["text"])} for e in els]
    return out
