"""Capture the elements the extraction rules need from one HTML page.

Pages are read leniently with the standard library's ``html.parser``: void elements
hold nothing, ``script`` and ``style`` bodies are neither elements nor text,
comments are skipped, and an end tag closes the nearest open element of that name
(a stray end tag is ignored).  Entities are decoded.  "First" always means first
in document order, and text is an element's descendant text, stripped.

This module only finds elements and returns their raw texts and attributes; the
rules that read prices, ratings and the like from them are Column expressions.
"""

from __future__ import annotations

from html.parser import HTMLParser

# Elements that never hold content.
VOID_ELEMENTS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link", "menuitem",
    "meta", "param", "source", "track", "wbr", "basefont", "bgsound", "command", "frame",
    "image", "isindex", "nextid", "spacer",
})
RAW_TEXT_ELEMENTS = frozenset({"script", "style"})


class Element:
    __slots__ = ("tag", "attrs", "classes", "parent", "index", "end", "text_start", "text_end")

    def __init__(self, tag, attrs, parent, index, text_start):
        self.tag = tag
        self.attrs = attrs
        self.classes = attrs.get("class", "").split()
        self.parent = parent
        self.index = index
        self.end = index + 1
        self.text_start = text_start
        self.text_end = text_start


class Page(HTMLParser):
    """A flat element list in document order plus the page's text pieces.

    Elements nest properly, so an element's descendants are the elements created
    between its start and its end, and its text is a contiguous run of pieces.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements: list[Element] = []
        self.pieces: list[str] = []
        self._open: list[Element] = []
        self.feed(html)
        self.close()
        while self._open:
            self._finish(self._open.pop())

    def _finish(self, el: Element) -> None:
        el.end = len(self.elements)
        el.text_end = len(self.pieces)

    def parse_marked_section(self, i, report=1):
        """Sections of an unknown kind, such as ``<![foo]>``, are comments."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            end = self.rawdata.find(">", i)
            return end + 1 if end >= 0 else len(self.rawdata)

    def handle_starttag(self, tag, attrs):
        attr_map = {k: (v if v is not None else "") for k, v in attrs}
        parent = self._open[-1] if self._open else None
        el = Element(tag, attr_map, parent, len(self.elements), len(self.pieces))
        self.elements.append(el)
        if tag in VOID_ELEMENTS:
            self._finish(el)
        else:
            self._open.append(el)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS and self._open and self._open[-1].tag == tag:
            self._finish(self._open.pop())

    def handle_endtag(self, tag):
        if tag in VOID_ELEMENTS:
            return
        for depth in range(len(self._open) - 1, -1, -1):
            if self._open[depth].tag == tag:
                while len(self._open) > depth:
                    self._finish(self._open.pop())
                return

    def handle_data(self, data):
        if self._open and self._open[-1].tag in RAW_TEXT_ELEMENTS:
            return
        self.pieces.append(data)

    # ------------------------------------------------------------------ queries

    def raw_text(self, el: Element) -> str:
        return "".join(self.pieces[el.text_start:el.text_end])

    def text(self, el: Element) -> str:
        return self.raw_text(el).strip()

    def within(self, el: Element):
        return self.elements[el.index + 1:el.end]

    def first(self, predicate, scope=None):
        for el in (self.elements if scope is None else scope):
            if predicate(el):
                return el
        return None


def has_class(el: Element, *names) -> bool:
    return any(n in el.classes for n in names)


def prop_is(el: Element, value: str) -> bool:
    return el.attrs.get("itemprop") == value


def _product_id_element(el):
    return ("data-product-id" in el.attrs or "product-id" in el.attrs.get("id", "")
            or "product-id" in el.attrs.get("class", ""))


def _price_element(el):
    return has_class(el, "price", "product-price", "offer-price") or "data-price" in el.attrs \
        or prop_is(el, "price")


def _brand_element(el):
    return prop_is(el, "brand") or has_class(el, "brand", "product-brand")


def _rating_element(el):
    return prop_is(el, "ratingValue") or has_class(el, "rating", "product-rating") \
        or "data-rating" in el.attrs


def _reviews_element(el):
    return prop_is(el, "reviewCount") or has_class(el, "review-count", "product-reviews-count")


def _stock_element(el):
    return has_class(el, "stock", "availability") or prop_is(el, "availability")


def _sold_out_marker(el):
    return has_class(el, "out-of-stock", "sold-out") or el.attrs.get("data-availability") == "out-of-stock"


def _breadcrumb_element(el):
    return has_class(el, "breadcrumb", "breadcrumbs") or "BreadcrumbList" in el.attrs.get("itemtype", "")


def _category_tag(el):
    return has_class(el, "category", "product-category") or prop_is(el, "category")


def _image_frame(el):
    return has_class(el, "product-image", "product-img", "product-photo")


def capture_product(html: str) -> dict:
    """The raw captures of one product page; ``None`` marks an absent element."""
    page = Page(html)
    out = {}
    pid = page.first(_product_id_element)
    out["id_value"] = None if pid is None else (pid.attrs.get("data-product-id") or page.text(pid))
    price = page.first(_price_element)
    out["price_text"] = None if price is None else page.text(price)
    brand = page.first(_brand_element)
    out["brand_text"] = None if brand is None else page.text(brand)
    rating = page.first(_rating_element)
    out["rating_found"] = rating is not None
    if rating is None:
        out["rating_text"] = None
    elif page.raw_text(rating):
        out["rating_text"] = page.text(rating)
    else:
        out["rating_text"] = rating.attrs.get("data-rating")
    reviews = page.first(_reviews_element)
    out["reviews_found"] = reviews is not None
    out["reviews_text"] = None if reviews is None else page.text(reviews)
    stock = page.first(_stock_element)
    out["stock_found"] = stock is not None
    out["stock_text"] = None if stock is None else page.text(stock)
    out["sold_out"] = page.first(_sold_out_marker) is not None
    crumb = page.first(_breadcrumb_element)
    if crumb is None:
        out["breadcrumbs"] = None
    else:
        items = [page.text(e) for e in page.within(crumb) if e.tag == "li" or prop_is(e, "itemListElement")]
        out["breadcrumbs"] = [t for t in items if t]
    out["category_tags"] = [t for t in (page.text(e) for e in page.elements if _category_tag(e)) if t]
    images = []
    for el in page.elements:
        framed = el.tag == "img" and _inside(el, _image_frame)
        if prop_is(el, "image") or framed:
            value = el.attrs.get("src") or el.attrs.get("data-src")
            if value:
                images.append(value)
    out["images"] = images
    return out


def _inside(el: Element, predicate) -> bool:
    node = el.parent
    while node is not None:
        if predicate(node):
            return True
        node = node.parent
    return False


def capture_search_hits(html: str) -> list[dict]:
    """Result blocks of a search page in order: title, link and snippet of each.

    A block is any element with class ``g``; its link is the first ``a`` whose parent
    has class ``r``.  Blocks without a link are skipped; a missing snippet is ``""``.
    """
    page = Page(html)
    hits = []
    for block in page.elements:
        if not has_class(block, "g"):
            continue
        scope = page.within(block)
        link = page.first(lambda e: e.tag == "a" and e.parent is not None and has_class(e.parent, "r"), scope)
        if link is None:
            continue
        snippet = page.first(lambda e: has_class(e, "st"), scope)
        hits.append({"title": page.text(link), "url": link.attrs.get("href") if "href" in link.attrs else None,
                     "description": "" if snippet is None else page.text(snippet)})
    return hits
