"""Link extraction from landed profile pages.

Pages are real-world HTML with unclosed tags, so an XML parser (``xpath``)
cannot read them. This is the one Python function evaluated per row: a small
tree walk over the standard library's ``html.parser``, run as an Arrow-batched
pandas UDF. Only the direct children of one element are kept, so memory per
page stays small.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# The UDF travels to the Python workers with its code, so executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PROFILE_CLASS = "col-sm-12 text-center mt-0"
LINK_POSITION = 7

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)


class _ChildCollector(HTMLParser):
    """Collects the direct child nodes of the first element with a given class.

    End tags close the nearest open element of that name; unmatched end tags
    are ignored, and elements left open are closed by their parent's end tag.
    Adjacent text is one node, as in a document tree; comments are nodes too.
    """

    def __init__(self, css_class: str):
        super().__init__(convert_charrefs=True)
        self.css_class = css_class
        self.open: list[str] = []
        self.target_depth: int | None = None
        self.children: list[tuple[str, dict | None]] = []
        self.done = False

    def _at_target(self) -> bool:
        return self.target_depth is not None and len(self.open) == self.target_depth

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        attrs_d = {k: ("" if v is None else v) for k, v in attrs}
        if self._at_target():
            self.children.append(("element", attrs_d))
        if tag in VOID_ELEMENTS:
            if self.target_depth is None and attrs_d.get("class") == self.css_class:
                self.done = True
            return
        self.open.append(tag)
        if self.target_depth is None and attrs_d.get("class") == self.css_class:
            self.target_depth = len(self.open)

    def handle_startendtag(self, tag, attrs):
        if self.done:
            return
        attrs_d = {k: ("" if v is None else v) for k, v in attrs}
        if self._at_target():
            self.children.append(("element", attrs_d))
        elif self.target_depth is None and attrs_d.get("class") == self.css_class:
            self.done = True

    def handle_endtag(self, tag):
        if self.done or tag not in self.open:
            return
        while self.open:
            closed = self.open.pop()
            if self.target_depth is not None and len(self.open) < self.target_depth:
                self.done = True
            if closed == tag:
                break

    def handle_data(self, data):
        if self.done or not self._at_target():
            return
        if self.children and self.children[-1][0] == "text":
            return
        self.children.append(("text", None))

    def handle_comment(self, data):
        if not self.done and self._at_target():
            self.children.append(("comment", None))


def profile_link(html: str | None, css_class: str = PROFILE_CLASS, position: int = LINK_POSITION) -> str | None:
    """``href`` of child node ``position`` (0-based, text nodes counted) of the first element with class ``css_class``.

    Null when the element is missing, has too few children, the node is not
    an element with ``href``, or the page cannot be parsed.
    """
    if not html:
        return None
    parser = _ChildCollector(css_class)
    try:
        parser.feed(html)
        parser.close()
    except Exception:
        return None
    if parser.target_depth is None or len(parser.children) <= position:
        return None
    kind, attrs = parser.children[position]
    if kind != "element":
        return None
    return attrs.get("href")


def extract_profile_link(html: Column, css_class: str = PROFILE_CLASS, position: int = LINK_POSITION) -> Column:
    """Column form of :func:`profile_link`, evaluated in Arrow batches.

    It is declared nondeterministic so that Spark never copies the call, and each page is parsed once.
    """

    @F.pandas_udf("string")
    def _links(pages: pd.Series) -> pd.Series:
        return pages.map(lambda h: profile_link(h, css_class, position))

    return _links.asNondeterministic()(html)


def handle_from_url(link: Column, prefix: str = "https://twitter") -> Column:
    """Handle from a profile link, or null when the link is not on the expected host.

    When the text before the first ``.`` equals ``prefix``, the handle is what
    follows the last ``.``, then the last ``/``: a trailing slash gives an
    empty handle and a query string stays in it. ``www.`` and ``http://``
    links do not start with the prefix, so they give null.
    """
    return F.when(
        F.substring_index(link, ".", 1) == prefix,
        F.substring_index(F.substring_index(link, ".", -1), "/", -1),
    )
