"""Main text of web pages by two passes of rules over their blocks.

A page is cut into blocks at its block-level tags. The first pass decides each block by
itself: blocks within menus, headers, footers, forms, adverts and the like, and blocks
made of links, are boilerplate; long blocks with many stop words are text. A compound name such
as ``no-sidebar`` may also describe a layout: it marks no part that holds most of this text and all
of it that lies in articles. Short blocks,
and long ones without stop words, stay open. In the second pass an open block takes the
label of its nearest decided neighbours in the same part of the page (an article, say);
where both sides disagree or nothing near is decided, blocks of an article or of the
page's main part are text and others are not. If most of what the first pass took for text
lies in such parts, blocks outside them are dropped.

A null or empty page has the empty text. Broken markup is read as browsers do: open tags
end with the page, and unknown character references stay as they are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from florin.llm.words import slices

#: Common function words of the languages that the pages are written in.
STOP_WORDS = frozenset("""
a an and are as at be by for from has have he her his in is it its not of on or she that the their they this to was were which with you
als am an auch auf aus bei das dem den der des die ein eine einer es für im in ist mit nicht sich sie sind und von war wie zu zum zur
au aux avec ce ces dans de des du elle en est et il la le les leur mais ne nous on ou par pas plus pour que qui sa se ses son sur un une
al como con de del el en es esta la las lo los más no o para pero por que se sin su sus un una y
aan als bij dat de den die door een en er het hij ik in is je maar met niet of om op te tot uit van voor was wat ze zijn
""".split())

BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul""".split())
#: Elements whose content is never shown as text.
HIDDEN = frozenset("script style noscript template head title iframe object svg math canvas audio video textarea".split())
#: Elements that hold no text of an article.
ASIDE = frozenset("nav header footer aside form menu dialog button select".split())
#: Words in a class, id or role that mark such parts.
MARKS = frozenset("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus
footer menu modal nav navbar navigation newsletter notice pagination popup promo related reply replies respond share sharing sidebar
social sponsor sponsored subscribe toolbar widget complementary contentinfo search""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MAIN = frozenset(["article", "main"])

LONG_CHARS, STOP_SHARE, LINK_SHARE = 70, 0.2, 0.5


class _Blocks(HTMLParser):
    """Collects (part, text, characters in links, boilerplate part, wrappers) for each block in page order.

    ``wrappers`` numbers the elements around it whose compound names hold a word of ``MARKS``.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, str, int, bool, tuple[int, ...]]] = []
        self.open: list[tuple[str, bool, bool, int, tuple[int, ...]]] = []  # tag, hidden, boilerplate, part, wrappers
        self.texts: list[str] = []
        self.linked = self.links = self.parts = self.wrappers = 0

    def _state(self) -> tuple[bool, bool, int, tuple[int, ...]]:
        return self.open[-1][1:] if self.open else (False, False, 0, ())

    def end_block(self) -> None:
        text = " ".join("".join(self.texts).split())
        if text:
            _, boilerplate, part, wrappers = self._state()
            self.blocks.append((part, text, self.linked, boilerplate, wrappers))
        self.texts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
        elif tag == "br":
            self.texts.append(" ")
        if tag in VOID:
            return
        if tag == "p" and self.open and self.open[-1][0] == "p":
            self.open.pop()
        hidden, boilerplate, part, wrappers = self._state()
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        if tag in MAIN:
            self.parts += 1
            part = self.parts
        self.links += tag == "a"
        # what an article calls its header is its title; elsewhere a header is a menu
        aside = tag in ASIDE and not (tag == "header" and part)
        if names and tag not in ("html", "body"):
            if not MARKS.isdisjoint(names.split()):
                aside = True
            elif not MARKS.isdisjoint(names.replace("_", " ").replace("-", " ").split()):
                self.wrappers += 1
                wrappers = (*wrappers, self.wrappers)
        self.open.append((tag, hidden or tag in HIDDEN, boilerplate or aside, part, wrappers))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.links -= sum(name == "a" for name, *_ in self.open[at:])
                del self.open[at:]
                break
            if tag not in BLOCKS and self.open[at][0] in BLOCKS:  # an inline end tag closes nothing around its block
                break

    def handle_data(self, data: str) -> None:
        if not self._state()[0]:
            self.texts.append(data)
            if self.links:
                self.linked += len(data)


def _decided(text: str, linked: int, boilerplate: bool) -> bool | None:
    """First pass: text, no text, or open."""
    if boilerplate or linked > LINK_SHARE * len(text):
        return False
    words = text.lower().split()
    if len(text) >= LONG_CHARS and sum(w in STOP_WORDS for w in words) >= STOP_SHARE * len(words):
        return True
    return None


def extract(html: str | None) -> str:
    """The blocks of the main text, with two line breaks between them."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    blocks = parser.blocks
    first = [_decided(text, linked, boilerplate) for _, text, linked, boilerplate, _ in blocks]
    layouts = _layouts(blocks, first)
    first = [own if layouts.issuperset(wrappers) else False for (*_, wrappers), own in zip(blocks, first)]
    before, after = _nearest(blocks, first), _nearest(blocks[::-1], first[::-1])[::-1]
    inside, outside = (sum(len(text) for (part, text, *_), own in zip(blocks, first) if own and bool(part) is main) for main in (True, False))
    kept = []
    for (part, text, *_), own, left, right in zip(blocks, first, before, after):
        near = {x for x in (left, right) if x is not None}
        if own is None:
            own = near.pop() if len(near) == 1 else bool(part)
        if own and (part or inside <= outside):
            kept.append(text)
    return "\n\n".join(kept)


def _layouts(blocks: list[tuple], labels: list[bool | None]) -> set[int]:
    """Wrappers that hold all accepted text of articles or a main part, and most of what lies in no other wrapper."""
    accepted = [(part, len(text), wrappers) for (part, text, _, _, wrappers), label in zip(blocks, labels) if label]
    articles = [set(wrappers) for part, _, wrappers in accepted if part]
    around = set.intersection(*articles) if articles else {n for *_, wrappers in blocks for n in wrappers}
    held, total = Counter(), 0
    for _, size, wrappers in accepted:
        if around.issuperset(wrappers):
            total += size
            held.update(dict.fromkeys(wrappers, size))
    return {n for n in around if 2 * held[n] > total}


def _nearest(blocks: list[tuple], labels: list[bool | None]) -> list[bool | None]:
    """For each block, the label of the last decided block before it in its part of the page."""
    last: dict[int, bool] = {}
    out = []
    for (part, *_), label in zip(blocks, labels):
        out.append(last.get(part))
        if label is not None:
            last[part] = label
    return out


def add_main_text(pages: DataFrame, html_column: str = "html", name: str = "text") -> DataFrame:
    """All columns but the page's source, and its main text; a column of that name is replaced."""
    kept = pages.select(*[c for c in pages.columns if c != name or c == html_column])
    fields = [f for f in kept.schema.fields if f.name != html_column]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, html_column):
            texts = pa.array([extract(x) for x in part.column(html_column).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in fields), texts], [*(f.name for f in fields), name])

    return kept.mapInArrow(add, StructType([*fields, StructField(name, StringType())]))
