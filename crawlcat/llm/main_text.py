"""Main text of web pages, by classifying blocks in two passes.

A page is cut into blocks at block-level tags.  Stop-word density, length, link
density and the containers around a block decide the clear cases; where a text's
language has no stop words here, or uses few, its sentences do.  Blocks too
short or too odd to tell take the label of the nearest decided block, first of
all within their own section of the page.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from crawlcat.llm.rows import map_rows
from crawlcat.sources.tables import read_table, spread

#: Frequent function words of the languages in the corpus.
STOP_WORDS = frozenset(
    """
    a an and are as at be by for from had has have he his in is it its not of on or that the their they this to was
    were which with you
    au aux avec ce dans de des du elle en est et il la le les ne par pas plus pour qu que qui se sur un une
    als auch auf aus bei das dem den der des die ein eine einer es für im in ist mit nicht sich sie und von war wie zu
    al como con de del el en es la las lo los más no o para pero por que se son su sus un una y
    """.split()
)
#: A block of at least so many characters can be decided by its words.
LONG = 60
#: Share of stop words from which a long block is prose.
PROSE = 0.15
#: Words from which a long block with few stop words can be prose, and how many of them are written small.
SENTENCE_WORDS = 8
SMALL = 0.5
#: Share of characters inside links above which a block is navigation.
LINKED = 0.5

# The rest of an open tag after its name.  A quote opens a value only right after "=".
_REST = r"""(?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+|["'])*+"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|template|noscript|iframe|svg|select|button|object|math)\b"
    + _REST
    + r">"
    r".*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)"
    rf"(?P<attributes>{_REST})(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"\bhidden\b(?!\s*=\s*[\"']?false)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.IGNORECASE)
_PART = re.compile(r"[a-z]+")
_SENTENCE_END = re.compile(r"[^\W\d_][.!?…;]+[\"'”»)]*(?:\s|\Z)|[。！？।؟۔።]")

# Tags that end the block before them.
_BLOCK_TAGS = frozenset(
    """
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul
    """.split()
)
# Of these, the ones whose nesting is followed.
_CONTAINERS = frozenset(
    "article aside blockquote details dialog div dl figure footer form header main menu nav ol section table ul".split()
)
_BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog".split())
# A class, id or role made of these words marks everything inside as not the article.
_BOILERPLATE_NAMES = frozenset(
    """
    ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent
    contentinfo cookie cookies copyright disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo promoted promotion related replies respond search share sharing sidebar signup social sponsor
    sponsored subscribe toolbar widget
    """.split()
)
# Words that may stand beside them in such a name: "comments-area" is comments, "has-sidebar" no sidebar.
_NEUTRAL_NAMES = frozenset(
    """
    area bar block bottom box button buttons container form global google group holder icons inner items left links list
    main media message module notice outer overlay page panel placeholder posts primary right secondary section site slot
    text top unit wrap wrapper
    """.split()
)
# Parts with prose of their own, which can be longer than the article's.
_OWN_PROSE_TAGS = frozenset("nav footer menu dialog".split())
_OWN_PROSE_NAMES = frozenset(
    """
    ad ads adv advert adverts advertisement advertising comment comments consent contentinfo cookie cookies copyright
    disqus footer gdpr replies respond
    """.split()
)


@dataclass
class Block:
    text: str
    link_share: float
    article: bool
    excluded: bool
    section: int
    listed: bool
    #: Numbers of the containers that exclude the block; 0 is one that does so in any case.
    wrappers: tuple[int, ...] = ()


def _exclusion(tag: str, attributes: str, in_article: bool) -> bool | None:
    """Whether a container is boilerplate: True in any case, None unless it holds the article."""
    if tag in _OWN_PROSE_TAGS:
        return True
    likely = tag in _BOILERPLATE_TAGS or (tag == "header" and not in_article)
    if "=" not in attributes and "hidden" not in attributes:
        return None if likely else False
    if _HIDDEN.search(attributes):
        return True
    if tag not in ("article", "main"):
        for m in _NAMES.finditer(attributes):
            for name in "".join(m.groups("")).lower().split():
                words = set(_PART.findall(name))
                if (marks := words & _BOILERPLATE_NAMES) and words - marks <= _NEUTRAL_NAMES:
                    if marks & _OWN_PROSE_NAMES:
                        return True
                    likely = True
    return None if likely else False


def _readmit(found: list[Block]) -> None:
    """Let blocks be judged by themselves where the containers that exclude them hold the article.

    Such a container has most of the page's prose, or the only article element and
    more prose than stands outside of all excluded containers.  Where an article element
    has text outside of them, only containers within such elements can hold the article.
    """
    if not any(block.wrappers and 0 not in block.wrappers for block in found):
        return
    article_free = any(block.article and not block.wrappers for block in found)
    total = free = 0
    inside: dict[int, int] = {}
    articles: set[int] = set()
    for block in found:
        if 0 in block.wrappers or (article_free and not block.article) or block.link_share > LINKED or not _is_prose(block.text):
            continue
        size = len(block.text)
        total += size
        if not block.wrappers:
            free += size
        for wrapper in block.wrappers:
            inside[wrapper] = inside.get(wrapper, 0) + size
            if block.article:
                articles.add(wrapper)
    admitted = {
        wrapper
        for wrapper, size in inside.items()
        if 2 * size > total or (wrapper in articles and not article_free and size > free)
    }
    for block in found:
        block.excluded = not admitted.issuperset(block.wrappers)


def blocks(page: str) -> list[Block]:
    """The page's non-empty blocks, in order, with what is known about each."""
    found: list[Block] = []
    # Open containers: tag, inside an article, excluding containers, section number.
    stack: list[tuple[str, bool, tuple[int, ...], int]] = [("", False, (), 0)]
    pieces: list[str] = []
    linked = breaks = sections = 0
    in_link = listed = False

    def end_block() -> None:
        nonlocal linked, breaks
        if pieces:
            text = " ".join("".join(pieces).split())
            if text:
                _, article, wrappers, section = stack[-1]
                share = linked / max(sum(map(len, pieces)), 1)
                found.append(Block(text, share, article, bool(wrappers), section, listed, wrappers))
            pieces.clear()
        linked = breaks = 0

    def add(text: str) -> None:
        nonlocal linked, breaks
        if text:
            text = html.unescape(text) if "&" in text else text
            pieces.append(text)
            linked += len(text) if in_link else 0
            if not text.isspace():
                breaks = 0

    done = 0
    for m in _TOKEN.finditer(page):
        add(page[done : m.start()])
        done = m.end()
        if (tag := m["tag"]) is None:
            continue
        tag, closing = tag.lower(), bool(m["close"])
        if tag == "a":
            in_link = not closing
        elif tag == "br":
            breaks += 1
            if breaks > 1:
                end_block()
            else:
                pieces.append(" ")
        elif tag in _BLOCK_TAGS:
            end_block()
            listed = tag == "li" and not closing
            if tag in _CONTAINERS:
                if not closing:
                    _, article, wrappers, section = stack[-1]
                    excluded = False if 0 in wrappers else _exclusion(tag, m["attributes"], article)
                    if tag in ("article", "main", "section") or excluded is not False:
                        sections += 1
                        section = sections
                    if excluded is not False:
                        wrappers = (0,) if excluded else (*wrappers, section)
                    stack.append((tag, article or tag in ("article", "main"), wrappers, section))
                elif any(tag == name for name, *_ in stack):
                    while stack.pop()[0] != tag:
                        pass
    add(page[done:])
    end_block()
    _readmit(found)
    return found


def _is_prose(text: str) -> bool:
    if len(text) < LONG:
        return False
    words = [w.strip(".,;:!?\"'()") for w in text.lower().split()]
    return sum(w in STOP_WORDS for w in words) >= PROSE * len(words) or _has_sentences(text)


def _has_sentences(text: str) -> bool:
    """Whether a long text is made of sentences, judged without knowing its language.

    Menus, lists of names and tables lack full stops or are written with capitals.
    Scripts without spaces count by their characters.
    """
    if not _SENTENCE_END.search(text):
        return False
    words = [w for w in text.split() if w[0].isalpha()]
    spaced = len(text) < 20 * len(text.split())
    small = sum(w[0] == w[0].lower() for w in words)
    return small >= SMALL * len(words) and (len(words) >= SENTENCE_WORDS or not spaced)


def _decide(block: Block) -> bool | None:
    """First pass: True for article text, False for the rest, None if it can't be told."""
    if block.excluded:
        return False
    if block.link_share > LINKED and (block.listed or not block.article):
        return False
    return True if _is_prose(block.text) else None


def classify(found: list[Block]) -> list[bool]:
    """Second pass: undecided blocks take the label of the nearest decided one.

    Blocks of the same section come first, the earlier one on a tie.  Where a
    section has none, an article's blocks are kept; elsewhere the whole page's
    decided blocks that aren't excluded count, and without any the block is dropped.
    """
    first = [_decide(block) for block in found]
    labels = [bool(label) for label in first]
    inside: dict[int, list[int]] = {}
    for i, (block, label) in enumerate(zip(found, first)):
        if label is not None and not block.excluded:
            inside.setdefault(block.section, []).append(i)
            inside.setdefault(-1, []).append(i)
    place: dict[int, int] = {}
    for i, (block, label) in enumerate(zip(found, first)):
        if label is None:
            group = block.section if block.section in inside else -1
            if group == -1 and block.article:
                labels[i] = True
                continue
            decided = inside.get(group, [])
            at = place.get(group, 0)
            while at < len(decided) and decided[at] < i:
                at += 1
            place[group] = at
            near = [j for j in decided[max(at - 1, 0) : at + 1]]
            labels[i] = bool(near) and bool(first[min(near, key=lambda j: (abs(j - i), j))])
    return labels


def main_text(page: str | None) -> str:
    """The page's article text: blocks in page order, one line each; empty if there is none."""
    found = blocks(page or "")
    return "\n".join(block.text for block, keep in zip(found, classify(found)) if keep)


def extract_pages(df: DataFrame, source: str = "html") -> DataFrame:
    """Replace the ``source`` column by ``text``, the page's main text; other columns stay."""
    others = [c for c in df.columns if c not in (source, "text")]
    fields = type(df.schema)([*df.select(*others).schema]).add("text", "string")
    return map_rows(df.select(source, *others), fields, lambda: lambda page, *row: [(*row, main_text(page))])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    pages = spread(read_table(spark, data_dir, "pages"), key="page_id").select("html", "page_id", "url")
    return extract_pages(pages).selectExpr("page_id", "url", "text", "cast(length(text) as long) as n_chars")
