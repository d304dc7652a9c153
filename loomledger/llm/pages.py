"""Main text of web pages by the paths their host agrees on.

A page is read as blocks of text, each with the path of containers around it
(tag and first class, digits generalised). Every page votes for the container
that holds its article. What most pages that have a path vote for is an article
path of the host, and each page gives the text below that one of them which holds
most. So a page whose article is shorter than its surroundings still gives the
article, and so do pages of different templates on one host.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from loomledger.session import materialize
from loomledger.sources.tables import read_table

# Comments, declarations, tags with their attributes, and elements whose content is no text.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|template|noscript|iframe|svg|select|textarea|title)\b.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<[!?][^>]*(?:>|\Z)|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_DIGITS = re.compile(r"\d+")

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = frozenset("article body div main section table tbody td tr center blockquote ul ol dl".split())
LEFT_OUT = frozenset("nav footer aside form button menu dialog head".split())
# Words in a class, id or role that mark what is not part of an article.
NOISE = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies "
                  "disqus footer form login masthead menu modal nav navbar navigation newsletter notice notices popup promo "
                  "related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget "
                  "complementary contentinfo consent gdpr signup search pagination pager".split())


# Last words of names that say no more than that an element holds something.
GROUPS = frozenset("area bar block box container content inner item items list section wrap wrapper".split()) | {""}
# First words of names that describe an element by what it has or is filed under, not by what it is.
DESCRIBING = frozenset("has with without no category tag".split())
# An element with this share of a page's text is no noise, whatever its name: little else could be the article.
NEARLY_ALL = 0.9
# For names that only contain a word of noise, as search-story does, most of the text is enough.
MOST = 0.5
# Paths with at least this share of a host's votes are tried on its pages.
MIN_VOTES = 0.01


def _noise_limit(tag: str, names: list[str], inside_article: bool) -> float:
    """The share of the page's text from which an element of these names belongs to the article; 0 if it always may."""
    if tag in ("article", "main", "body"):
        return 0.0
    noise = NOISE if inside_article else NOISE | {"header"}
    limit = 0.0
    for token in (token for name in names for token in name.split()):
        words = re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", token).lower())
        if len(words) == 1 and words[0] in noise:
            return NEARLY_ALL
        if words[0] not in DESCRIBING and not noise.isdisjoint(words):
            # The last word says what the element is: a comment-list or a story-footer is noise for sure.
            limit = max(limit, NEARLY_ALL if words[-1] in noise or words[-1] in GROUPS else MOST)
    return limit


def read_blocks(page: str | None) -> list[tuple[str, str]]:
    """(container path, text) of a page's blocks in page order, without what never belongs to an article."""
    page = page or ""
    found: list[tuple[str, str, tuple[tuple[int, float], ...]]] = []
    # Tag, path, whether it is left out, and the elements around it that are named as noise, with their limits.
    open_tags: list[tuple[str, str, bool, tuple[tuple[int, float], ...]]] = [("", "", False, ())]
    text: list[str] = []

    def close_block() -> None:
        block = " ".join(html.unescape("".join(text)).split())
        if block and not open_tags[-1][2]:
            found.append((open_tags[-1][1], block, open_tags[-1][3]))
        text.clear()

    at = 0
    for markup in _MARKUP.finditer(page):
        text.append(page[at:markup.start()])
        at = markup.end()
        tag = (markup["tag"] or "").lower()
        if not tag or tag in INLINE:
            continue
        close_block()
        if markup["end"]:
            depth = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == tag), 0)
            if depth:
                del open_tags[depth:]
        elif tag not in VOID:
            _, path, out, named = open_tags[-1]
            names = [a or b or c for a, b, c in _NAMES.findall(markup["attributes"])]
            inside = "/article" in path or "/main" in path
            out = out or tag in LEFT_OUT or tag == "header" and not inside
            if not out and (limit := _noise_limit(tag, names, inside)):
                named += ((at, limit),)
            if tag in CONTAINERS or out or named != open_tags[-1][3]:
                name = _DIGITS.sub("0", names[0].split()[0].lower()) if names and names[0].split() else ""
                open_tags.append((tag, f"{path}/{tag}{'.' + name if name else ''}", out, named))
    text.append(page[at:])
    close_block()
    sizes: Counter[tuple[int, float]] = Counter()
    for _, block, named in found:
        sizes.update(dict.fromkeys(named, len(block)))
    whole = sum(len(block) for _, block, _ in found)
    return [(path, block) for path, block, named in found if all(sizes[element] >= element[1] * whole for element in named)]


def _sizes(blocks: list[tuple[str, str]]) -> Counter[str]:
    """Characters of text below each container path; the whole page under the empty path."""
    sizes: Counter[str] = Counter()
    for path, block in blocks:
        parts = path.split("/")
        for depth in range(1, len(parts) + 1):
            sizes["/".join(parts[:depth])] += len(block)
    return sizes


def _own_path(sizes: Counter[str]) -> str:
    enough = 0.6 * sizes[""]
    marked = [p for p in sizes if sizes[p] >= enough and p.rpartition("/")[2].partition(".")[0] in ("article", "main")]
    if marked:
        return min(marked, key=lambda path: path.count("/"))
    path = max((p for p in sizes if sizes[p] >= enough), key=lambda path: path.count("/"))
    # The innermost container of most text may lack heading, lead or sister sections. They stand in the elements around it, below the body.
    while (outer := path.rpartition("/")[0]) and outer.rpartition("/")[2].partition(".")[0] != "body":
        path = outer
    return path


def article_path(page: str | None) -> str | None:
    """The path of the container that looks most like the page's article; None without text."""
    sizes = _sizes(read_blocks(page))
    return _own_path(sizes) if sizes else None


def article_text(page: str | None, paths: list[str] | None) -> str:
    """The page's article, one block per line: what lies below that one of ``paths`` which holds most text.

    If the page has text below none of them, its own best container is taken.
    """
    blocks = read_blocks(page)
    if not blocks:
        return ""
    sizes = _sizes(blocks)
    way = max([] if paths is None else paths, key=lambda path: sizes[path], default=None)
    way = way if way is not None and sizes[way] else _own_path(sizes)
    return "\n".join(block for path, block in blocks if path == way or path.startswith(way + "/"))


@F.pandas_udf(ArrayType(StructType([StructField("path", StringType()), StructField("voted", BooleanType())])))
def _ballots(pages: pd.Series) -> pd.Series:
    """All container paths of each page, and which of them it votes for."""
    found = []
    for page in pages:
        sizes = _sizes(read_blocks(page))
        own = _own_path(sizes) if sizes else None
        found.append([(path, path == own) for path in sizes])
    return pd.Series(found, dtype=object)


@F.pandas_udf(StringType())
def _article_texts(pages: pd.Series, paths: pd.Series) -> pd.Series:
    return pd.Series([article_text(page, ways) for page, ways in zip(pages, paths)], dtype=object)


def _host(url: Column) -> Column:
    return F.coalesce(F.lower(F.try_parse_url(url, F.lit("HOST"))), F.lit(""))


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, paths): the container paths that hold the article wherever they occur on a host, most votes first.

    At least half of the pages that have such a path vote for it. So the text
    beside a short article, which no other page takes for one, does not count.
    Paths with less than one in a hundred votes are left out, so a host has at
    most a hundred.
    """
    ballots = pages.select(_host(F.col("url")).alias("host"), F.explode(_ballots("html")).alias("on"))
    counted = ballots.groupBy("host", "on.path").agg(F.count_if("on.voted").alias("votes"), F.count("*").alias("pages"))
    all_votes = F.sum("votes").over(Window.partitionBy("host"))
    chosen = counted.withColumn("all", all_votes).where((2 * F.col("votes") >= F.col("pages")) & (F.col("votes") >= MIN_VOTES * F.col("all")))
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("votes")).alias("votes"), "path")))
    return chosen.groupBy("host").agg(ordered.getField("path").alias("paths"))


def extract_articles(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for each row of ``pages`` (page_id, url, html).

    NULL and empty pages, and pages without text, give an empty text. Pages
    whose url has no host are taken together.
    """
    # Stored, so that its small size is known before the pages are joined.
    winners = materialize(host_paths(pages)).withColumnRenamed("host", "of")
    joined = pages.select("page_id", "url", "html").join(winners, _host(F.col("url")) == F.col("of"), "left")
    return joined.select("page_id", "url", _article_texts("html", "paths").alias("text"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = extract_articles(read_table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
