"""The main text of web pages by wrapper induction.

Pages of one host come from one template.  A few pages of each host with
different articles are aligned by simple tree matching: text blocks that stay
the same in all of them, and that most of all the host's different articles
have, belong to the template; the rest are slots with content.  Every page of
the host then gives the blocks of its article that aren't the template's.
Copies of an article count once, however many pages of a host they fill.
Menus, footers, adverts, forms, comments and the like are left out by their
elements and class names too, which also serves hosts with fewer than four
different articles: what so few share may be their content, so they get no
template.

White space inside a block becomes one space and blocks are joined by a line
feed.  A null or empty page has an empty text, an empty table gives an empty
result, and rows that repeat a ``page_id`` each give a row.  Hosts with a large share of
all pages cost no more than others to learn, and their pages aren't gathered.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careerlens.llm.html_tree import Element, constant_texts, main_blocks, parse_page
from careerlens.llm.tables import load_pages, staged

#: Different articles per host that are aligned, and how many a template needs.
MODEL_PAGES = 6
LEAST_PAGES = 4
#: An article is known by its blocks of at least this share of the longest one's
#: length, as copies may differ in a title or an advert.
LONG_BLOCK = 0.25


def block_key(block: Element) -> str:
    """Names a block by its place in the page and its text."""
    return hashlib.blake2b(block.path + block.text.encode("utf-8", "replace"), digest_size=12).hexdigest()


def induce_template(pages: list[str]) -> list[str]:
    """Keys of the blocks that all of a host's model pages share."""
    trees = [parse_page(html) for html in pages]
    if len(trees) < LEAST_PAGES:
        return []
    first, constant = trees[0], None
    for other in trees[1:]:
        same = {id(block): block for block in constant_texts(first, other)}
        constant = same if constant is None else {k: v for k, v in constant.items() if k in same}
    return sorted({block_key(block) for block in constant.values()})


def name_article(blocks: list[Element]) -> str | None:
    """The same name for copies of an article; None without text."""
    least = LONG_BLOCK * max((len(b.text) for b in blocks), default=0)
    text = "\n".join(b.text for b in blocks if len(b.text) >= least)
    return hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=12).hexdigest() if text else None


def host_templates(pages: DataFrame, read: DataFrame) -> DataFrame:
    """``host`` and ``template`` (block keys) for each host that has one.

    ``pages`` has ``page_id``, ``host`` and ``html``, ``read`` the pages'
    ``article`` and ``blocks``.  Model pages are those with the smallest
    hashes among a host's different articles, so any run picks the same.
    """

    @F.pandas_udf("array<string>")
    def induce_templates(all_models: pd.Series) -> pd.Series:
        return pd.Series([induce_template(list(models)) for models in all_models], dtype=object)

    articles = read.filter("article is not null").groupBy("host", "article").agg(F.min("page_id").alias("page_id"))
    place = F.row_number().over(Window.partitionBy("host").orderBy(F.xxhash64("article"), "article"))
    models = staged(articles.withColumn("place", place).filter(F.col("place") <= MODEL_PAGES)
                    .select("host", "page_id", "place"), "model-pages")
    shared = pages.join(models, ["host", "page_id"]).groupBy("host").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("place", "html"))), lambda p: p["html"]).alias("models")
    ).select("host", F.explode(induce_templates("models")).alias("key"))
    # A block that the model pages share by chance isn't in most articles.
    spread = read.select("host", "article", F.explode("blocks.key").alias("key")).join(
        staged(shared, "shared-blocks"), ["host", "key"]).distinct().groupBy("host", "key").agg(
        F.count("*").alias("n"))
    return spread.join(articles.groupBy("host").agg(F.count("*").alias("n_articles")), "host").filter(
        2 * F.col("n") > F.col("n_articles")).groupBy("host").agg(F.collect_list("key").alias("template"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` per page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored.  Pages without a host in their address share one template.
    """

    @F.pandas_udf("struct<article:string,blocks:array<struct<key:string,text:string>>>")
    def read_page(htmls: pd.Series) -> pd.DataFrame:
        """Each page's article and the blocks of its main text."""
        pages = [main_blocks(parse_page(html)) for html in htmls]
        return pd.DataFrame({"article": [name_article(blocks) for blocks in pages],
                             "blocks": [[(block_key(b), b.text) for b in blocks] for blocks in pages]}, dtype=object)

    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^/]*//([^/?#]+)", 1)), F.lit(""))
    placed = pages.select("page_id", "url", "html", host.alias("host"))
    read = staged(placed.select("page_id", "url", "host", read_page("html").alias("page")).select(
        "page_id", "url", "host", "page.*"), "page-blocks")
    templates = staged(host_templates(placed, read), "host-templates")
    own = F.filter("blocks", lambda b: ~F.coalesce(F.array_contains("template", b["key"]), F.lit(False)))
    return read.join(templates, "host", "left").select(
        "page_id", "url", F.array_join(F.transform(own, lambda b: b["text"]), "\n").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_pages(load_pages(spark, tables_dir))
