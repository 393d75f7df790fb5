"""Product fields, reviews and questions extracted from stored product pages.

Pages are parsed once per row inside ``mapInPandas`` (Arrow batches); everything after the
parse, such as price cleaning and URL completion, is native Spark.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.html import find_elements
from ..functions.text import parse_price_text
from ..session import cut_lineage

DEFAULT_SELECTORS = {"name": "h1.prod-title", "price": "span.total-price", "price_alt": "span.sale-price",
                     "image": "img.prod-image"}
DEFAULT_REVIEW_SELECTORS = {"review": "div.review-content", "qna": "div.qna-body"}

_RAW_SCHEMA = ("page_id bigint, url string, has_html boolean, name_text string, price_texts array<string>, "
               "image_src string")


def _first(els):
    return els[0] if els else None


def _extract_raw(selectors: dict[str, str]):
    def run(batches):
        for pdf in batches:
            rows = []
            for page_id, url, html in zip(pdf["page_id"], pdf["url"], pdf["html"]):
                html = html if isinstance(html, str) else None
                found = find_elements(html, selectors)
                name = _first(found.get("name", []))
                img = _first(found.get("image", []))
                prices = [e["text"] for key in ("price", "price_alt") for e in found.get(key, [])[:1]]
                rows.append((page_id, url, bool(html), name["text"] if name else None, prices,
                             img["attrs"].get("src") if img else None))
            yield pd.DataFrame(rows, columns=["page_id", "url", "has_html", "name_text", "price_texts", "image_src"])
    return run


def product_page_extract(pages: DataFrame, selectors: dict[str, str] | None = None) -> DataFrame:
    """Name, price (or its text), image address and a not_found flag per stored page."""
    sel = {**DEFAULT_SELECTORS, **(selectors or {})}
    raw = pages.select("page_id", "url", "html").mapInPandas(_extract_raw(sel), _RAW_SCHEMA)
    name = F.regexp_replace("name_text", r"^\s+|\s+$", "")
    name = F.when(name != "", name)
    p1 = parse_price_text(F.try_element_at("price_texts", F.lit(1)))
    p2 = parse_price_text(F.try_element_at("price_texts", F.lit(2)))
    price = F.coalesce(p1, p2)
    first_text = F.regexp_replace(F.try_element_at("price_texts", F.lit(1)), r"^\s+|\s+$", "")
    price_text = F.when(price.isNull(), first_text)
    image = F.when(F.col("image_src").startswith("//"), F.concat(F.lit("https:"), "image_src")).otherwise(F.col("image_src"))
    out = raw.select("page_id", "url", name.alias("product_name"), price.alias("price"),
                     price_text.alias("price_text"), image.alias("image_url"))
    missing = (F.col("product_name").isNull() & F.col("price").isNull() & F.col("price_text").isNull()
               & F.col("image_url").isNull())
    return out.withColumn("error", F.when(missing, F.lit("not_found")))


def extract_reviews(pages: DataFrame, selectors: dict[str, str] | None = None) -> DataFrame:
    """Trimmed text of every review and question element, numbered per page and kind."""
    sel = {**DEFAULT_REVIEW_SELECTORS, **(selectors or {})}
    kinds = list(sel)

    def run(batches):
        for pdf in batches:
            rows = []
            for page_id, html in zip(pdf["page_id"], pdf["html"]):
                if not isinstance(html, str) or not html:
                    continue
                found = find_elements(html, sel)
                for kind in kinds:
                    for pos, el in enumerate(found.get(kind, []), start=1):
                        rows.append((page_id, kind, pos, el["text"].strip()))
            yield pd.DataFrame(rows, columns=["page_id", "kind", "position", "text"])
    return pages.select("page_id", "html").mapInPandas(run, "page_id bigint, kind string, position int, text string")


def product_report(pages: DataFrame, selectors: dict[str, str] | None = None, review_selectors: dict[str, str] | None = None) -> DataFrame:
    """One record per url with the fields, reviews and questions of its newest readable page.

    Without a readable page the newest one stands, with its error; of pages fetched at the same time the largest page_id
    counts. Reviews are looked for only in the chosen pages.
    """
    fields = ["page_id", "fetched_at", "product_name", "price", "price_text", "image_url", "error"]
    found = product_page_extract(pages, selectors).join(pages.select("page_id", "fetched_at"), "page_id")
    newest = F.struct(F.col("error").isNull(), F.col("fetched_at"), F.col("page_id"))
    chosen = cut_lineage(found.groupBy("url").agg(F.max_by(F.struct(*fields), newest).alias("_p")).select("url", "_p.*"))
    texts = extract_reviews(pages.join(chosen.select("page_id"), "page_id", "left_semi"), review_selectors)
    of_kind = lambda kind: F.transform(F.array_sort(F.collect_list(F.when(F.col("kind") == kind, F.struct("position", "text")))),
                                       lambda x: F.struct(x["text"].alias("text"))).alias(kind)
    lists = texts.groupBy("page_id").agg(of_kind("review"), of_kind("qna"))
    filled = lambda c, name: F.coalesce(c, F.array().cast("array<struct<text:string>>")).alias(name)
    return chosen.join(lists, "page_id", "left").select(
        "url", "page_id", "fetched_at", "product_name", "price", "price_text", "image_url", filled("review", "reviews"), filled("qna", "qna"), "error")
