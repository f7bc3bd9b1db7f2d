"""Main text of web pages, by the consensus of each host's pages.

Every page's containers are scored by the text in them. Their paths of tag and
class names, with digits generalised, collect votes per host, and the winning
path says where the host keeps its articles. Pages without it use their own best container.
Headings, leads and other text around that container belong to the article too,
unless they are boilerplate: marked as such, or mostly links.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import work_dir

TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>")
CLASS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
UNSEEN = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)\b", re.I)
RAW = set("script style noscript template textarea title svg iframe object select".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
HOLDERS = set("body main article section div td".split())
BLOCKS = HOLDERS | set("html head p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tr th thead tbody tfoot pre blockquote figure figcaption hr nav header footer aside form address details summary center".split())
DROPPED = set("head nav footer aside form button dialog menu".split())
ASIDE = set("ad ads advert advertisement advertisements banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header login menu nav navbar navigation newsletter notice pager pagination popup promo related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
MAIN = set("article content main post story entry".split())


def _scan(page: str) -> Iterator[tuple[str, str, str]]:
    """('text', text, ''), ('open', tag, attributes) and ('close', tag, '') in page order."""
    at, size = 0, len(page)
    while at < size:
        start = page.find("<", at)
        if start < 0:
            start = size
        if start > at:
            yield "text", page[at:start], ""
        if start == size:
            return
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = size if end < 0 else end + 3
        elif m := TAG.match(page, start):
            tag, at = m[2].lower(), m.end()
            if m[1]:
                yield "close", tag, ""
            elif tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                at = end.end() if end else size
            else:
                yield "open", tag, m[3]
        elif page.startswith(("<!", "<?", "</"), start):
            end = page.find(">", start)
            at = size if end < 0 else end + 1
        else:
            yield "text", "<", ""
            at = start + 1


def hidden(attributes: str) -> bool:
    """Whether a tag with these attributes isn't shown."""
    if not re.search("hidden|display", attributes, re.I):
        return False
    named = {a.lower(): x or y or z for a, x, y, z in ATTRIBUTE.findall(attributes)}
    return "hidden" in named or named.get("aria-hidden", "").strip().lower() == "true" or bool(UNSEEN.search(named.get("style", "")))


def blocks(page: str | None) -> list[tuple[tuple[str, ...], str, int]]:
    """(paths of the containers around it, text, letters in links) per text block."""
    found, parts, linked = [], [], 0
    stack: list[tuple[str, str, bool]] = [("", "", False)]  # tag, path, whether it is left out

    def end() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append((tuple(p for t, p, _ in stack if t in HOLDERS), text, linked))
        parts, linked = [], 0

    for kind, what, more in _scan(page or ""):
        if kind == "text":
            if not stack[-1][2]:
                parts.append(what)
                linked += len(what.strip()) * any(t == "a" for t, _, _ in stack[-4:])
            continue
        if what in BLOCKS:
            end()
        elif what == "br":
            parts.append(" ")
        if kind == "close":
            k = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == what), 0)
            if k and not (what not in HOLDERS and any(t in HOLDERS for t, _, _ in stack[k + 1 :])):
                del stack[k:]
        elif what not in VOID:
            if what in BLOCKS:  # a block ends an open paragraph; an item ends the one before
                for k in range(len(stack) - 1, 0, -1):
                    if stack[k][0] == "p" or stack[k][0] == what in ("li", "dt", "dd", "td", "tr", "th"):
                        del stack[k:]
                        break
                    if stack[k][0] in HOLDERS or stack[k][0] in ("ul", "ol", "table"):
                        break
            named = {a.lower(): (x or y or z).lower() for a, x, y, z in CLASS.findall(more)}
            names = set(re.findall(r"[a-z]+", " ".join(named.values())))
            inside = any(t in ("article", "main") for t, _, _ in stack)
            out = stack[-1][2] or what in DROPPED or what == "header" and not inside
            out = out or what not in ("html", "body", "article", "main") and bool(names & ASIDE) and not names & MAIN
            out = out or hidden(more)
            name = ".".join([what, *sorted(re.sub(r"\d+", "#", named.get("class", "")).split())])
            stack.append((what, f"{stack[-1][1]}>{name}" if what in BLOCKS else stack[-1][1], out))
    end()
    return found


def best_path(found) -> tuple[str, float]:
    """The innermost container that holds nine tenths of the page's text, and its text's length."""
    score: dict[str, float] = {}
    for paths, text, linked in found:
        for p in set(paths):
            score[p] = score.get(p, 0) + max(0, len(text) - 2 * linked)
    top = max(score.values(), default=0)
    if not top:
        return "", 0.0
    path = max((p for p, s in score.items() if s >= 0.9 * top), key=lambda p: (p.count(">"), p))
    return path, score[path]


def main_text(page: str | None, path: str | None) -> str:
    """All text of the article around ``path``, and the page's other text that isn't mostly links."""
    found = blocks(page)
    if not any(path in paths for paths, _, _ in found):
        path = best_path(found)[0]
    around = next((paths[: paths.index(path) + 1] for paths, _, _ in found if path in paths), ())
    article = next((p for p in reversed(around) if p.rpartition(">")[2].split(".")[0] in ("article", "main")), path)
    return "\n".join(text for paths, text, linked in found if not article or article in paths or len(text) > 2 * linked)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` plus ``text``, the article's blocks joined by line breaks.

    Null and empty pages give an empty text. Pages without a host vote
    together. A host's votes are summed before the shuffle, whatever its size.
    """
    @F.pandas_udf("struct<path:string,score:double>")
    def best(pages: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([best_path(blocks(p)) for p in pages], columns=["path", "score"])

    @F.pandas_udf("string")
    def text(pages: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, q) for p, q in zip(pages, paths, strict=True)], dtype=object)

    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^:/?#]+://([^/?#]+)", 1)), F.lit(""))
    votes = pages.select(host.alias("_host"), best("html").alias("b")).filter("b.score > 0").groupBy("_host", "b.path").agg(F.count(F.lit(1)).alias("n"))
    won = votes.groupBy("_host").agg(F.max_by("path", F.struct("n", "path")).alias("_path"))
    folder = work_dir(pages.sparkSession, "host-paths")  # written, so that the join knows its size
    won.write.parquet(folder)
    joined = pages.withColumn("_host", host).join(pages.sparkSession.read.parquet(folder), "_host", "left")
    return joined.withColumn("text", text("html", "_path")).drop("_host", "_path")


def page_text(spark, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
