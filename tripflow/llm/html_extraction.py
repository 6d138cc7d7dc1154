"""Extract the main content of web pages using per-host consensus on DOM paths."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.corpus import join_lookup, sanitize_utf8
from tripflow.llm.html_page import Page
from tripflow.llm.tasks import annotate, to_object_array
from tripflow.operators.joins import lookup_join
from tripflow.schemas import unique_column_name
from tripflow.scratch import materialize, stashed

MIN_VOTES = 2
MIN_SHARE = 0.2

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]+)"


def extract_main_text(
    pages: DataFrame, min_votes: int = MIN_VOTES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Extract the main content of ``html``, adding ``text``, ``path`` and ``by_consensus`` columns.

    Scoring a page in isolation is unreliable: a long comment thread can outscore a short article.
    Text is therefore taken from the first matching path from :func:`find_consensus_paths`, falling
    back to the page's highest-scoring container. Nested menus, notices, ads, forms, scripts and
    comments are removed, character references are decoded, and whitespace is collapsed.

    Null, empty or boilerplate-only HTML produces empty text. Pages are parsed in full regardless
    of length or depth. A page whose ``url`` is null or has no host is extracted without consensus.
    Duplicate rows are each extracted, and an empty table returns no rows. Other columns pass
    through unless their names collide with an output column.
    """
    paths_col = unique_column_name(pages, "paths")
    consensus = find_consensus_paths(pages, min_votes, min_share).withColumnRenamed(
        "paths", paths_col
    )
    joined = join_lookup(pages, consensus, {"host": _host()}, lookup_join)
    result_schema = "text string, path string, by_consensus boolean"
    return annotate(
        joined, _extract_articles, result_schema, sanitize_utf8("html"), paths_col
    ).drop(paths_col)


def find_consensus_paths(
    pages: DataFrame, min_votes: int = MIN_VOTES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Return the consensus article ``paths`` for each ``host``, by descending vote count.

    Each page votes for the normalised tag and class path of its highest-scoring container. A path
    needs at least ``min_votes`` votes and ``min_share`` of its host's total, which allows multiple
    layouts per host while bounding the number of paths. Ties are broken by path.
    """
    host_pages = pages.select(
        _host().alias("host"), sanitize_utf8("html").alias("html")
    )
    page_paths = annotate(
        host_pages.filter(F.col("host") != ""), _vote_for_paths, "path string", "html"
    )
    with stashed(
        page_paths.dropna(subset="path").groupBy("host", "path").count()
    ) as votes:
        host_totals = votes.groupBy("host").agg(F.sum("count").alias("turnout"))
        threshold = F.greatest(F.lit(min_votes), min_share * F.col("turnout"))
        ranked = F.sort_array(F.collect_list(F.struct(-F.col("count"), "path")))
        consensus = lookup_join(votes, host_totals, ["host"]).filter(
            F.col("count") >= threshold
        )
        return materialize(
            consensus.groupBy("host").agg(ranked.getField("path").alias("paths"))
        )


def _host() -> Column:
    return F.regexp_extract(F.lower(sanitize_utf8("url")), _HOST_PATTERN, 1)


def _vote_for_paths(htmls: pa.Array) -> Iterator[tuple]:
    for html in to_object_array(htmls):
        best = Page(html).best_container()
        yield (best and best.path,)


def _extract_articles(htmls: pa.Array, winners: pa.ListArray) -> Iterator[tuple]:
    for html, paths in zip(to_object_array(htmls), winners.to_pylist()):
        yield _extract_article(Page(html), paths or [])


def _extract_article(page: Page, paths: list[str]) -> tuple[str, str | None, bool]:
    for path in paths:
        if containers := page.containers_at(path):
            return page.text_of(containers), path, True
    best = page.best_container()
    return (page.text_of([best]), best.path, False) if best else ("", None, False)
