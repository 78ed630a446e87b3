"""From stored pages to bronze: extract the items of every site, check them and save them."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlake.findings import new_findings_path, save_findings
from slotlake.operators.frames import union_by_name
from slotlake.operators.pages import CAPTURE_COLUMNS, EXTRACTORS, extract_items
from slotlake.operators.quality import missing_fields
from slotlake.plans.ingest import MAIN_SINK, save_items
from slotlake.session import checkpoint
from slotlake.sites import BUILT_IN_SITES, SiteRegistry
from slotlake.sources.store import Store

# The page layouts that each site family uses.
FAMILY_LAYOUTS = {
    "list": ("list", "studio"),
    "card": ("card",),
    "modal": ("modal",),
    "grid": ("grid",),
}

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CaptureResult:
    """The outcome of a capture job.

    Attributes:
        extracted: The items of each layout, under the site's own field names.
        sink: Where they were saved, ``main`` or ``fallback``.
        findings: These tables by name, as stored under ``_findings`` in that sink:
            ``source_yield``, each source's numbers of pages and items, and whether it had any;
            ``missing_fields``, the required fields that some items of a capture lack; and
            ``addresses``, the distinct, non-empty addresses on each source's cards.
            The last two exist for the layouts that they apply to.
    """

    extracted: Mapping[str, DataFrame]
    sink: str
    findings: Mapping[str, DataFrame]


def capture_pages(
    store: Store | None,
    pages: DataFrame,
    family: str | None = None,
    *,
    fallback: str | None = None,
    git_sha: str | None = None,
    sites: SiteRegistry = BUILT_IN_SITES,
) -> CaptureResult:
    """Extract and save the pages of one site ``family``, or of all.

    Broken pages and unknown layouts give no items and stop nothing. Only captures with items get
    a run. See :func:`slotlake.plans.ingest.save_items` for the other arguments.
    """
    if family is not None and family not in FAMILY_LAYOUTS:
        raise ValueError(
            f"Unknown site family {family!r}; choose from {list(FAMILY_LAYOUTS)}"
        )
    layouts = FAMILY_LAYOUTS.get(family, ())
    return capture_layouts(
        store, pages, *layouts, fallback=fallback, git_sha=git_sha, sites=sites
    )


def capture_layouts(
    store: Store | None,
    pages: DataFrame,
    *layouts: str,
    fallback: str | None = None,
    git_sha: str | None = None,
    sites: SiteRegistry = BUILT_IN_SITES,
) -> CaptureResult:
    """Extract and save the pages of the given layouts, or all pages. Each is loaded only once."""
    pages = pages.where(F.col("layout").isin(*layouts)) if layouts else pages
    layouts = layouts or tuple(EXTRACTORS)
    parts = (
        _nest_item_fields(items, layout)
        for layout, items in extract_items(pages, *layouts).items()
    )
    # Both sinks and all findings read the items.
    found = checkpoint(union_by_name(*parts))
    raw = F.coalesce(
        *(F.to_json(layout, {"ignoreNullFields": "false"}) for layout in layouts)
    )
    items = found.withColumn("raw", raw).drop(*layouts)
    sink = save_items(store, items, fallback=fallback, git_sha=git_sha, sites=sites)
    logger.info("Saved the items of %s pages to the %s sink", ", ".join(layouts), sink)
    extracted = {
        layout: found.where(F.isnotnull(layout)).select(
            *CAPTURE_COLUMNS, "pos", f"{layout}.*"
        )
        for layout in layouts
    }

    folder = new_findings_path(store.uri if sink == MAIN_SINK else fallback, "capture")
    findings = {
        "source_yield": save_findings(
            _count_pages_and_items(pages, items), folder, "source_yield"
        )
    }
    if silent := findings["source_yield"].where(~F.col("has_items")).count():
        logger.warning("%d sources gave no items; see %s", silent, folder)
    if "card" in layouts or "grid" in layouts:
        gaps = missing_fields(items.withColumn("id", F.col("page_id")))
        findings["missing_fields"] = save_findings(
            gaps, folder, "missing_fields", logging.WARNING
        )
    if "card" in layouts:
        cards = extracted["card"].where(F.col("address") != "")
        addresses = cards.select("source", "address").distinct()
        findings["addresses"] = save_findings(addresses, folder, "addresses")
    return CaptureResult(extracted, sink, findings)


def _nest_item_fields(items: DataFrame, layout: str) -> DataFrame:
    """A layout's items, with their fields in a struct that is named after the layout."""
    fields = items.drop(*CAPTURE_COLUMNS, "pos").columns
    return items.select(*CAPTURE_COLUMNS, "pos", F.struct(*fields).alias(layout))


def _count_pages_and_items(pages: DataFrame, items: DataFrame) -> DataFrame:
    return (
        union_by_name(
            pages.select("source", "page_id").distinct(), items.select("source", "pos")
        )
        .groupBy("source")
        .agg(F.count("page_id").alias("pages"), F.count("pos").alias("items"))
        .withColumn("has_items", F.col("items") > 0)
    )
