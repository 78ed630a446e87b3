"""Queries over the stored timetable pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotlake.operators import pages
from slotlake.plans.capture import capture_pages, capture_layouts
from slotlake.queries.inputs import read
from slotlake.session import new_work_folder
from slotlake.sources.store import Store
from slotlake.tables import BRONZE_WITH_ORIGIN, PAGES


def page_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the timetable elements of each page, with their nesting and visible text."""
    return pages.extract_page_elements(read(spark, data_dir, PAGES))


def resolve_date_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's day headers and resolve them to dates using its layout's rules."""
    headers = pages.extract_date_headers(read(spark, data_dir, PAGES))
    return headers.select("page_id", "pos", "layout", "header", "date")


def _scrape(spark: SparkSession, data_dir: str, layout: str, *fields: str) -> DataFrame:
    result = capture_layouts(
        Store.scratch(spark),
        read(spark, data_dir, PAGES),
        layout,
        fallback=new_work_folder(spark, "fallback"),
    )
    return result.extracted[layout].select("page_id", "pos", "source", *fields)


def scrape_list_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and save classes from list pages, which group them by day."""
    fields = (
        "date",
        "time",
        "class_name",
        "location",
        "availability",
        "booking_status",
    )
    return _scrape(spark, data_dir, "list", *fields)


def scrape_studio_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and save classes from list-site pages that have no occupancy data."""
    return _scrape(
        spark, data_dir, "studio", "type", "time", "location", "status", "date"
    )


def scrape_card_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and save the bookable classes that match the keyword filter on card pages."""
    fields = ("name", "date", "hour", "address", "instructor", "availability")
    return _scrape(spark, data_dir, "card", *fields)


def scrape_modal_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and save classes from Dutch-language modal dialogs."""
    fields = ("date", "time", "capacity", "instructor", "description")
    return _scrape(spark, data_dir, "modal", *fields)


def scrape_grid_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and save classes from weekly grid pages."""
    return _scrape(spark, data_dir, "grid", "week_day", "date", "status", "details")


def capture_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the pages of every site into an empty bronze table and return it."""
    store = Store.scratch(spark)
    capture_pages(store, read(spark, data_dir, PAGES))
    return store.read(BRONZE_WITH_ORIGIN).select(
        "page_id",
        "pos",
        "run_id",
        "source",
        "scraped_at",
        "class_name",
        "instructor",
        "location",
        "start_ts",
        "end_ts",
        "capacity",
        "spots_available",
        "status",
        "raw",
    )


def capture_source_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture every site and report its page and item counts, to detect broken extraction."""
    return capture_pages(Store.scratch(spark), read(spark, data_dir, PAGES)).findings[
        "source_yield"
    ]
