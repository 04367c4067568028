"""DuckDB SQL for the step in :mod:`tariffmill.plans.steps.pages` that needs no page content."""

CHAPTER_FROM_URL = "SELECT page_id, url, right(url, 6)[:2] AS chapter FROM tariff_pages"
