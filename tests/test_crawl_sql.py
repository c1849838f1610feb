"""Crawl-step jobs against SQL statements of their results."""

from __future__ import annotations

import pytest

from feedlake.plans import crawl
from tests.compare import assert_same_rows, sql_frame
from tests.conftest import duck, table_folder

CASES = [
    (crawl.active_groups, crawl.ACTIVE_GROUPS_SQL),
    (crawl.crawl_mode, crawl.CRAWL_MODE_SQL),
    (crawl.scan_groups, crawl.SCAN_GROUPS_SQL),
    (crawl.wall_head, crawl.WALL_HEAD_SQL),
    (crawl.groups_with_new_posts, crawl.GROUPS_WITH_NEW_POSTS_SQL),
    (crawl.new_posts, crawl.NEW_POSTS_SQL),
    (crawl.shift_offsets, crawl.SHIFT_OFFSETS_SQL),
    (crawl.shift_offsets_compat, crawl.SHIFT_OFFSETS_COMPAT_SQL),
    (crawl.backfill_page, crawl.BACKFILL_PAGE_SQL),
    (crawl.initial_high_water, crawl.INITIAL_HIGH_WATER_SQL),
    (crawl.combine_pages, crawl.COMBINE_PAGES_SQL),
    (crawl.cursor_lag, crawl.CURSOR_LAG_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    path = table_folder(folder)
    assert_same_rows(job(spark, path), sql_frame(duck(path), sql))
