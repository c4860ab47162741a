import os

import pytest

from helpers import assert_same, duck
from sitelens.plans import forms, icons, menus, pages, shared

CASES = [
    (forms, "fill_form_placeholders", forms.FILL_FORM_PLACEHOLDERS_SQL),
    (forms, "strip_form_placeholders", forms.STRIP_FORM_PLACEHOLDERS_SQL),
    (forms, "form_posts_clean", forms.FORM_POSTS_CLEAN_SQL),
    (forms, "placeholder_rate_daily", forms.PLACEHOLDER_RATE_DAILY_SQL),
    (forms, "form_cleaning_report", forms.FORM_CLEANING_REPORT_SQL),
    (pages, "crawl_fetch_quality", pages.CRAWL_FETCH_QUALITY_SQL),
    (icons, "svg_data_uri", icons.SVG_DATA_URI_SQL),
    (icons, "rewrite_class_lists", icons.REWRITE_CLASS_LISTS_SQL),
    (menus, "pin_menu_entries_last_first", menus.PIN_MENU_ENTRIES_LAST_FIRST_SQL),
    (menus, "pin_menu_entries_stable", menus.PIN_MENU_ENTRIES_STABLE_SQL),
    (menus, "menu_head_entries", menus.MENU_HEAD_ENTRIES_SQL),
    (shared, "document_svg_encode", shared.DOCUMENT_SVG_ENCODE_SQL),
    (shared, "urgent_orders_first", shared.URGENT_ORDERS_FIRST_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, mod, name, sql):
    d = os.path.join(data_root, folder)
    assert_same(getattr(mod, name)(spark, d), duck(d), sql)
