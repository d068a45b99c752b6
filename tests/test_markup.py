"""Tests for link and role extraction on synthetic malformed and very long HTML pages."""

import pytest

from earlygame.plans import web_roles

HERO_LINK_HTML = '<a class="heroPickerIconLink" href="/h/One/?x=1&copy=2&amp;y">'
HERO_ROLES_HTML = '<p id="heroBioRoles">Carry - Support</p>'
MALFORMED_HTML_SUFFIXES = {
    "open comment": "<!-- " * 50_000,
    "open quote": '<a href="' + "x" * 500_000,
    "open tags": "<a <p " * 100_000,
    "open paragraphs": "<p>text " * 20_000,
    "open scripts": "<script>" * 50_000,
    "many attributes": "<a " + "b='c' " * 100_000 + ">",
    "stray signs": "< & &#xFFFFFFFFFF; &#; = ' " * 20_000,
    "huge character number": f'<a href="&#{"9" * 5_000};" id="x"><p id="&#{"9" * 5_000};">',
}


@pytest.mark.parametrize("ending", MALFORMED_HTML_SUFFIXES)
def test_extracts_content_before_malformed_html(spark, logs_of, ending):
    pages = [
        {
            "fetch_id": 1,
            "url": "/",
            "html": HERO_LINK_HTML + HERO_ROLES_HTML + MALFORMED_HTML_SUFFIXES[ending],
        }
    ]
    logs_dir = logs_of(index_pages=pages, hero_pages=pages)
    (link,) = web_roles.extract_hero_links(spark, logs_dir).collect()
    assert link.link == "/h/One/?x=1&copy=2&y"
    roles = web_roles.extract_hero_roles(spark, logs_dir).orderBy("role_no").collect()
    assert [row.role for row in roles] == ["Carry", "Support"]


def test_extracts_content_at_end_of_long_page(spark, logs_of):
    pages = [
        {
            "fetch_id": 1,
            "url": "/",
            "html": "<div>filler</div>" * 200_000 + HERO_LINK_HTML + HERO_ROLES_HTML,
        }
    ]
    logs_dir = logs_of(index_pages=pages, hero_pages=pages)
    assert web_roles.extract_hero_links(spark, logs_dir).count() == 1
    assert web_roles.extract_hero_roles(spark, logs_dir).count() == 2
