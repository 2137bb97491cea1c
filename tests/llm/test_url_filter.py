"""Tests for URL rules and path templates. All URLs are synthetic."""

import pytest

from creditloom.llm.jobs import URL_RULES, url_verdicts
from creditloom.llm.url_filter import Rule, TemplateSettings, classify_urls
from tests.building import create_df, read_source_records
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.llm.corpus import with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, is_bad boolean"


@pytest.fixture(scope="module")
def learned(spark):
    """Return the verdict and template for each URL in a small labelled crawl."""
    labels = {}
    for n, slug in enumerate("abcdefghijklmnopqrst"):
        labels |= {
            f"a.test/{section}/{n}.html": n == 0
            for section in ("news", "sport", "arts")
        }
        labels |= {f"b.test/blog/{slug}": False, f"b.test/promo/{slug}": n > 0}
        labels |= {f"b.test/fresh/{n}": None}
        labels |= {f"c.test/{slug}/win": True, f"c.test/{slug}/faq": False}
    labels |= {"d.test/one": True, "b.test/promo/unseen": None, "a.test/promo/x": None}
    labels |= {f"e.test/{n}e4567e8-e89b-12d3-a456-426614174000": None for n in range(5)}
    rows = [
        (n, f"http://{url}", label) for n, (url, label) in enumerate(labels.items())
    ]
    classified_df = classify_urls(
        create_df(spark, PAGE_SCHEMA, rows), [Rule("allow", "b.test", "/promo/c")]
    )
    assert "Python" not in get_physical_plan(classified_df)
    return {
        row.host + row.path: (row.verdict, row.template)
        for row in classified_df.collect()
    }


def test_merges_similarly_labelled_branches_and_replaces_numbers_with_placeholders(
    learned,
):
    assert learned["a.test/news/0.html"] == ("allow", "/*/{n}.html")
    assert learned["a.test/arts/7.html"] == ("allow", "/*/{n}.html")
    assert learned["e.test/1e4567e8-e89b-12d3-a456-426614174000"] == ("allow", "/{id}")


def test_blocks_entire_bad_branch_only_on_its_host(learned):
    assert (
        learned["b.test/promo/a"]
        == learned["b.test/promo/unseen"]
        == ("block", "/promo/*")
    )
    assert learned["b.test/blog/a"] == ("allow", "/blog/*")
    assert learned["b.test/fresh/1"] == ("allow", "/fresh/{n}")
    assert learned["a.test/promo/x"][0] == "allow"


def test_merges_subtrees_of_variable_segments(learned):
    assert learned["c.test/k/win"] == ("block", "/*/win")
    assert learned["c.test/k/faq"] == ("allow", "/*/faq")


def test_single_bad_label_does_not_block_and_rules_override_templates(learned):
    assert learned["d.test/one"][0] == "allow"
    assert learned["b.test/promo/c"] == ("allow", "/promo/*")


def test_distinguishes_branches_at_any_depth(spark):
    short_path = "/a/b/c/d/e/f"
    long_path = "/x" * 2000
    groups = [
        (f"a.test{short_path}/casino", 50, True, "block", f"{short_path}/casino/{{n}}"),
        (f"a.test{short_path}/news", 50, False, "allow", f"{short_path}/news/**"),
        (f"b.test{long_path}/casino", 10, True, "block", f"{long_path}/casino/{{n}}"),
        (f"b.test{long_path}/fresh", 10, None, "allow", f"{long_path}/fresh/**"),
        (f"c.test{long_path}", 3, True, "block", "/*" * 2001),
        (f"c.test{short_path}", 1, False, "allow", "/*" * 7),
    ]
    cases = [
        (f"http://{prefix}/{n}", *rest)
        for prefix, url_count, *rest in groups
        for n in range(url_count)
    ]
    classified_df = classify_urls(
        create_df(spark, PAGE_SCHEMA, [(n, *case[:2]) for n, case in enumerate(cases)])
    )
    expected = [(n, *case[2:]) for n, case in enumerate(cases)]
    assert_rows_equal(classified_df.select("page_id", "verdict", "template"), expected)


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark):
    deep_path = "/es" + "/x1" * 20_000
    cases = [
        (
            "X://WWW.Example.COM/en/A?/",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        (
            "x://m.example.com/en/#a",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("x://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("x://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("x://example.com", "example.com", "", None, "allow"),
        ("x://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        ("x://net/fr/a\nb", "net", "/fr/a\nb", "net/fr/", "block"),
        ("x://É.net?u=y://b.net/es/", "É.net", "", None, "allow"),
        (f"://a.net{deep_path}", "a.net", deep_path, "net/es/", "block"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    indexed_cases = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages_df = create_df(
        spark, PAGE_SCHEMA, [(n, case[0], None) for n, case in indexed_cases]
    )
    classified_df = classify_urls(
        with_conflicting_columns(pages_df), URL_RULES, TemplateSettings(max_depth=1)
    )
    assert_rows_equal(
        classified_df.select(classified_df.columns[:5]),
        [(n, *case[1:]) for n, case in indexed_cases],
    )


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(create_df(spark, PAGE_SCHEMA, []), URL_RULES).collect() == []


def test_job_classifies_every_page(spark, medium_dir):
    urls = {
        page["page_id"]: page["url"]
        for page in read_source_records(medium_dir, "pages")
    }
    rows = url_verdicts(spark, medium_dir).collect()
    verdicts = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    assert sorted(row.page_id for row in rows) == sorted(urls)
    for row in rows:
        assert f"://{row.host}{row.path}" in urls[row.page_id]
        assert row.verdict == verdicts.get(
            row.rule, "block" if row.purity >= 0.7 else "allow"
        )
