import random

import pytest

from blotter.llm.queries import URL_RULES, url_verdicts
from blotter.llm.urls import apply_url_rules
from tests.llm.corpus import assert_matches_sql, with_clashing_columns
from tests.support import assert_same_rows, get_query_plan, make_df_from_tuples


def get_url_decisions(spark, pages, rules, **options):
    pages = with_clashing_columns(
        make_df_from_tuples(spark, "page_id long, url string", *pages)
    )
    rules = make_df_from_tuples(
        spark, "verdict string, host string, path string", *rules
    )
    return apply_url_rules(pages, rules, **options).drop("url")


def test_verdicts_match_expected_values(spark, any_size):
    long_host = "a." * 5000 + "net"
    long_path = "/fr/" + "x/" * 50_000
    cases = {
        None: ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://Example.COM/en/a?b#c": (
            "example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        "x://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://É.example.com/EN/": ("É.example.com", "/EN/", "com/", "allow"),
        "http://a.org?to=http://b.net/es/": ("a.org", "", None, "allow"),
        "://net/es/\n": ("net", "/es/\n", "net/es/", "block"),
        f"http://{long_host}{long_path}": (long_host, long_path, "net/fr/", "block"),
    }
    pages = [
        *enumerate(cases),
        (None, None),
        (3, None),
        *[(3, "://net/es/\n")] * 10_001,
    ]
    assert_same_rows(
        get_url_decisions(spark, pages, URL_RULES),
        [(n, *cases[url]) for n, url in pages],
    )


@pytest.mark.parametrize("prefix_bytes", [1, 8])
def test_many_rules_match_brute_force_despite_hash_collisions(spark, prefix_bytes):
    rng = random.Random(0)

    def generate_host_and_path(max_length: int) -> tuple[str, str]:
        host = ".".join(rng.choices("abc", k=rng.randint(1, max_length)))
        return host, "/" + "".join(rng.choices("x/", k=rng.randint(0, max_length)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3)) for _ in range(150)
    ]
    url_parts = [generate_host_and_path(5) for _ in range(400)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
            for verdict, suffix, prefix in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        expected.append((page_id, host, path, rule, verdict))
    pages = [
        (page_id, f"http://{host}{path}")
        for page_id, (host, path) in enumerate(url_parts)
    ]
    actual_df = get_url_decisions(
        spark, pages, rules, default="block", prefix_bytes=prefix_bytes
    )
    assert_same_rows(actual_df, expected)


def test_handles_malformed_rules_and_empty_inputs(spark):
    malformed_rules = [
        ("block", "B", None),
        ("block", None, "/"),
        (None, "a.b", "/"),
        ("maybe", "a.b", "/"),
    ]
    pages = [(1, "http://a.b/")]
    assert_same_rows(
        get_url_decisions(spark, pages, malformed_rules),
        [(1, "a.b", "/", "b", "block")],
    )
    assert_same_rows(
        get_url_decisions(spark, pages, []), [(1, "a.b", "/", None, "allow")]
    )
    assert_same_rows(get_url_decisions(spark, [], malformed_rules), [])


def test_url_verdicts_match_sql_without_reading_html(spark, typical_data):
    verdicts_df = url_verdicts(spark, typical_data)
    assert_matches_sql(verdicts_df, typical_data, "url_verdicts")
    assert "html" not in get_query_plan(
        verdicts_df
    ) and "NestedLoop" not in get_query_plan(verdicts_df)
