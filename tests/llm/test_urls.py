"""Tests for URL allow and block rules. All URLs are synthetic."""

import random

import pytest

from entloom.frames import literal_table
from entloom.llm import jobs, jobs_sql
from entloom.llm.urls import RULES_SCHEMA, apply_url_rules
from tests.llm.support import table, write_corpus
from tests.support import assert_matches_sql, get_final_plan, rows_of

CASES = [
    (
        "https://A.Example.NET/en/x?q=/de/#top",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    ("https://example.net/EN/x", "example.net", "/EN/x", "net/", "block"),
    ("https://example.net/en", "example.net", "/en", "net/", "block"),
    ("https://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("https://net/", "net", "/", "net/", "block"),
    ("https://example.net", "example.net", "", None, "allow"),
    ("https://example.net?to=/", "example.net", "", None, "allow"),
    ("https://example.net:80/", "example.net:80", "/", None, "allow"),
    ("https://planet/", "planet", "/", None, "allow"),
    (
        "x://É.example.com/de/\n://b.org/fr/",
        "É.example.com",
        "/de/\n://b.org/fr/",
        "example.com/de/",
        "block",
    ),
    ("://x.org/fr/", "x.org", "/fr/", "org/fr/", "allow"),
    (
        "a://" + "a." * 50_000 + "net" + "/b" * 50_000,
        "a." * 50_000 + "net",
        "/b" * 50_000,
        "net/",
        "block",
    ),
    ("example.net/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@pytest.fixture(scope="module")
def odd_pages(spark, tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("pages"),
        pages=[(n, case[0], None) for n, case in enumerate(CASES)],
    )


def test_verdicts_match_hand_computed_cases(spark, odd_pages):
    verdicts_df = jobs.url_verdicts(spark, odd_pages)
    assert rows_of(verdicts_df) == [(n, *case[1:]) for n, case in enumerate(CASES)]
    plan = get_final_plan(verdicts_df)
    assert "html" not in plan and "NestedLoop" not in plan and "Python" not in plan


def test_job_matches_sql(spark, sample_data, odd_pages):
    for data_dir in (sample_data, odd_pages):
        assert_matches_sql(
            jobs.url_verdicts(spark, data_dir), jobs_sql.URL_VERDICTS, data_dir
        )


def test_resolves_hash_prefix_collisions(spark, as_if_large):
    rng = random.Random(1)

    def generate_host_and_path(max_labels, path_length):
        return ".".join(
            rng.choices("abc", k=rng.randint(1, max_labels))
        ), "/" + "".join(rng.choices("ab/", k=path_length))

    rules = [
        (*generate_host_and_path(3, rng.randint(1, 4)), rng.choice(["allow", "block"]))
        for _ in range(200)
    ]
    rules.append(("c.c", "", "allow"))
    urls = [generate_host_and_path(5, rng.randint(0, 6)) for _ in range(600)]

    def find_longest_match(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        ranked_rules = sorted(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), rule[2] == "block", len(rule[0])),
        )
        return (
            (ranked_rules[-1][0] + ranked_rules[-1][1], ranked_rules[-1][2])
            if ranked_rules
            else (None, "block")
        )

    pages_df = table(
        spark,
        "pages",
        [(n, f"http://{host}{path}", None) for n, (host, path) in enumerate(urls)],
    )
    verdicts_df = apply_url_rules(
        pages_df,
        literal_table(spark, rules, RULES_SCHEMA),
        default="block",
        prefix_bytes=1,
    )
    assert rows_of(verdicts_df) == [
        (n, *url, *find_longest_match(*url)) for n, url in enumerate(urls)
    ]


def test_handles_duplicate_pages_malformed_rules_and_empty_tables(spark):
    pages_df = table(
        spark,
        "pages",
        [(None, "http://a.b/x", None), (1, "http://c/", None), (1, "http://c/", None)],
    )
    malformed_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("c", "/", None),
        ("B", None, "block"),
        ("B", None, "block"),
    ]
    rules_df = literal_table(spark, malformed_rules, RULES_SCHEMA)
    assert rows_of(apply_url_rules(pages_df, rules_df)) == [
        (None, "a.b", "/x", "b", "block"),
        (1, "c", "/", None, "allow"),
    ]
    assert rows_of(apply_url_rules(pages_df, rules_df.limit(0)), "verdict") == [
        ("allow",),
        ("allow",),
    ]
    assert apply_url_rules(pages_df.limit(0), rules_df).count() == 0
