"""Catalog operators on made-up rows: duplicate groups over long chains and selection edges."""

from __future__ import annotations

from corpusflow.operators import catalog as C

CATALOG_DDL = "article_id string, sha1 string, url string"


def test_long_chain_of_links_forms_one_group(spark):
    # Made-up catalog: article i shares a hash with i+1 when i is even and a URL when i is odd,
    # so 150 articles form one chain; two more share nothing.
    rows = []
    for i in range(150):
        sha = f"s{i // 2}"
        url = f"u{(i + 1) // 2}"
        rows.append((f"a{i:04d}", sha, url))
    rows += [("b0001", "lonely-1", "x1"), ("b0002", "lonely-2", "x2")]
    groups = C.duplicate_groups(spark.createDataFrame(rows, CATALOG_DDL)).collect()
    assert len(groups) == 150
    assert {g["group_id"] for g in groups} == {"a0000"}
    assert {g["group_size"] for g in groups} == {150}


def test_two_groups_and_url_bytes_matter(spark):
    rows = [
        ("a1", "h1", "https://x/1"),
        ("a2", "h1", "https://x/2"),
        ("a3", "h3", "https://x/2"),
        ("a4", "h4", "https://x/2 "),  # a trailing space makes a different URL
        ("a5", "h5", "https://x/5"),
        ("a6", "h5", "https://x/6"),
    ]
    got = sorted(tuple(r) for r in C.duplicate_groups(spark.createDataFrame(rows, CATALOG_DDL)).collect())
    assert got == [("a1", "a1", 3), ("a2", "a1", 3), ("a3", "a1", 3), ("a5", "a5", 2), ("a6", "a5", 2)]
