from collections import Counter

from pyspark.sql.functions import col, lit

from readmeter.llm import queries, tables
from readmeter.llm.boilerplate import drop_boilerplate, extract_host, html_to_text
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import table, with_conflicting_columns

PAGE_SCHEMA = "page_id long, host string, text string"


def brute_force(pages, ratio=0.05, min_pages=3):
    pages_per_host = Counter(host for _, host, _ in pages)
    doc_freq = Counter(
        (host, line)
        for _, host, text in pages
        for line in set(map(str.strip, (text or "").split("\n")))
    )
    boilerplate = {
        key
        for key, n in doc_freq.items()
        if all(key) and n >= min_pages and n / pages_per_host[key[0]] > ratio
    }
    for page_id, host, text in pages:
        lines = text.split("\n") if text else []
        content_lines = [
            line for line in lines if (host, line.strip()) not in boilerplate
        ]
        yield page_id, host, text and "\n".join(content_lines), len(lines), len(
            lines
        ) - len(content_lines)


def test_drops_only_lines_above_per_host_ratio(spark):
    texts = ["menu\nhalf\none", " menu \r\n\nhalf", "menu\nmenu", "self\nself\nself"]
    pages = [(page_id, "a", text) for page_id, text in enumerate(texts)] + [
        (4, "b", "menu"),
        (5, "b", "two"),
    ]
    assert_rows(
        drop_boilerplate(table(spark, pages, PAGE_SCHEMA), ratio=0.5, min_pages=2).drop(
            "page_id", "host"
        ),
        [
            ("half\none", 3, 1),
            ("\nhalf", 3, 1),
            ("", 2, 2),
            (texts[3], 3, 0),
            ("menu", 1, 0),
            ("two", 1, 0),
        ],
    )


def test_handles_edge_case_rows_with_skewed_host(spark, large_data_plans):
    long_text = "\n".join(f"line {i}" for i in range(40_000))
    pages = [
        (i, "hot", f"top\nown {i}\nsection {i % 9}\n\nrare {i % 40}")
        for i in range(120)
    ]
    pages += [
        (None, "hot", None),
        (1, "hot", ""),
        *[(2, None, "top")] * 5,
        *[(3, "long", long_text)] * 3,
    ]
    cleaned_df = drop_boilerplate(
        with_conflicting_columns(
            table(spark, pages, PAGE_SCHEMA), "line", "_banned", "_cleaned", "a.b"
        )
    )
    assert_rows(
        cleaned_df, [(*row[:3], *["extra"] * 4, *row[3:]) for row in brute_force(pages)]
    )


def test_handles_empty_input(spark):
    assert_rows(drop_boilerplate(table(spark, [], PAGE_SCHEMA)), [])


def test_extracts_host_and_text_from_raw_pages(spark):
    hosts_by_url = {
        "HTTPS://me@WWW.Example.org:8080/a?b=//c": "example.org",
        "//m.example.org#top": "m.example.org",
        "http://[::1]/": "[::1]",
        "no address": None,
        None: None,
    }
    assert_rows(
        table(spark, zip(hosts_by_url), "url string").withColumn(
            "host", extract_host(col("url"))
        ),
        hosts_by_url.items(),
    )
    html = '<html><script>s="</p>"</script><!-- <p> --><li><a href="/">Home</a></li> <P>1 < 2, <b>so</b><br/>end<style>'
    assert_rows(
        spark.range(1).select(html_to_text(lit(html))), [("Home\n1 < 2, so\nend",)]
    )


def test_matches_brute_force_on_sample_data(spark, data_dir):
    pages_df = tables.read_pages(spark, data_dir).select(
        "page_id", extract_host(col("url")), html_to_text(col("html"))
    )
    expected = list(brute_force(collect_rows(pages_df)))
    assert any(row[-1] for row in expected)
    assert_rows(queries.pages_without_boilerplate(spark, data_dir), expected)
