from collections import Counter

from pyspark.sql.functions import col

from echopost.llm.queries import documents_without_boilerplate, read_table
from echopost.llm.site_lines import drop_site_boilerplate, extract_host
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpus import documents, make_edge_case_documents, generate_sentence

RESULT_COLUMNS = "doc_id", "source", "text", "n_lines", "n_dropped"


def brute_force_remove_boilerplate(rows, max_ratio, min_pages):
    def normalize_line(line):
        return line.encode().strip()

    page_counts = Counter(host for *_, host in rows)
    doc_freqs = Counter(
        (host, line)
        for _, text, _, host in rows
        for line in {*map(normalize_line, (text or "").split("\n"))}
    )
    boilerplate = {
        key
        for key, n in doc_freqs.items()
        if key[1] and n >= min_pages and n / page_counts[key[0]] > max_ratio
    }
    for id, text, _, host in rows:
        lines = [] if text is None else text.split("\n")
        content_lines = [
            line for line in lines if (host, normalize_line(line)) not in boilerplate
        ]
        yield id, host, None if text is None else "\n".join(content_lines), len(
            lines
        ), len(lines) - len(content_lines)


def test_drops_lines_by_per_site_document_frequency(spark, no_broadcast):
    def make_page(id):
        lines = (
            ["menu"] * (id % 2)
            + [" footer\r", "footer"] * (id % 3 == 0)
            + ["at the limit"] * (id % 4 == 0)
        )
        return "\n".join([generate_sentence(id, 5), "", *lines])

    rows = [(id, make_page(id), "en", "large") for id in range(4000)]
    rows += [
        (5000 + id, generate_sentence(id, 5) + "\nmenu" * (id < 4), "en", "other")
        for id in range(20)
    ]
    rows += [
        (6000, "menu", "en", "tiny"),
        *[(6001, "menu\nmenu", "en", None)] * 3,
        *make_edge_case_documents(7000),
    ]
    rows += [(None, "\n".join(map(str, range(30_000))), "en", "lists")] * 3
    cleaned_df = drop_site_boilerplate(
        documents(spark, rows), col("source"), max_ratio=0.25, min_pages=3
    )
    assert_same_rows(
        cleaned_df.select(*RESULT_COLUMNS, "page"),
        [(*row, "untouched") for row in brute_force_remove_boilerplate(rows, 0.25, 3)],
    )
    assert "Python" not in get_physical_plan(cleaned_df)


def test_counting_duplicates_once_preserves_content_and_detects_boilerplate(spark):
    article = f"{generate_sentence('first', 30)}\n{generate_sentence('second', 30)}"
    footer = "\nfooter"
    rows = [
        (id, generate_sentence(id, 20) + footer * (id < 30), "en", "site")
        for id in range(100)
    ]
    rows += [
        (id, article + footer * (id == 100), "en", "site") for id in range(100, 200)
    ]
    cleaned_df = drop_site_boilerplate(
        documents(spark, rows), col("source"), max_ratio=0.25, copies_count_once=True
    )
    assert_same_rows(
        cleaned_df.select("doc_id", "text"),
        [(id, text.removesuffix(footer)) for id, text, *_ in rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_site_boilerplate(documents(spark, []), col("source")).isEmpty()


def test_extracts_host_from_url(spark):
    host_by_url = {
        "https://WWW.Example.org:8080/a?b=//c": "www.example.org",
        "http://name@example.org#top": "example.org",
        "//[::1]:80/": "[::1]",
        "relative/path": None,
        None: None,
    }
    assert_same_rows(
        spark.createDataFrame(zip(host_by_url), "url string").select(
            "url", extract_host("url")
        ),
        host_by_url.items(),
    )


def test_removes_boilerplate_from_sample_documents(spark, data_dirs):
    data_dir = data_dirs["sf0.01"]
    expected = list(
        brute_force_remove_boilerplate(
            read_table(spark, data_dir, "documents").drop("n_chars").collect(), 0.02, 5
        )
    )
    assert any(n_dropped for *_, n_dropped in expected)
    assert_same_rows(documents_without_boilerplate(spark, data_dir), expected)
