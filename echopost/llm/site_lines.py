"""Per-site line deduplication: remove boilerplate lines with a high document frequency within a host."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from echopost.llm.tasks import hint_shuffle_join, staged_job, temp_column_name
from echopost.llm.words import WHITE_SPACE
from echopost.operators.skew import skew_join
from echopost.sources.scratch import materialize


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL without credentials or port, or null if it has no host."""
    host = regexp_extract(
        url,
        r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)",
        1,
    )
    return nullif(lower(host), lit(""))


def drop_site_boilerplate(
    pages: DataFrame,
    host: Column,
    max_ratio: float = 0.02,
    min_pages: int = 5,
    text_col: str = "text",
    id_col: str = "doc_id",
    copies_count_once: bool = False,
) -> DataFrame:
    """Remove and count the lines that appear on more than ``max_ratio`` of a host's pages.

    Texts are split on line feeds, and lines are compared by a 64-bit hash after trimming whitespace. A line
    counts once per page. Blank lines and lines at exactly ``max_ratio`` are retained, and retained lines are
    unchanged. Every row is returned, with ``n_lines`` and ``n_dropped`` added or replaced. A null text stays
    null and has zero lines, and a text containing only boilerplate becomes empty. Each row counts as a page,
    including duplicates and rows with a null text or ID. Rows with a null host are grouped as one site.

    Only hashes are shuffled for counting. Texts are shuffled once, by page key, so large hosts cause no skew.

    Args:
        host: Expression identifying each page's site, such as ``extract_host(col("url"))``.
        min_pages: Minimum page count for a line to be boilerplate. Prevents small sites from losing all their text.
        copies_count_once: Whether to deduplicate a host's pages with identical line sequences before computing line
            counts and page totals. Otherwise, a frequently duplicated text is removed from every copy as boilerplate.
    """
    page_key = struct(
        col(id_col).alias("id"), xxhash64(host, lit(0), text_col).alias("content")
    )
    lines = split(text_col, "\n")
    keyed_pages = pages.select(
        page_key.alias("page"),
        struct(host.alias("host")).alias("site"),
        lines.alias("lines"),
    )
    with staged_job(pages.sparkSession) as persist_result:
        hashed_pages = materialize(
            keyed_pages.withColumn("lines", transform("lines", _line_hash))
        )
        pages_to_count = (
            materialize(hashed_pages.drop("page").distinct())
            if copies_count_once
            else hashed_pages
        )
        boilerplate = materialize(
            _find_boilerplate_lines(pages_to_count, max_ratio, min_pages)
        )
        exploded_lines = hashed_pages.select(
            "page", "site", posexplode("lines").alias("line_no", "line")
        )
        matches = skew_join(
            exploded_lines.dropna(subset="line"),
            boilerplate,
            ["site", "line"],
            "page",
            "left_semi",
        )
        lines_to_drop = persist_result(
            matches.groupBy("page").agg(collect_set("line_no").alias("line_nos"))
        )

    key_col = temp_column_name()
    dropped_col = temp_column_name()
    lines_col = temp_column_name()
    retained_line_nos = array_except(sequence(lit(0), size(lines_col) - 1), dropped_col)
    cleaned_text = array_join(
        transform(retained_line_nos, lambda line_no: col(lines_col)[line_no]), "\n"
    )
    output_cols = {
        text_col: when(col(dropped_col).isNull(), col(text_col)).otherwise(
            cleaned_text
        ),
        "n_lines": coalesce(array_size(lines_col), lit(0)),
        "n_dropped": coalesce(array_size(dropped_col), lit(0)),
    }
    joined = pages.withColumn(key_col, page_key).join(
        hint_shuffle_join(lines_to_drop.toDF(key_col, dropped_col)), key_col, "left"
    )
    return (
        joined.withColumn(lines_col, lines)
        .withColumns(output_cols)
        .drop(key_col, dropped_col, lines_col)
    )


def _line_hash(line: Column) -> Column:
    content = btrim(line, lit(WHITE_SPACE))
    return when(content != "", xxhash64(content))


def _find_boilerplate_lines(
    hashed_pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    site_totals = materialize(
        hashed_pages.groupBy("site").agg(count("*").alias("total"))
    )
    page_lines = hashed_pages.select(
        "site", explode(array_distinct("lines")).alias("line")
    ).dropna(subset="line")
    frequent_lines = materialize(
        page_lines.groupBy("site", "line").count().where(col("count") >= min_pages)
    )
    line_frequencies = skew_join(frequent_lines, site_totals, ["site"], "line", "inner")
    return line_frequencies.where(col("count") / col("total") > max_ratio).select(
        "site", "line"
    )
