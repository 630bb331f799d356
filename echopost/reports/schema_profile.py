"""Profile the fields and types present in schemaless payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_replace, struct

from echopost.functions import documents, timing
from echopost.functions.documents import STRING_TOKEN
from echopost.operators.payloads import filter_json_objects

# LIMIT ALL disables Spark's row limit for recursive CTEs.
_JSON_TRAVERSAL_SQL = f"""
WITH RECURSIVE nodes (shape, path, node) MAX RECURSION LEVEL {documents.MAX_DEPTH + 2} AS (
    SELECT shape, '', root FROM {{shapes}}
    UNION ALL
    SELECT shape, concat(path, '/', coalesce(replace(replace(key, '~', '~0'), '/', '~1'), '*')), value
    FROM nodes, LATERAL variant_explode(node)
)
SELECT * FROM nodes LIMIT ALL
"""


def payload_schema_profile(records: DataFrame) -> DataFrame:
    """Return occurrence and record counts and first and last arrival for each non-root path and JSON type.

    A path is a JSON pointer with ``*`` for any array index. Payloads that differ only in their
    string and numeric values are aggregated first, so each shape is traversed once.
    """
    arrival_ms = timing.arrival_ms()
    shape_stats = struct(
        documents.fingerprint(col("skeleton")), "records", "first_ms", "last_ms"
    )
    shapes = (
        filter_json_objects(records)
        .groupBy(
            _mask_json_values(col("record_value").cast("string")).alias("skeleton")
        )
        .agg(
            count("*").alias("records"),
            F.min(arrival_ms).alias("first_ms"),
            F.max(arrival_ms).alias("last_ms"),
        )
        .select(
            documents.parse(col("skeleton"), faithful=False).alias("root"),
            shape_stats.alias("shape"),
        )
    )
    return (
        records.sparkSession.sql(_JSON_TRAVERSAL_SQL, shapes=shapes)
        .where(col("path") != "")
        .groupBy("shape", "path", documents.json_type(col("node")).alias("json_type"))
        .count()
        .groupBy("path", "json_type")
        .agg(
            F.sum(col("count") * col("shape.records")).alias("occurrences"),
            F.sum("shape.records").alias("records"),
            F.min("shape.first_ms").alias("first_ms"),
            F.max("shape.last_ms").alias("last_ms"),
        )
    )


def _mask_json_values(json_text: Column) -> Column:
    """Replace every JSON string value with an empty string and every number with 0."""
    strings_masked = regexp_replace(
        json_text, rf'({STRING_TOKEN}\s*+:)|(?=("))({STRING_TOKEN})', "$1$2$2"
    )
    return regexp_replace(
        strings_masked,
        rf'\G(?<before>(?:{STRING_TOKEN}|[^"0-9-]++)*+)[0-9eE.+-]++',
        "${before}0",
    )
